"""Dense, ordered id assignment without a single-task global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges that a column is cut into at most: the cut points are looked up for each row.
MAX_RANGES = 256


def max_id(table: DataFrame, key: str) -> Column:
    """Largest existing id of ``table`` (0 when empty), as a lazy scalar subquery."""
    return table.select(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()


def value_bounds(table: DataFrame, col: str, n: int | None = None) -> Column:
    """Lazy cut points of one column of a source table, as an array from one scalar subquery.

    They cut the column's values into ``n`` ranges of about the same number of rows (by
    default one for each shuffle partition, at most ``MAX_RANGES``), however far off single values lie.

    Operators pass the bounds of the table their order values come from (for
    example the request log's request_id), so the bounds cost one narrow scan
    instead of re-running the operator's own pipeline.
    """
    n = min(n or int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_RANGES)
    shares = [i / n for i in range(1, n)] or [0.5]
    return table.select(F.percentile_approx(F.col(col).cast("double"), shares)).scalar()


def with_range(df: DataFrame, name: str, col: Column, bounds: Column) -> DataFrame:
    """Add ``name``, the range of ``col`` between the sorted cut points ``bounds``: 0 up to the first, and so on.

    A binary search: each step skips a number of cut points if the last of them lies below the value.
    """
    steps = F.array(*(F.lit(2**i) for i in reversed(range(MAX_RANGES.bit_length()))))
    value = F.col("_value")
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get("_bounds", at + step - 1) < value, at + step).otherwise(at))
    return df.withColumns({"_value": col.cast("double"), "_bounds": bounds}).withColumn(name, found).drop("_value", "_bounds")


def assign_ids(
    df: DataFrame,
    order_col: str,
    id_col: str,
    start: Column | int = 0,
    buckets: int | None = None,
    step: int = 1,
    bounds: Column | None = None,
) -> DataFrame:
    """Number rows ``start + step, start + 2*step, ...`` in ascending ``order_col``.

    ``order_col`` must be unique and numeric. Rows are cut into ``buckets`` value
    ranges of the order column (``bounds`` are their cut points; by default they are
    taken from ``df`` itself as a lazy scalar subquery), each range is
    numbered in its own task, and the per-range counts - one small row per range -
    give every range its offset. A global ``row_number`` would put all rows in one
    task instead.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    tagged = with_range(df, "_bucket", F.col(order_col), value_bounds(df, order_col, buckets) if bounds is None else bounds)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(order_col)
    numbered = tagged.join(F.broadcast(offsets), "_bucket").withColumn(
        id_col,
        (start_col + (F.col("_offset") + F.row_number().over(within)) * F.lit(step)).cast("long"),
    )
    return numbered.drop("_bucket", "_offset")


def _bucket_tree(key: Column, bounds: list, lo: int, hi: int) -> Column:
    # Index of the first bound greater than key among bounds[lo:hi], as a balanced when-tree.
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key < bounds[mid], _bucket_tree(key, bounds, lo, mid)).otherwise(
        _bucket_tree(key, bounds, mid + 1, hi)
    )


def rank_rows(df: DataFrame, order_cols: list[str], out_col: str, buckets: int | None = None,
              rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in the total order of ``order_cols``.

    Works for any sortable columns (text included). Range bounds come from a
    bounded sample (at most ~64 rows per bucket reach the driver, whatever the
    table size), each row's bucket is a pure function of its values, every bucket
    is numbered in its own task, and per-bucket counts give the offsets. A hot
    value is split across buckets by the later order columns.
    """
    spark = df.sparkSession
    key = F.struct(*[F.col(c) for c in order_cols])
    total = df.count()
    # About one bucket per ``rows_per_bucket`` rows, at most one per shuffle partition.
    n = buckets or max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // rows_per_bucket)))
    bounds: list[Column] = []
    if total > 0 and n > 1:
        frac = min(1.0, 64.0 * n / total)
        sample = df.select(*order_cols).sample(False, frac, seed=20240).orderBy(*order_cols).collect()
        picked = []
        for i in range(1, n):
            row = sample[min(len(sample) - 1, (i * len(sample)) // n)] if sample else None
            if row is not None and (not picked or tuple(row) != picked[-1]):
                picked.append(tuple(row))
        types = {f.name: f.dataType for f in df.schema.fields}
        bounds = [
            F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(order_cols, row)]) for row in picked
        ]
    tagged = df.withColumn("_bucket", _bucket_tree(key, bounds, 0, len(bounds)))
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order_cols)
    return (
        tagged.join(F.broadcast(offsets), "_bucket")
        .withColumn(out_col, (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_bucket", "_offset")
    )

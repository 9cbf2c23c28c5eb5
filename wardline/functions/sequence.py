"""Previous row within a key, robust to one key holding a large share of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.ids import value_bounds, with_range


def with_previous(
    df: DataFrame, key: str, order_col: str, cols: list[str], chunks: int | None = None,
    bounds: Column | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``cols``: the value on the row before, within ``key``, by ``order_col``.

    ``order_col`` must be unique within a key. Each key's rows are split into
    ranges of ``order_col`` (chunks), so a hot key is spread over many tasks. Inside
    a chunk ``lag`` gives the previous row; the first row of a chunk takes the last
    row of the key's nearest earlier chunk, found from a one-row-per-chunk summary.
    ``bounds`` are the cut points of the ranges (see ``ids.value_bounds``).
    """
    tagged = with_range(df, "_chunk", F.col(order_col), value_bounds(df, order_col, chunks) if bounds is None else bounds)
    inner = Window.partitionBy(key, "_chunk").orderBy(order_col)
    backwards = Window.partitionBy(key, "_chunk").orderBy(F.desc(order_col))
    local = tagged.withColumn("_rn", F.row_number().over(inner)).withColumn("_rd", F.row_number().over(backwards))
    for c in cols:
        local = local.withColumn(f"prev_{c}", F.lag(c).over(inner))
    # Both branches below read the same shuffle of ``local``, so the input is computed once.
    last = local.where(F.col("_rd") == 1).select(key, "_chunk", F.struct(order_col, *cols).alias("_last"))
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    carried = last.select(key, "_chunk", F.lag("_last").over(by_chunk).alias("_carry"))
    joined = local.join(carried, [key, "_chunk"], "left")
    for c in cols:
        joined = joined.withColumn(
            f"prev_{c}", F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}"))
        )
    return joined.drop("_chunk", "_rn", "_rd", "_carry")


def with_last_known(df: DataFrame, key: str, order_col: str, cols: list[str], bounds: Column | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``cols``: its last value before the row that isn't null, within ``key``.

    Rows are split into chunks as in :func:`with_previous`, so a hot key is spread over many tasks.
    """
    tagged = with_range(df, "_chunk", F.col(order_col), value_bounds(df, order_col) if bounds is None else bounds)
    ends = tagged.groupBy(key, "_chunk").agg(
        *(F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order_col))).alias(f"_end_{c}") for c in cols))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_chunk", *(F.last(f"_end_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols))
    inner = Window.partitionBy(key, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumns({f"prev_{c}": F.last(c, ignorenulls=True).over(inner) for c in cols})
    return local.join(carried, [key, "_chunk"], "left").withColumns(
        {f"prev_{c}": F.coalesce(f"prev_{c}", f"_carry_{c}") for c in cols}).drop("_chunk", *(f"_carry_{c}" for c in cols))

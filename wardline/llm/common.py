"""Reading text columns in bounded pieces and writing intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.session import ensure_checkpoint_dir, scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a table folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def write_once(df: DataFrame, label: str, **options: str | int) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder, with these options of the Parquet writer, and read it back.

    Later steps then read finished files: nothing is computed twice, and a lost
    executor costs no more than the tasks it was running.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, label)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of one slice hold about ``max_bytes``.

    Every row comes out once and whole: a text longer than that is a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def texts_as_str(column: pa.Array) -> list[str]:
    """Each text as a string; a null text is empty."""
    return pc.fill_null(column, "").to_pylist()


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these lengths laid end to end: each element's group and its position there."""
    group = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.cumsum(lengths) - lengths
    return group, np.arange(len(group)) - starts[group]


def sample_per_class(rows: DataFrame, label: str, size: int) -> DataFrame:
    """The doc_id and ``label`` of at most ``size`` rows of each label, chosen by hashed id.

    Each task first cuts its own rows to ``size`` per label, so a frequent label costs no
    more than a rare one. Rows without an id or label are left out.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return (rows.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", label)
            .withColumn("_nth", F.row_number().over(order)).filter(F.col("_nth") <= size).drop("_nth"))


def fold(doc_id: str, folds: int) -> Column:
    """A fold number from 0 for each document, by the CRC-32 of its id as text; 0 for a null id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def deal_in_cells(rows: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """Spread groups whose members are compared with each other over tasks: adds cell, part and across.

    A group of up to ``most`` rows with one ``key`` is one cell. A larger one is cut into parts by the hash of
    ``member``; each part has a cell, and so have every two parts, where only rows ``across`` the two
    parts are to be compared.
    """
    crowds = rows.groupBy(key).count().filter(F.col("count") > most).select(
        key, F.ceil(F.col("count") / most).cast("int").alias("_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = (rows.join(crowds, key, "left").withColumn("part", F.pmod(F.xxhash64(member), parts).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1))))
    return (dealt.withColumn("cell", F.concat_ws(" ", key, F.least("part", "_other"), F.greatest("part", "_other")))
            .withColumn("across", F.col("part") != F.col("_other")).drop("_parts", "_other"))


def whole_cells(batches: Iterator[pa.RecordBatch], rows: int = 1 << 16) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``cell``, as tables of whole cells with about ``rows`` rows, and the number of each row's cell."""
    held: list[pa.RecordBatch] = []

    def numbers(table: pa.Table) -> np.ndarray:
        cell = table.column("cell").combine_chunks()
        return np.concatenate([[0], np.cumsum(pc.not_equal(cell[1:], cell[:-1]).to_numpy(zero_copy_only=False))])

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            number = numbers(table)
            cut = int(np.searchsorted(number, number[-1]))
            if cut:
                yield table.slice(0, cut), number[:cut]
            held = table.slice(cut).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, numbers(table)

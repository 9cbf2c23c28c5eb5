"""Shared pieces of the operators."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Outcome:
    """What a command operator produces.

    ``result`` is the operator's main table, ``rejected`` the quarantined inputs
    with a ``reason`` column, and ``tables`` the new versions of service tables
    (for example ``{"ward": <ward with appended rows>}``).
    """

    result: DataFrame
    rejected: DataFrame | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)


def restrict(df: DataFrame, column: str, ids) -> DataFrame:
    """Keep rows whose ``column`` is among ``ids``: None keeps all, a scalar or list
    becomes a pushed-down filter, a DataFrame (first column) a semi join."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        first = ids.columns[0]
        keys = ids.select(F.col(first).alias("_k")).distinct()
        return df.join(keys, df[column] == keys["_k"], "left_semi")
    if isinstance(ids, (list, tuple, set, frozenset)):
        return df.where(F.col(column).isin(list(ids)))
    return df.where(F.col(column) == F.lit(ids))


def publish_outcome(outcome: Outcome, out_dir: str) -> None:
    """Write an operator's result, its quarantine and its new table versions below ``out_dir``.

    Layout: ``result.parquet``, ``quarantine.parquet`` and ``tables/<name>.parquet``.
    ``out_dir`` must be a new folder: nothing is written over the inputs. The result is kept on the executors' disks
    until all is written, so the tables that build on it don't work it out again.
    """
    import os

    result = outcome.result.persist(StorageLevel.DISK_ONLY)
    try:
        result.write.mode("errorifexists").parquet(os.path.join(out_dir, "result.parquet"))
        if outcome.rejected is not None:
            outcome.rejected.write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine.parquet"))
        for name, df in outcome.tables.items():
            df.write.mode("errorifexists").parquet(os.path.join(out_dir, "tables", f"{name}.parquet"))
    finally:
        result.unpersist()


def update_by_key(table: DataFrame, patch: DataFrame, key: str) -> DataFrame:
    """``table`` with the columns of ``patch`` replaced on rows whose ``key`` it names.

    ``patch`` holds ``key`` plus the columns to set (one row per key); other
    rows and columns are unchanged, and a patch value of null sets null. Parquet
    tables cannot be updated in place, so the result is a new version to write.
    """
    cols = [c for c in patch.columns if c != key]
    p = patch.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_p_{c}") for c in cols]).withColumn("_hit", F.lit(True))
    j = table.join(p, table[key] == p["_k"], "left")
    hit = F.col("_hit").isNotNull()
    out = [F.when(hit, F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in table.columns]
    return j.select(*out)

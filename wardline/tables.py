"""The bundle of service tables a job reads."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.schema import SCHEMAS

# Columns each table's files are sorted by when written: filters on them (ward and
# filing time, complaint of a history row, request kind) can then skip row groups
# by their min/max statistics. Sorting is within partitions, so it adds no shuffle.
CLUSTER_BY = {
    "complaint": ("ward_id", "filed_at"),
    "complaint_log": ("complaint_id", "changed_at"),
    "notification": ("complaint_id", "sent_at"),
    "resource_usage": ("complaint_id", "logged_at"),
    "complaint_feedback": ("complaint_id",),
    "api_request": ("endpoint", "request_id"),
}


def write_table(df: DataFrame, path: str, name: str | None = None, mode: str = "errorifexists") -> None:
    """Write a service table as parquet, its files sorted by the table's clustering columns."""
    cols = [c for c in CLUSTER_BY.get(name or "", ()) if c in df.columns]
    if cols:
        df = df.sortWithinPartitions(*cols)
    df.write.mode(mode).parquet(path)


class Tables:
    """Named DataFrames of the service, read lazily from a folder or given directly.

    ``Tables.read(spark, folder)`` maps ``name`` to ``folder/name.parquet`` and reads
    it with the declared schema, so a wrong file type fails fast instead of being
    inferred. ``Tables(spark, {...})`` wraps DataFrames built elsewhere.
    """

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame] | None = None, folder: str | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Tables":
        return cls(spark, folder=folder)

    @classmethod
    def read_jdbc(cls, spark: SparkSession, url: str, properties: dict, names: Iterable[str] | None = None) -> "Tables":
        """The service tables read from the operational database over JDBC, cast to the declared schemas.

        ``properties`` carries user, password and driver as for ``spark.read.jdbc``.
        """
        frames = {}
        for name in names or SCHEMAS:
            df = spark.read.jdbc(url, name, properties=properties)
            frames[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
        return cls(spark, frames)

    def path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(name)
        return os.path.join(self.folder, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = SCHEMAS.get(name)
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced, e.g. a new snapshot of ``complaint``."""
        out = Tables(self.spark, {**self._frames, **frames}, self.folder)
        return out

    def has(self, name: str) -> bool:
        """Whether the bundle holds ``name`` (given directly, or as a table of its folder on any file system)."""
        if name in self._frames:
            return True
        if self.folder is None:
            return False
        try:
            self[name]
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return False
            raise
        return True

    def names(self) -> Iterable[str]:
        return self._frames.keys()

    def dim(self, name: str) -> DataFrame:
        """A dimension table for a join. The planner and adaptive execution pick the join by its size in bytes."""
        return self[name]

"""Spark session settings the jobs are designed for, and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

# Settings the plans rely on: UTC timestamps, adaptive execution with skew-join
# splitting and partition coalescing, Arrow transfer for the grouped pandas steps, and
# request bodies in which a repeated key's last value counts.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "wardline", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it. A caller that
    runs without a cluster setting must set one first (tests do).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root


def set_checkpoint_dir_if_unset(spark: SparkSession, folder: str) -> str:
    """Use ``folder`` as the checkpoint folder unless the session already names one."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder jobs cut lineage into.

    Uses ``spark.checkpoint.dir`` when the session names one. A session on a single
    machine may leave it out and gets a ``_checkpoints`` folder under its warehouse
    folder; on a cluster that is an error, since executors might not share the folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return checkpoint_root(spark)  # raises, naming the setting
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return set_checkpoint_dir_if_unset(spark, warehouse.rstrip("/") + "/_checkpoints")

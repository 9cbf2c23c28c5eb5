"""Auto-assignment as requests arrive, with worker availability carried across batches.

The availability state is the set of workers taken by earlier batches, kept
as files under ``<out>/taken/batch_id=<n>``. Batch n reads the files of the
batches before it, so a retried batch decides exactly as the first attempt
did, and a restarted stream continues from the taken set on storage.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import dispatch
from wardline.schema import EP_AUTO_ASSIGN, SCHEMAS
from wardline.streaming.common import distinct_requests, read_sink, run_available, write_batch
from wardline.tables import Tables


def _taken_before(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame | None:
    try:
        taken = spark.read.parquet(os.path.join(out_dir, "taken"))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return taken.where(F.col("batch_id") < batch_id).select("worker_id").distinct()


def stream_auto_assign(spark: SparkSession, requests: DataFrame, t: Tables, out_dir: str, checkpoint: str,
                       horizon: str | None = None):
    """Start the dispatch stream; sinks ``assignments``, ``quarantine`` and ``taken``."""
    auto = distinct_requests(requests.where(F.col("endpoint") == EP_AUTO_ASSIGN), horizon)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        workers = t.worker
        taken = _taken_before(spark, out_dir, batch_id)
        if taken is not None:
            busy = taken.withColumn("_busy", F.lit(True))
            workers = workers.join(busy, "worker_id", "left").select(*[
                F.when(F.col("_busy").isNotNull(), F.lit(False)).otherwise(F.col("is_available")).alias(c)
                if c == "is_available" else F.col(c) for c in SCHEMAS["worker"].fieldNames()])
        out = dispatch.auto_assign(t.with_tables(api_request=batch, worker=workers))
        rows = out.result.persist()
        write_batch(rows, out_dir, "assignments", batch_id)
        write_batch(out.rejected, out_dir, "quarantine", batch_id)
        write_batch(rows.select("worker_id"), out_dir, "taken", batch_id)
        rows.unpersist()
        batch.unpersist()

    return (auto.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_stream_auto_assign(spark: SparkSession, requests: DataFrame, t: Tables, out_dir: str) -> DataFrame:
    run_available(stream_auto_assign(spark, requests, t, out_dir, os.path.join(out_dir, "_checkpoint")))
    return read_sink(spark, out_dir, "assignments").drop("batch_id")

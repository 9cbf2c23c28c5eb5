"""Complaint filings validated, stored and acknowledged as requests arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import intake, outbox
from wardline.schema import EP_FILE_COMPLAINT
from wardline.streaming.common import distinct_requests, read_sink, run_available, write_batch
from wardline.tables import Tables


def stream_intake(spark: SparkSession, requests: DataFrame, t: Tables, out_dir: str, checkpoint: str,
                  horizon: str | None = None):
    """Start the intake stream over ``requests`` (a streaming api_request DataFrame).

    Per batch: the filings checks and values of ``file_complaints``, with
    complaint ids stable across batches and restarts (largest stored id plus the
    request_id); sinks ``complaints``, ``quarantine`` and ``notifications``. A
    redelivered request_id is dropped by streaming de-duplication even when the
    copies arrive in different batches.
    """
    filings = distinct_requests(requests.where(F.col("endpoint") == EP_FILE_COMPLAINT), horizon)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tb = t.with_tables(api_request=batch)
        out = intake.file_complaints(tb, ids="request")
        rows = out.result.persist()
        write_batch(rows, out_dir, "complaints", batch_id)
        write_batch(out.rejected, out_dir, "quarantine", batch_id)
        notes = outbox.filed_notifications(tb, rows).withColumn(
            "notification_id", outbox.max_notification_id(tb) + 2 * F.col("request_id"))
        write_batch(notes, out_dir, "notifications", batch_id)
        rows.unpersist()
        batch.unpersist()

    return (filings.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_stream_intake(spark: SparkSession, requests: DataFrame, t: Tables, out_dir: str) -> DataFrame:
    run_available(stream_intake(spark, requests, t, out_dir, os.path.join(out_dir, "_checkpoint")))
    return read_sink(spark, out_dir, "complaints").drop("batch_id")

"""Outbox delivery: compose each application email once as notifications stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import outbox
from wardline.streaming.common import read_sink, run_available, write_batch
from wardline.tables import Tables


def stream_outbox(spark: SparkSession, notifications: DataFrame, t: Tables, out_dir: str, checkpoint: str):
    """Start the delivery stream; sink ``messages`` holds each batch's composed emails.

    The checkpoint records which notification files were taken, so a restart
    composes nothing twice; a retried batch overwrites its own output.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(outbox.compose_messages(t, batch).drop("attachment"), out_dir, "messages", batch_id)

    return (notifications.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def acknowledge(t: Tables, acknowledged: DataFrame) -> DataFrame:
    """The notification table with delivered (acknowledged) ids marked sent; sent_at is kept."""
    return outbox.mark_sent(t.notification, acknowledged)


def run_stream_outbox(spark: SparkSession, notifications: DataFrame, t: Tables, out_dir: str) -> DataFrame:
    run_available(stream_outbox(spark, notifications, t, out_dir, os.path.join(out_dir, "_checkpoint")))
    return read_sink(spark, out_dir, "messages").drop("batch_id")

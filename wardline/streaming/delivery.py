"""Notifications confirmed by the mail server, matched while the outbox and the server's event log both arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import outbox
from wardline.streaming.common import read_sink, run_available, write_batch
from wardline.tables import Tables

COLUMNS = ["notification_id", "complaint_id", "citizen_id", "delivered_at"]


def confirmations(notifications: DataFrame, mail_events: DataFrame) -> DataFrame:
    """Per notification id what has arrived so far: the notification's columns and its first delivery (lowest event_id).

    Either side may come first, by any time. The state is one small row for each id, however often the server
    repeats itself, where a join of the two streams would keep every event.
    """
    known = notifications.select("notification_id", F.struct("complaint_id", "citizen_id").alias("note"))
    delivered = mail_events.where(F.col("event") == "delivered").select(
        "notification_id", F.struct("event_id", "event_at").alias("delivery"))
    return known.unionByName(delivered, allowMissingColumns=True).groupBy("notification_id").agg(
        F.max("note").alias("note"), F.min("delivery").alias("delivery"))


def stream_mark_sent(notifications: DataFrame, mail_events: DataFrame, out_dir: str, checkpoint: str):
    """Start the matching stream; sink ``confirmed`` gets the confirmed notifications that each batch touched.

    A retried batch replaces its own rows. A later batch may name a notification again, after a repeated
    confirmation or one with a lower event_id; its last row counts (:func:`confirmed`).
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        both = batch.where(F.col("note").isNotNull() & F.col("delivery").isNotNull())
        write_batch(both.select("notification_id", "note.complaint_id", "note.citizen_id",
                                F.col("delivery.event_at").alias("delivered_at")), out_dir, "confirmed", batch_id)

    return (confirmations(notifications, mail_events).writeStream.outputMode("update").foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def confirmed(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per confirmed notification, as of the last batch."""
    rows = read_sink(spark, out_dir, "confirmed")
    last = rows.groupBy("notification_id").agg(F.max_by(F.struct(*COLUMNS[1:]), "batch_id").alias("last"))
    return last.select("notification_id", "last.*")


def mark_confirmed(t: Tables, rows: DataFrame) -> DataFrame:
    """The notification table with confirmed rows marked sent; sent_at stays as it is."""
    return outbox.mark_sent(t.notification, rows.select("notification_id"))


def run_stream_mark_sent(spark: SparkSession, notifications: DataFrame, mail_events: DataFrame, out_dir: str) -> DataFrame:
    run_available(stream_mark_sent(notifications, mail_events, out_dir, os.path.join(out_dir, "_checkpoint")))
    return confirmed(spark, out_dir)


# The final result over complete tables (DuckDB dialect).
CONFIRMED_SQL = """
SELECT n.notification_id, n.complaint_id, n.citizen_id, e.delivered_at
FROM notification n JOIN (
  SELECT notification_id, arg_min(event_at, event_id) AS delivered_at FROM mail_event WHERE event = 'delivered' GROUP BY ALL
) e USING (notification_id)
"""

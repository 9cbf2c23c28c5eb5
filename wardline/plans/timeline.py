"""Status changes, manual and automatic assignment replayed together, in request order.

The three depend on each other: resolving a complaint frees the worker it had at that
moment, a freed worker can be assigned again, and automatic assignment moves its
complaint to 'in progress'. Each ward steps through its own requests, and through the status changes of
the complaints that may have one of its workers, so whatever follows from events of the ward is settled at once. Only
where a complaint gets workers of several wards must one ward know what another has done. So the
wards are computed in turns, each as a distributed job with the other wards' assignments of the turn before, until
those no longer change. Every event depends on earlier ones alone, so each turn settles at least the first
event that was still wrong, and the result is that of applying the requests one by one.
"""

from __future__ import annotations

import itertools
import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.ids import value_bounds
from wardline.functions.sequence import with_last_known
from wardline.operators import dispatch, lifecycle, outbox
from wardline.operators.common import Outcome, update_by_key
from wardline.schema import EP_FEEDBACK, SCHEMAS
from wardline.sources.requests import COMMAND_COLUMNS, dedupe_requests, unique_by_key
from wardline.tables import Tables


def _null(kind: str) -> Column:
    return F.lit(None).cast(kind)


def replay_timeline(t: Tables, folder: str, hired: DataFrame | None = None) -> Outcome:
    """Apply all status, assignment and auto-assignment requests of ``t.api_request`` in order.

    ``hired`` (worker_id, seq) names workers who joined during the log and can be assigned only
    from then on. Intermediate tables are written below ``folder``. ``result`` holds the transitions;
    their ``changed_by`` is null for automatic ones. ``tables`` has the new complaint, worker, log and notification
    tables, and ``status_at``: the status each feedback request met.
    """
    spark = t.spark

    def keep(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    bounds = value_bounds(t.api_request, "request_id")
    status = lifecycle.status_commands(t)
    manual, manual_rejected = dispatch.manual_requests(t)
    auto, auto_rejected = dispatch.auto_requests(t)
    commands = keep(status.result.select("complaint_id", "seq", "ts", "new_status", "changed_by",
                                         _null("long").alias("worker_id")), "status")
    requests = keep(
        manual.select(*COMMAND_COLUMNS, F.col("_worker_ward").alias("ward_id"), "worker_id", _null("double").alias("lat"),
                      _null("double").alias("lon"), F.lit(dispatch.CHOSEN).alias("event"))
        .unionByName(auto.select(*COMMAND_COLUMNS, F.col("_ward").alias("ward_id"), _null("long").alias("worker_id"), "lat", "lon",
                                 F.lit(dispatch.NEAREST).alias("event"))), "requests")
    stored = unique_by_key(t.complaint, "complaint_id", ["status", "worker_id"]).select(
        "complaint_id", F.col("status").alias("_status"), F.col("worker_id").alias("_worker"))
    workers = unique_by_key(t.worker, "worker_id", ["ward_id", "is_available", "base_latitude", "base_longitude"])
    joined = (hired if hired is not None else spark.createDataFrame([], "worker_id long, seq long")).select("worker_id", "seq")
    late = joined.select("worker_id", F.lit(True).alias("_late"))
    ward = F.coalesce("ward_id", F.lit(-1)).alias("ward_id")

    def events(rows: DataFrame, kind: int | Column, **known: Column) -> DataFrame:
        """These rows as events of their ward; columns of ``WARD_EVENTS`` that aren't given are null."""
        given = {"ward_id": ward, "seq": F.col("seq"), "kind": F.lit(kind), "free": F.lit(False), **known}
        return rows.select(*((given[c] if c in given else _null(other[c])).alias(c) for c in dispatch.WARD_EVENTS))

    other = {"complaint_id": "long", "worker_id": "long", "lat": "double", "lon": "double", "status": "string"}
    start, complaint_id, worker_id = F.lit(-1).cast("long"), F.col("complaint_id"), F.col("worker_id")
    roster = events(workers.join(late, "worker_id", "left"), dispatch.WORKER, seq=start, worker_id=worker_id,
                    lat=F.col("base_latitude"), lon=F.col("base_longitude"),
                    free=F.coalesce("is_available", F.lit(False)) & F.col("_late").isNull())
    asked = events(requests, F.col("event"), complaint_id=F.col("path_id"), worker_id=worker_id, lat=F.col("lat"), lon=F.col("lon"))
    # The wards whose workers a complaint may have: those of its requests and of its worker at the start.
    named = requests.select(F.col("path_id").alias("complaint_id"), ward)
    held = stored.join(named, "complaint_id", "left_semi").join(workers.withColumnRenamed("worker_id", "_worker"), "_worker")
    places = keep(named.union(held.select("complaint_id", ward)).distinct(), "places")
    opening = events(places.join(stored, "complaint_id"), dispatch.COMPLAINT, seq=start, complaint_id=complaint_id,
                     worker_id=F.col("_worker"), status=F.col("_status"))
    changed = events(places.join(commands.drop("worker_id"), "complaint_id"), dispatch.STATUS, complaint_id=complaint_id, status=F.col("new_status"))

    def status_changes(moves: DataFrame) -> DataFrame:
        known = with_last_known(moves, "complaint_id", "seq", ["new_status", "worker_id"], bounds).join(stored, "complaint_id", "left")
        changes = known.withColumn("old_status", F.coalesce("prev_new_status", "_status")).where(
            F.col("new_status").isNotNull() & ~F.col("old_status").eqNullSafe(F.col("new_status")))
        return changes.select(*lifecycle.TRANSITION_COLUMNS, F.coalesce("prev_worker_id", "_worker").alias("held"))

    def freed_by(changes: DataFrame) -> DataFrame:
        return changes.where((F.col("new_status") == "resolved") & F.col("held").isNotNull()).select(F.col("held").alias("worker_id"), "seq")

    # A complaint that no request assigns keeps its worker, so when it frees them is known beforehand.
    alone = status_changes(commands.join(named, "complaint_id", "left_anti"))
    returned = events(freed_by(alone).union(joined).join(workers.select("worker_id", "ward_id"), "worker_id"), dispatch.FREED, worker_id=worker_id)
    fixed = keep(reduce(DataFrame.unionByName, [roster, asked, opening, changed, returned]), "events")

    progress = F.when(F.col("event") == dispatch.NEAREST, F.lit("in_progress"))
    elsewhere = fixed.limit(0)
    for turn in itertools.count():
        assigned = keep(dispatch.assign_in_order(fixed.unionByName(elsewhere)), f"assigned-{turn}")
        given = assigned.join(requests.select("seq", "event", ward.alias("_by")), "seq").join(places, "complaint_id").where("ward_id <> _by")
        latest = keep(events(given, dispatch.ELSEWHERE, complaint_id=complaint_id, worker_id=worker_id, status=progress), f"elsewhere-{turn}")
        same = latest.count() == elsewhere.count() and latest.join(elsewhere, ["ward_id", "seq", "worker_id"], "left_anti").isEmpty()
        elsewhere = latest
        if same:
            break

    moves = assigned.join(requests.select("seq", "ts", "event"), "seq").select(
        "complaint_id", "seq", "ts", progress.alias("new_status"), _null("string").alias("changed_by"), "worker_id")
    changes = keep(status_changes(commands.unionByName(moves)), "transitions")
    freed = freed_by(changes)
    transitions = changes.drop("held")
    final = lifecycle.stamp_resolved_at(t, transitions)
    holder = assigned.groupBy("complaint_id").agg(F.max_by("worker_id", "seq").alias("worker_id"))
    complaint = update_by_key(update_by_key(t.complaint, final, "complaint_id"), holder, "complaint_id")
    last = assigned.select("worker_id", "seq", F.lit(False).alias("free")).union(
        freed.select("worker_id", "seq", F.lit(True).alias("free")))
    worker = update_by_key(t.worker, last.groupBy("worker_id").agg(F.max_by("free", "seq").alias("is_available")), "worker_id")
    log = t.complaint_log.select(*SCHEMAS["complaint_log"].fieldNames()).unionByName(lifecycle.derive_audit_log(t, transitions))
    notes = outbox.trigger_notifications(t, transitions).withColumn("_order", F.col("seq") * 2).unionByName(
        outbox.status_notifications(t, transitions.where("changed_by is not null")).withColumn("_order", F.col("seq") * 2 + 1))
    unmet = requests.join(assigned.select("seq"), "seq", "left_anti").select(*COMMAND_COLUMNS, F.when(
        F.col("event") == dispatch.NEAREST, F.lit(dispatch.NO_WORKER)).otherwise(F.lit(dispatch.UNAVAILABLE)).alias("reason"))
    feedback = dedupe_requests(t.api_request.where(F.col("endpoint") == EP_FEEDBACK)).select(
        F.col("path_id").alias("complaint_id"), "seq", _null("string").alias("new_status"), F.lit(True).alias("_asks"))
    met = with_last_known(transitions.select("complaint_id", "seq", "new_status", F.lit(False).alias("_asks")).unionByName(feedback),
                          "complaint_id", "seq", ["new_status"], bounds).where("_asks").join(stored, "complaint_id", "left")
    return Outcome(
        transitions,
        status.rejected.unionByName(manual_rejected).unionByName(auto_rejected).unionByName(unmet),
        {"complaint": complaint, "worker": worker, "complaint_log": log,
         "notification": outbox.append_notifications(t, notes, "_order"),
         "status_at": met.select("seq", F.coalesce("prev_new_status", "_status").alias("status"))})

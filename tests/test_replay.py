"""Replay of the whole request log: table growth matches the per-kind operators and the SQL catalog works."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from wardline.operators import analytics, dispatch, intake
from wardline.plans import catalog, replay, timeline
from wardline.schema import SCHEMAS
from wardline.tables import Tables


def test_replay_publishes_every_table(spark, sf0001, scratch):
    t = Tables.read(spark, sf0001)
    out = replay.replay_requests(spark, t, scratch)
    rows = {r.table_name: (r.rows_before, r.rows_after) for r in out.result.collect()}
    assert len(rows) == 11
    for name, (before, after) in rows.items():
        assert os.path.isdir(os.path.join(scratch, f"{name}.parquet"))
        assert after >= before, name
    assert rows["app_user"][1] - rows["app_user"][0] == intake.register_users(t).result.count()
    assert rows["officer"][0] == rows["officer"][1]
    quarantine = out.rejected
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert quarantine.groupBy("seq", "kind").count().where("count > 1").count() == 0
    final = Tables.read(spark, scratch)
    assert final.complaint.groupBy("complaint_id").count().where("count > 1").count() == 0
    assert final.notification.groupBy("notification_id").count().where("count > 1").count() == 0
    assert final.complaint_log.groupBy("log_id").count().where("count > 1").count() == 0


def test_sql_catalog_matches_dataframe_jobs(spark, sf001):
    t = Tables.read(spark, sf001)
    report = catalog.all_wards_report(spark, t)
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, analytics.ward_scorecard(t).collect()))
    one = spark.sql("SELECT * FROM get_ward_summary(:w)", args={"w": 7}).collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in analytics.ward_summary(t, 7).collect()]
    unknown = spark.sql("SELECT * FROM get_ward_summary(:w)", args={"w": -5}).collect()
    assert [tuple(r) for r in unknown] == [(-5, None, 0, 0, 0, 0)]
    assert spark.sql("SELECT count(*) FROM active_complaints_view").first()[0] == t.complaint.where(
        F.col("status") != "resolved").join(t.citizen, "citizen_id", "left_semi").join(t.ward, "ward_id", "left_semi").count()


def test_replay_in_segments_keeps_ids_unique(spark, sf0001, scratch):
    t = Tables.read(spark, sf0001)
    out = replay.replay_requests(spark, t, scratch, segments=3)
    rows = {r.table_name: (r.rows_before, r.rows_after) for r in out.result.collect()}
    assert rows["app_user"][1] - rows["app_user"][0] == intake.register_users(t).result.count()
    final = Tables.read(spark, scratch)
    for name, key in (("complaint", "complaint_id"), ("notification", "notification_id"), ("complaint_log", "log_id"),
                      ("citizen", "citizen_id"), ("resource_usage", "usage_id")):
        assert final[name].groupBy(key).count().where("count > 1").count() == 0, name
    seen = out.rejected.select("seq").distinct().count()
    assert seen == out.rejected.count()


def _service_model(wards, workers, requests):
    """The service applying made-up requests one at a time."""
    complaint = {c: {"ward": w, "at": at, "status": "open", "resolved": None, "worker": None} for c, (w, at) in wards.items()}
    worker = {w: {"ward": ward, "at": at, "free": free} for w, (ward, at, free) in workers.items()}
    log, rejected, feedback = [], {}, {}

    def change(c, status, ts, author):
        old = complaint[c]["status"]
        if old != status:
            complaint[c].update(status=status, resolved=ts if status == "resolved" else None if old == "resolved" else complaint[c]["resolved"])
            log.extend((c, old, status, who) for who in ["system_trigger", author] if who)
            return True

    for seq, ts, kind, c, value in requests:
        if kind == "status":
            if change(c, value, ts, "Officer") and value == "resolved" and complaint[c]["worker"]:
                worker[complaint[c]["worker"]]["free"] = True
        elif kind == "worker":
            if worker[value]["free"]:
                worker[value]["free"], complaint[c]["worker"] = False, value
            else:
                rejected[seq] = "worker_unavailable"
        elif kind == "auto":
            near = [(abs(w["at"] - complaint[c]["at"]), i) for i, w in worker.items() if w["free"] and w["ward"] == complaint[c]["ward"]]
            if near:
                pick = min(near)[1]
                worker[pick]["free"], complaint[c]["worker"] = False, pick
                change(c, "in_progress", ts, None)
            else:
                rejected[seq] = "no_worker"
        elif complaint[c]["status"] == "resolved":
            feedback[c] = value
        else:
            rejected[seq] = "not_resolved"
    return complaint, worker, log, rejected, feedback


def test_replay_settles_a_ward_in_few_turns(spark, scratch):
    # Made-up requests: one worker, given to one complaint after the other as each is resolved.
    start, rows = datetime(2026, 4, 1, tzinfo=timezone.utc), []
    for c in range(1, 9):
        rows += [(2 * c, start, 1, "POST /complaints/{id}/auto-assign", c, None, None, None),
                 (2 * c + 1, start, 1, "PATCH /complaints/{id}/status", c, '{"status": "resolved", "changed_by": "Officer"}', None, None)]
    given = {
        "api_request": rows, "app_user": [(1, "o", "x", "officer", None, None, start)], "ward": [(1, "A", "Pune", None)],
        "worker": [(1, "w", "1", "road", 1, True, 18.5, 73.0)],
        "complaint": [(c, 1, 1, None, "d", "pothole", "low", "open", "a", None, 18.5, 73.0, start, None) for c in range(1, 9)],
    }
    t = Tables(spark, {n: spark.createDataFrame(given.get(n, []), SCHEMAS[n]) for n in SCHEMAS})
    out = timeline.replay_timeline(t, scratch)
    assert {r.complaint_id: r.worker_id for r in out.tables["complaint"].collect()} == {c: 1 for c in range(1, 9)}
    assert out.rejected.count() == 0
    assert len([f for f in os.listdir(scratch) if f.startswith("assigned-")]) <= 2


def test_replay_applies_kinds_in_request_order(spark, scratch):
    rng = random.Random(4)
    start = datetime(2026, 4, 1, tzinfo=timezone.utc)
    wards = {c: (c % 2 + 1, 73.0 + c * 0.013) for c in range(1, 13)}
    workers = {w: (w % 2 + 1, 73.0 + w * 0.0171, w != 3) for w in range(1, 7)}
    requests = [(1, start, "auto", 1, None), (2, start, "status", 1, "resolved"), (3, start, "feedback", 1, 5)]
    for seq in range(4, 200):
        kind = rng.choice(["status", "status", "worker", "auto", "feedback"])
        value = {"status": rng.choice(["open", "in_progress", "resolved", "resolved"]), "worker": rng.choice(list(workers)),
                 "auto": None, "feedback": rng.randint(1, 5)}[kind]
        requests.append((seq, start + timedelta(minutes=seq), kind, rng.choice(list(wards)), value))
    endpoint = {"status": ("PATCH", "status", lambda v: {"status": v, "changed_by": "Officer"}), "auto": ("POST", "auto-assign", None),
                "worker": ("PATCH", "worker", lambda v: {"worker_id": v}), "feedback": ("POST", "feedback", lambda v: {"rating": v})}
    rows = [(seq, ts, 1, f"{endpoint[k][0]} /complaints/{{id}}/{endpoint[k][1]}", c, None if v is None else json.dumps(endpoint[k][2](v)), None, None)
            for seq, ts, k, c, v in requests]
    given = {
        "api_request": rows, "app_user": [(1, "o", "x", "officer", None, None, start)],
        "ward": [(1, "A", "Pune", None), (2, "B", "Pune", None)],
        "worker": [(w, f"w{w}", "1", "road", ward, free, 18.5, at) for w, (ward, at, free) in workers.items()],
        "complaint": [(c, 1, ward, None, "d", "pothole", "low", "open", "a", None, 18.5, at, start, None) for c, (ward, at) in wards.items()],
        "citizen": [],
    }
    t = Tables(spark, {n: spark.createDataFrame(given.get(n, []), SCHEMAS[n]) for n in SCHEMAS})
    out = replay.replay_requests(spark, t, scratch)
    complaint, worker, log, rejected, feedback = _service_model(wards, workers, requests)
    utc = lambda ts: None if ts is None else ts.astimezone(timezone.utc)
    got = {r.complaint_id: (r.status, utc(r.resolved_at), r.worker_id) for r in out.tables["complaint"].collect()}
    assert got == {c: (s["status"], s["resolved"], s["worker"]) for c, s in complaint.items()}
    assert {r.worker_id: r.is_available for r in out.tables["worker"].collect()} == {w: s["free"] for w, s in worker.items()}
    entries = out.tables["complaint_log"].orderBy("log_id").collect()
    assert [(r.complaint_id, r.old_status, r.new_status, r.changed_by) for r in entries] == log
    assert [r.log_id for r in entries] == list(range(1, len(log) + 1))
    assert {r.seq: r.reason for r in out.rejected.collect()} == rejected
    assert {r.complaint_id: r.rating for r in out.tables["complaint_feedback"].collect()} == feedback

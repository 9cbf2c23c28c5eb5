"""Status lifecycle and outbox against reference SQL, a sequential model and small hand-made cases."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from wardline.operators import outbox as OB
from wardline.schema import SCHEMAS
from wardline.tables import Tables


T0 = datetime(2026, 4, 1, tzinfo=timezone.utc)


def _tables(spark, complaints, requests, users=None, workers=None):
    frames = {
        "complaint": spark.createDataFrame(complaints, SCHEMAS["complaint"]),
        "api_request": spark.createDataFrame(requests, SCHEMAS["api_request"]),
        "app_user": spark.createDataFrame(users or [(1, "officer.one", "x", "officer", None, 1, T0)], SCHEMAS["app_user"]),
        "worker": spark.createDataFrame(workers or [(7, "W", "1", "road", 1, False, 18.5, 73.8)], SCHEMAS["worker"]),
        "citizen": spark.createDataFrame([(1, "C", "9", "c@example.org", None, None)], SCHEMAS["citizen"]),
        "complaint_log": spark.createDataFrame([(100, 1, "open", "in_progress", "system_trigger", T0)], SCHEMAS["complaint_log"]),
    }
    return Tables(spark, frames)


def _complaint(cid, status, worker=None, resolved=None):
    return (cid, 1, 1, worker, "d", "pothole", "low", status, "a", None, 18.5, 73.8, T0 - timedelta(days=3), resolved)


def _status(seq, cid, status, who="Officer", user=1, body=None):
    return (seq, T0 + timedelta(minutes=seq), user, "PATCH /complaints/{id}/status", cid,
            body if body is not None else f'{{"status": "{status}", "changed_by": "{who}"}}', None, None)


def _sequential_model(complaints, requests, roles):
    """One-request-at-a-time replay of status requests, as the service applies them."""
    import json

    state = {c[0]: c[7] for c in complaints}
    out = []
    seen = set()
    for req in sorted(requests, key=lambda r: r[0]):
        seq, ts, user, endpoint, cid, body = req[:6]
        if seq in seen or endpoint != "PATCH /complaints/{id}/status":
            continue
        seen.add(seq)
        if roles.get(user) not in ("officer", "admin"):
            continue
        try:
            b = json.loads(body)
        except (TypeError, ValueError):
            continue
        if not isinstance(b, dict) or not isinstance(b.get("status"), str) or not isinstance(b.get("changed_by"), str):
            continue
        if b["status"] not in ("open", "in_progress", "resolved") or cid not in state:
            continue
        if state[cid] != b["status"]:
            out.append((cid, seq, state[cid], b["status"]))
            state[cid] = b["status"]
    return sorted(out)


def test_compose_messages_subjects(spark, sf001):
    t = Tables.read(spark, sf001)
    rows = OB.compose_messages(t).collect()
    assert rows
    for r in rows:
        assert r.recipient and r.attachment == f"complaint_report_{r.complaint_id}.pdf"
        assert r.subject.startswith(f"Your Complaint #{r.complaint_id} Status Updated — ") or r.subject.startswith(
            f"Complaint #{r.complaint_id} Registered — ")
    status_subjects = {r.subject.rsplit("— ", 1)[1] for r in rows if r.subject.startswith("Your")}
    assert status_subjects <= {"Open", "In Progress", "Resolved"}
    ids = [r.notification_id for r in rows]
    assert len(ids) == len(set(ids))
    sent = OB.mark_sent(t.notification, spark.createDataFrame([(ids[0],)], "id long"))
    flagged = sent.where(F.col("notification_id") == ids[0]).collect()[0]
    original = t.notification.where(F.col("notification_id") == ids[0]).collect()[0]
    assert flagged.is_sent and flagged.sent_at == original.sent_at
    assert sent.count() == t.notification.count()

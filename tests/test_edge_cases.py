"""Edge cases built by hand: boundaries of time, rounding, photos, feedback and advisories.

All names and texts are made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from wardline.operators import analytics, intake
from wardline.schema import SCHEMAS
from wardline.tables import Tables

AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def _c(cid, ward, status, filed, resolved=None, lat=18.5, lon=73.8):
    return (cid, 1, ward, None, "d", "crack", "low", status, "a", None, lat, lon, filed, resolved)


def _tables(spark, complaints, wards=None, **extra):
    frames = {
        "complaint": spark.createDataFrame(complaints, SCHEMAS["complaint"]),
        "ward": spark.createDataFrame(wards or [(1, "North", "Pune", None), (2, "North", "Pune", None),
                                                (3, "North ", "Pune", None)], SCHEMAS["ward"]),
        "citizen": spark.createDataFrame([(1, "C", "9", None, None, None)], SCHEMAS["citizen"]),
    }
    frames.update({k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in extra.items()})
    return Tables(spark, frames)


def test_calendar_day_counts_date_boundaries(spark):
    filed = datetime(2026, 3, 1, 23, 59, tzinfo=timezone.utc)
    t = _tables(spark, [_c(1, 1, "resolved", filed, filed + timedelta(minutes=2))])
    row = {r.ward_id: r for r in analytics.ward_scorecard_calendar(t, AS_OF).collect()}[1]
    assert row.avg_resolution_days == 1.0
    assert {r.ward_id: r for r in analytics.ward_scorecard(t, AS_OF).collect()}[1].avg_resolution_days == 0.0


def test_months_with_gaps_and_quarter_day_mean(spark):
    months = [datetime(2025, m, 10, tzinfo=timezone.utc) for m in (1, 2, 3, 5, 6, 9, 10, 12)]
    rows = [_c(i + 1, 1, "open", f) for i, f in enumerate(months)]
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows.append(_c(100, 2, "resolved", start, start + timedelta(hours=6)))     # 0.25 days
    rows.append(_c(101, 2, "resolved", start, None))                            # resolved, no time
    t = _tables(spark, rows)
    assert [r.month for r in analytics.monthly_trend(t).collect()] == ["2026-01", "2025-12", "2025-10", "2025-09",
                                                                       "2025-06", "2025-05"]
    by_name = {r.ward_name: tuple(r)[1:] for r in analytics.resolution_rate(t).collect()}
    assert by_name == {"North": (10, 2, 0.3)}
    card = {r.ward_id: r for r in analytics.ward_scorecard(t, AS_OF).collect()}
    assert card[2].resolved_complaints == 2 and card[2].avg_resolution_days == 0.3
    assert card[3].total_complaints == 0


def _req(seq, endpoint, body, path=None, user=1, photo=None, size=None):
    return (seq, AS_OF, user, endpoint, path, body, photo, size)


def test_photo_size_and_extension_boundaries(spark):
    body = ('{"citizen_id": 1, "ward_id": 1, "description": "d", "damage_type": "crack", "severity": "low", '
            '"address": "a"}')
    reqs = [_req(1, "POST /complaints", body, photo="a.JPG", size=5_242_880),
            _req(2, "POST /complaints", body, photo="b.jpg", size=5_242_881),
            _req(3, "POST /complaints", body, photo="c.gif", size=10),
            _req(4, "POST /complaints", body, photo="d.png", size=None),
            _req(5, "POST /complaints", body)]
    t = _tables(spark, [], api_request=reqs, app_user=[(1, "u", "x", "citizen", 1, None, AS_OF)])
    decided = {r.request_id: (r.accepted, r.reason) for r in intake.ingest_photos(t).collect()}
    assert decided == {1: (True, None), 2: (False, "size"), 3: (False, "extension"), 4: (False, "size")}
    out = intake.file_complaints(t)
    assert {r.request_id: r.photo_path for r in out.result.collect()} == {
        1: f"uploads/{int(AS_OF.timestamp())}_a.JPG", 5: None}
    assert {r.seq: r.reason for r in out.rejected.collect()} == {2: "photo_size", 3: "photo_extension", 4: "photo_size"}


def test_feedback_rules(spark):
    complaints = [_c(1, 1, "resolved", AS_OF), _c(2, 1, "open", AS_OF), _c(3, 1, "resolved", AS_OF)]
    fb = [(50, 1, 4, "fine", "p.jpg", AS_OF)]
    reqs = [_req(1, "POST /complaints/{id}/feedback", '{"rating": 0}', path=1),
            _req(2, "POST /complaints/{id}/feedback", '{"rating": 6}', path=1),
            _req(3, "POST /complaints/{id}/feedback", '{"rating": 5}', path=2),
            _req(4, "POST /complaints/{id}/feedback", '{"rating": 2, "comments": "late"}', path=1),
            _req(5, "POST /complaints/{id}/feedback", '{"rating": 3, "comments": null}', path=1),
            _req(6, "POST /complaints/{id}/feedback", '{"rating": 5}', path=3),
            _req(7, "POST /complaints/{id}/feedback", '{"rating": 5}', path=3, user=None)]
    t = _tables(spark, complaints, api_request=reqs, complaint_feedback=fb,
                app_user=[(1, "u", "x", "citizen", 1, None, AS_OF)])
    out = intake.upsert_feedback(t)
    rows = {r.complaint_id: (r.feedback_id, r.rating, r.comments, r.citizen_photo_path) for r in out.result.collect()}
    assert rows == {1: (50, 3, None, "p.jpg"), 3: (51, 5, None, None)}
    assert {r.seq: r.reason for r in out.rejected.collect()} == {
        1: "invalid_rating", 2: "invalid_rating", 3: "not_resolved", 7: "forbidden"}


def test_advisories_with_an_expiry_that_cannot_be_stored_are_rejected(spark):
    days = {1: "2000000000", 2: "3000000000", 3: "5"}
    t = _tables(spark, [], public_advisory=[], officer=[(1, "O", "1", "JE", None)],
                api_request=[_req(i, "POST /advisories", f'{{"title": "t", "message": "m", "valid_days": {d}}}', user=7)
                             for i, d in days.items()],
                app_user=[(7, "admin.one", "x", "admin", None, None, AS_OF)])
    out = intake.post_advisories(t)
    assert {r.seq: r.reason for r in out.rejected.collect()} == {1: "out_of_range", 2: "out_of_range"}
    assert [r.request_id for r in out.result.collect()] == [3]

"""A small hand-built city with results worked out by hand.

Names, phones and text are made up for the test. Ages are whole days before T0.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from wardline.operators import analytics, dispatch
from wardline.schema import SCHEMAS
from wardline.tables import Tables

T0 = datetime(2026, 4, 3, 13, 52, 15, 128045, tzinfo=timezone.utc)

# id, citizen, ward, worker, damage, severity, status, lat, lon, filed days ago, resolved days ago
COMPLAINTS = [
    (1, 1, 1, 1, "pothole", "critical", "resolved", 18.5310, 73.8476, 15, 5),
    (2, 6, 1, None, "crack", "low", "open", 18.5200, 73.8400, 12, None),
    (3, 3, 1, 2, "waterlogging", "medium", "resolved", 18.5260, 73.8530, 25, 15),
    (4, 2, 2, 3, "crack", "medium", "in_progress", 18.5074, 73.8077, 10, None),
    (5, 7, 2, 4, "pothole", "critical", "resolved", 18.5050, 73.8100, 20, 8),
    (6, 1, 2, None, "pothole", "medium", "open", 18.5070, 73.8060, 1, None),
    (7, 3, 3, 5, "waterlogging", "critical", "open", 18.5089, 73.9260, 9, None),
    (8, 8, 3, 6, "waterlogging", "medium", "in_progress", 18.4900, 73.9200, 6, None),
    (9, 5, 3, None, "crack", "critical", "open", 18.5150, 73.9350, 9, None),
    (10, 4, 4, 7, "subsidence", "critical", "open", 18.4854, 73.8026, 3, None),
    (11, 9, 4, None, "crack", "medium", "open", 18.4800, 73.7900, 2, None),
    (12, 6, 4, 7, "pothole", "medium", "in_progress", 18.4820, 73.7960, 4, None),
    (13, 5, 5, None, "pothole", "critical", "open", 18.5579, 73.8076, 8, None),
    (14, 10, 5, 8, "subsidence", "critical", "in_progress", 18.5600, 73.7850, 7, None),
    (15, 8, 5, None, "subsidence", "low", "open", 18.5630, 73.8120, 10, None),
]

# worker, ward, available, lat, lon
WORKERS = [
    (1, 1, True, 18.5308, 73.8474), (2, 1, True, 18.5250, 73.8500), (3, 2, True, 18.5074, 73.8077),
    (4, 2, False, 18.5040, 73.8120), (5, 3, True, 18.5089, 73.9260), (6, 3, True, 18.5000, 73.9200),
    (7, 4, True, 18.4854, 73.8026), (8, 5, False, 18.5579, 73.8076),
]


@pytest.fixture(scope="module")
def city(spark):
    def ago(days):
        return None if days is None else T0 - timedelta(days=days)

    complaints = [(c[0], c[1], c[2], c[3], f"complaint {c[0]}", c[4], c[5], c[6], f"{c[0]} Test Road", None, c[7], c[8],
                   ago(c[9]), ago(c[10])) for c in COMPLAINTS]
    frames = {
        "complaint": spark.createDataFrame(complaints, SCHEMAS["complaint"]),
        "ward": spark.createDataFrame([(w, f"Ward {w}", "Pune", 1 + w % 5) for w in range(1, 16)], SCHEMAS["ward"]),
        "officer": spark.createDataFrame([(o, f"Officer {o}", "0200000000", "Engineer", None) for o in range(1, 6)],
                                         SCHEMAS["officer"]),
        "citizen": spark.createDataFrame([(i, f"Citizen {i}", f"90000000{i:02d}", f"c{i}@example.org", None, None)
                                          for i in range(1, 11)], SCHEMAS["citizen"]),
        "worker": spark.createDataFrame([(w, f"Worker {w}", "9100000000", "road", ward, av, la, lo)
                                         for w, ward, av, la, lo in WORKERS], SCHEMAS["worker"]),
        "complaint_log": spark.createDataFrame([], SCHEMAS["complaint_log"]),
        "notification": spark.createDataFrame([], SCHEMAS["notification"]),
        "app_user": spark.createDataFrame([(1, "officer.one", "x", "officer", None, 1, T0)], SCHEMAS["app_user"]),
    }
    return Tables(spark, frames)


def test_scorecard(city):
    rows = {r.ward_id: tuple(r)[2:] for r in analytics.ward_scorecard(city, T0).collect()}
    assert rows[1] == (3, 1, 0, 2, 10.0, 1)
    assert rows[2] == (3, 1, 1, 1, 12.0, 1)
    assert rows[3] == (3, 2, 1, 0, None, 2)
    assert rows[4] == (3, 2, 1, 0, None, 0)
    assert rows[5] == (3, 2, 1, 0, None, 2)
    for w in range(6, 16):
        assert rows[w] == (0, 0, 0, 0, None, 0)


def test_trend_and_damage_mix(city):
    assert [tuple(r) for r in analytics.monthly_trend(city).collect()] == [("2026-04", 2), ("2026-03", 13)]
    assert [tuple(r) for r in analytics.damage_breakdown(city).collect()] == [
        ("pothole", 5, 33.3), ("crack", 4, 26.7), ("subsidence", 3, 20.0), ("waterlogging", 3, 20.0)]


def test_nearest_worker(city):
    got = {r.complaint_id: (r.worker_id, r.distance_km) for r in dispatch.nearest_worker(city).collect()}
    expected = {2: (2, 1.19), 6: (3, 0.18), 7: (5, 0.0), 9: (5, 1.17), 10: (7, 0.0), 11: (7, 1.46)}
    for cid, want in expected.items():
        assert got[cid] == want
    assert 13 not in got


def test_auto_assign_in_id_order(city, spark):
    reqs = [(i, T0, 1, "POST /complaints/{id}/auto-assign", cid, None, None, None)
            for i, cid in enumerate([2, 6, 7, 9, 10, 11, 13], start=1)]
    t = city.with_tables(api_request=spark.createDataFrame(reqs, SCHEMAS["api_request"]))
    out = dispatch.auto_assign(t)
    got = {r.complaint_id: (r.worker_id, r.distance_km) for r in out.result.collect()}
    assert got == {2: (2, 1.19), 6: (3, 0.18), 7: (5, 0.0), 9: (6, 2.3), 10: (7, 0.0)}
    assert {r.path_id: r.reason for r in out.rejected.collect()} == {11: "no_worker", 13: "no_worker"}

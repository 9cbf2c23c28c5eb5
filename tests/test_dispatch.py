"""Dispatch against brute force: nearest worker over all pairs, auto-assign against a sequential model."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wardline import jobs
from wardline.operators import dispatch as D
from wardline.schema import SCHEMAS
from wardline.tables import Tables

T0 = datetime(2026, 4, 1, tzinfo=timezone.utc)


def test_nearest_worker_matches_brute_force(spark, sf001):
    assert_same(jobs.nearest_worker(spark, sf001), duck(sf001, D.NEAREST_WORKER_SQL))


def test_assign_workers_matches_reference_sql(spark, sf001):
    assert_same(jobs.assign_workers(spark, sf001), duck(sf001, D.ASSIGN_WORKERS_SQL))


def _km(la1, lo1, la2, lo2):
    x = math.cos(math.radians(la1)) * math.cos(math.radians(la2)) * math.cos(math.radians(lo2) - math.radians(lo1)) + \
        math.sin(math.radians(la1)) * math.sin(math.radians(la2))
    return 6371.0 * math.acos(max(-1.0, min(1.0, x)))


def _auto_assign_model(t: Tables):
    """The service's one-request-at-a-time auto-assign, over collected rows."""
    roles = {r.user_id: r.role for r in t.app_user.collect()}
    comps = {r.complaint_id: r for r in t.complaint.collect()}
    workers = {r.worker_id: r for r in t.worker.collect()}
    free = {w for w, r in workers.items() if r.is_available}
    seen, out = set(), {}
    reqs = sorted((r for r in t.api_request.collect() if r.endpoint == "POST /complaints/{id}/auto-assign"),
                  key=lambda r: r.request_id)
    for r in reqs:
        if r.request_id in seen:
            continue
        seen.add(r.request_id)
        if roles.get(r.user_id) not in ("officer", "admin") or r.path_id not in comps:
            continue
        c = comps[r.path_id]
        if not c.latitude or not c.longitude:
            continue
        best = None
        for w in sorted(free):
            wr = workers[w]
            if wr.ward_id != c.ward_id or wr.base_latitude is None or wr.base_longitude is None:
                continue
            d = _km(c.latitude, c.longitude, wr.base_latitude, wr.base_longitude)
            if best is None or d < best[0]:
                best = (d, w)
        if best is None:
            continue
        free.discard(best[1])
        out[r.request_id] = (r.path_id, best[1], round(best[0], 2))
    return out


def test_auto_assign_equals_sequential_model(spark, sf001):
    t = Tables.read(spark, sf001)
    expected = _auto_assign_model(t)
    got = {r.request_id: (r.complaint_id, r.worker_id, r.distance_km) for r in D.auto_assign(t).result.collect()}
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][:2] == expected[k][:2]
        assert abs(got[k][2] - expected[k][2]) <= 0.010001


def _worker(wid, ward, lat, lon, available=True):
    return (wid, f"W{wid}", "1", "road", ward, available, lat, lon)


def _complaint(cid, ward, lat, lon, status="open"):
    return (cid, 1, ward, None, "d", "pothole", "low", status, "a", None, lat, lon, T0, None)


def _auto(seq, cid, user=1):
    return (seq, T0, user, "POST /complaints/{id}/auto-assign", cid, None, None, None)


def test_contention_each_worker_once_and_status_reopened(spark):
    workers = [_worker(1, 1, 18.50, 73.80), _worker(2, 1, 18.60, 73.90), _worker(3, 2, 18.5, 73.8, False),
               _worker(4, 1, 18.50, None)]
    complaints = [_complaint(10, 1, 18.51, 73.81), (*_complaint(11, 1, 18.51, 73.81, "resolved")[:-1], T0),
                  _complaint(12, 1, 18.51, 73.81), _complaint(13, 2, 18.5, 73.8), _complaint(14, 1, 0.0, 73.8)]
    reqs = [_auto(1, 10), _auto(2, 11), _auto(3, 12), _auto(4, 13), _auto(5, 14), _auto(6, 99), _auto(7, 10, user=None)]
    t = Tables(spark, {
        "worker": spark.createDataFrame(workers, SCHEMAS["worker"]),
        "complaint": spark.createDataFrame(complaints, SCHEMAS["complaint"]),
        "api_request": spark.createDataFrame(reqs, SCHEMAS["api_request"]),
        "app_user": spark.createDataFrame([(1, "o", "x", "officer", None, 1, T0)], SCHEMAS["app_user"]),
    })
    out = D.auto_assign(t)
    got = {r.request_id: r.worker_id for r in out.result.collect()}
    assert got == {1: 1, 2: 2}
    reasons = {r.seq: r.reason for r in out.rejected.collect()}
    assert reasons == {3: "no_worker", 4: "no_worker", 5: "no_coordinates", 6: "not_found", 7: "forbidden"}
    status = {r.complaint_id: (r.status, r.worker_id) for r in out.tables["complaint"].collect()}
    assert status[11] == ("in_progress", 2) and status[10] == ("in_progress", 1)
    assert out.tables["complaint"].where("resolved_at is not null").count() == 0  # reopened, so no longer resolved
    assert {r.worker_id for r in out.tables["worker"].where(~F.col("is_available")).collect()} == {1, 2, 3}
    assert {(r.complaint_id, r.old_status) for r in out.tables["transitions"].collect()} == {(10, "open"), (11, "resolved")}


def test_nearest_worker_ties_and_missing_longitude(spark):
    workers = [_worker(5, 1, 18.5, 73.8), _worker(3, 1, 18.5, 73.8), _worker(1, 1, 18.5, None)]
    t = Tables(spark, {
        "worker": spark.createDataFrame(workers, SCHEMAS["worker"]),
        "complaint": spark.createDataFrame([_complaint(1, 1, 18.52, 73.82), _complaint(2, 1, 0.0, 73.8)],
                                           SCHEMAS["complaint"]),
    })
    rows = D.nearest_worker(t).collect()
    assert [(r.complaint_id, r.worker_id) for r in rows] == [(1, 3)]


def test_greedy_equals_one_by_one_search():
    import numpy as np
    import pandas as pd

    rnd = np.random.default_rng(11)
    n = 300
    lat = np.concatenate([18.4 + rnd.random(n // 2) * 0.2, np.full(n // 4, 18.5), 18.52 + rnd.random(n - n // 2 - n // 4) * 0.001])
    lon = np.concatenate([73.7 + rnd.random(n // 2) * 0.3, np.full(n // 4, 73.8), 73.81 + rnd.random(n - n // 2 - n // 4) * 0.001])
    workers = pd.DataFrame({"worker_id": rnd.permutation(n) * 3 + 1, "wlat": lat, "wlon": lon})
    m = 350
    commands = pd.DataFrame({"seq": np.arange(m) * 7, "complaint_id": np.arange(m),
                             "lat": 18.38 + rnd.random(m) * 0.25, "lon": 73.68 + rnd.random(m) * 0.35})
    commands.loc[3, ["lat", "lon"]] = 60.0, -120.0  # far from every worker
    got = D.greedy_assign(commands, workers)
    free = {w.worker_id: (w.wlat, w.wlon) for w in workers.itertuples()}
    assert len(got) == n
    for r in got.itertuples():
        c = commands.loc[r.complaint_id]
        km = {w: _km(c.lat, c.lon, *at) for w, at in free.items()}
        best = min(km.values())
        # Sites a hair's breadth apart may differ in the last bit of the distance.
        assert km[r.worker_id] <= best + 1e-6
        assert r.worker_id == min(w for w in free if free[w] == free[r.worker_id])
        del free[r.worker_id]


def test_nearest_worker_far_from_a_dense_ward(spark):
    """Workers stored at (0, 0) and a complaint 50 degrees away still get the exact answer."""
    near = [(i, f"w{i}", 1, 18.5 + i % 20 * 0.003, 73.8 + i // 20 * 0.003) for i in range(1, 400)]
    cands = spark.createDataFrame([*near, (900, "origin", 1, 0.0, 0.0)], "worker_id long, name string, ward_id long, wlat double, wlon double")
    spots = [(1, 1, 18.53, 73.83), (2, 1, 60.0, 110.0), (3, 1, 1.0, 2.0), (4, 2, 18.5, 73.8)]
    points = spark.createDataFrame(spots, "pid long, ward_id long, lat double, lon double")
    got = {r.pid: r.distance_km for r in D.nearest_among(points, cands).collect()}
    every = points.join(cands, "ward_id").groupBy("pid").agg(F.min(D.great_circle_km(
        F.col("lat"), F.col("lon"), F.col("wlat"), F.col("wlon"))).alias("d"))
    assert got == {r.pid: r.d for r in every.collect()} and set(got) == {1, 2, 3}


def test_nearest_worker_compares_sites_within_a_row(spark):
    """Two places given under one id are judged apart, since nothing is gathered by id."""
    cands = spark.createDataFrame([(1, "a", 1, 18.5, 73.8), (2, "b", 1, 18.6, 73.9)], "worker_id long, name string, ward_id long, wlat double, wlon double")
    points = spark.createDataFrame([(7, 1, 18.501, 73.801), (7, 1, 18.601, 73.901)], "pid long, ward_id long, lat double, lon double")
    assert sorted(r.worker_id for r in D.nearest_among(points, cands).collect()) == [1, 2]

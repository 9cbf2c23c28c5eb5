"""Returning damage, misfiled wards and worker trips, compared with plain models over small invented cities."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.compare import assert_same, duck
from tests.test_history import T0, complaint, metres, tables
from wardline.operators import misfiled
from wardline.operators.misfiled import misfiled_wards
from wardline.operators.returns import FAILED_REPAIRS_SQL, failed_repairs
from wardline.operators.routes import worker_routes
from wardline.tables import Tables


def placed(row):
    return bool(row[10]) and bool(row[11])


def returns_one_by_one(rows, radius, days):
    out = set()
    for r in rows:
        if r[7] != "resolved" or not r[13] or not placed(r):
            continue
        again = sorted((f[12], f[0]) for f in rows if f[0] != r[0] and f[5] == r[5] and placed(f)
                       and r[13] < f[12] <= r[13] + timedelta(days=days) and round(1000 * metres(r[10:12], f[10:12])) <= 1000 * radius)
        if again:
            out.add((r[0], None, len(again), again[0][1], (again[0][0] - r[13]) // timedelta(days=1)))
    return out


def test_returns_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for i in range(1, 1201):
        filed = T0 + timedelta(hours=rng.randrange(0, 9000))
        # Half of them share one spot; some are resolved before they were filed.
        lat, lon = (18.5, 73.8) if i % 2 else (18.5 + rng.random() / 900, 73.8 + rng.random() / 900)
        status = rng.choice(["open", "resolved"])
        resolved = filed + timedelta(hours=rng.randrange(-300, 900)) if status == "resolved" and i % 9 else None
        rows.append(complaint(i, damage=rng.choice(["crack", "pothole"]), status=status, lat=rng.choice([lat] * 20 + [None, 0.0]), lon=lon,
                              filed=filed, resolved=resolved))
    got = failed_repairs(tables(spark, complaint=rows), days=30)
    assert {tuple(r) for r in got.collect()} == returns_one_by_one(rows, 25, 30)
    assert failed_repairs(tables(spark)).count() == 0


def test_returns_equal_sql(spark, sf0001):
    assert_same(failed_repairs(Tables.read(spark, sf0001)), duck(sf0001, FAILED_REPAIRS_SQL), key=["complaint_id"])


def test_returns_at_quiet_spots_need_no_running_counts(spark):
    rows = [complaint(1, status="resolved", lat=18.5, lon=73.8, resolved=T0), complaint(2, lat=18.5001, lon=73.8, filed=T0 + timedelta(days=3))]
    found = failed_repairs(tables(spark, complaint=rows))
    assert [tuple(r) for r in found.collect()] == [(1, None, 1, 2, 3)]
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()


def misfiled_one_by_one(rows, k, votes):
    rows = [r for r in rows if placed(r)]
    out = set()
    for r in rows:
        near = sorted((round(1000 * metres(r[10:12], o[10:12])), o[0], o[2]) for o in rows if o[0] != r[0])[:k]
        ward, n = Counter(w for _, _, w in near).most_common(1)[0]
        if len(near) == k and n >= votes and ward != r[2]:
            out.add((r[0], r[2], ward, n))
    return out


def test_misfiled_wards_equal_a_search_of_all_pairs(spark):
    rng = random.Random(6)
    rows = []
    for i in range(1, 701):
        lat, lon = 18.5 + rng.random() / 50, 73.8 + rng.random() / 50
        if i % 4 == 0:
            lat, lon = 18.51, 73.81  # a spot with many reports
        if i % 100 == 0:
            lat, lon = -33.0 + i / 500, 179.999  # far from everything
        ward = 1 if lon < 73.81 else 2
        rows.append(complaint(i, ward=rng.choice([ward] * 12 + [3 - ward]), lat=rng.choice([lat] * 30 + [None, 0.0]), lon=lon))
    expected = misfiled_one_by_one(rows, 15, 12)
    assert len(expected) > 10
    assert {tuple(r) for r in misfiled_wards(tables(spark, complaint=rows)).collect()} == expected


def test_most_neighbours_are_found_within_tiles(spark, monkeypatch):
    rng, alone, search = random.Random(8), [], misfiled.nearest_of_spots

    def counted(places, spots, *args):
        alone.append(spots.count())
        return search(places, spots, *args)

    monkeypatch.setattr(misfiled, "nearest_of_spots", counted)
    rows = [complaint(i, ward=rng.choice([1] * 9 + [2]), lat=18.5 + rng.random() / 50, lon=73.8 + rng.random() / 50) for i in range(1, 1501)]
    assert {tuple(r) for r in misfiled_wards(tables(spark, complaint=rows)).collect()} == misfiled_one_by_one(rows, 15, 12)
    assert sum(alone) < 500


def test_few_complaints_are_never_misfiled(spark):
    rows = [complaint(i, ward=1 if i == 1 else 2, lat=18.5, lon=73.8) for i in range(1, 17)]
    assert misfiled_wards(tables(spark, complaint=rows[:15])).count() == 0
    assert [tuple(r) for r in misfiled_wards(tables(spark, complaint=rows)).collect()] == [(1, 1, 2, 15)]
    with pytest.raises(ValueError):
        misfiled_wards(tables(spark), votes=7)


def trip_km(places, closed_at):
    route = [closed_at, *places, closed_at] if closed_at else [*places, places[0]]
    return sum(metres(a, b) for a, b in zip(route, route[1:])) / 1000


def test_no_single_change_makes_a_trip_shorter(spark):
    rng = random.Random(7)
    workers = [(w, f"worker {w}", "1", "road", 1, True, None if w == 3 else 18.5, 73.8) for w in (1, 2, 3, 4)]
    rows = []
    for i in range(1, 121):
        spot = (18.5 + rng.randrange(40) / 900, 73.8 + rng.randrange(40) / 900)
        row = list(complaint(i, status=rng.choice(["open", "in_progress", "resolved"]), lat=rng.choice([spot[0]] * 9 + [None]), lon=spot[1],
                             filed=T0 - timedelta(hours=i)))
        row[3] = rng.choice([1, 2, 3, 99, None])  # 99 is no worker
        rows.append(tuple(row))
    trips = defaultdict(list)
    by_id = {r[0]: r for r in rows}
    for r in worker_routes(tables(spark, complaint=rows, worker=workers)).collect():
        trips[r.worker_id].append((r.stop, r.complaint_id, r.leg_km))
    assert {i for t in trips.values() for _, i, _ in t} == {r[0] for r in rows if r[7] != "resolved" and r[3] in (1, 2, 3)}
    for worker, stops in trips.items():
        stops.sort()
        assert [s for s, _, _ in stops] == list(range(1, len(stops) + 1))
        visited = [by_id[i] for _, i, _ in stops if placed(by_id[i])]
        places = [r[10:12] for r in visited]
        later = [by_id[i] for _, i, _ in stops[len(places):]]
        assert later == sorted((r for r in later if not placed(r)), key=lambda r: (r[12], r[0]))
        base = None if worker == 3 else (18.5, 73.8)
        legs = [leg for _, _, leg in stops]
        before = [base, *places]
        expected = [metres(a, b) / 1000 if a else None for a, b in zip(before, places)] + [None] * len(later)
        assert [x is None for x in legs] == [x is None for x in expected]
        assert np.allclose([x for x in legs if x is not None], [x for x in expected if x is not None], atol=1e-6)
        length, n = trip_km(places, base), len(places)
        for i in range(n):
            rest = places[:i] + places[i + 1:]
            for j in range(n):
                assert trip_km(rest[:j] + [places[i]] + rest[j:], base) > length - 0.001
                if j > i:
                    assert trip_km(places[:i] + places[i:j + 1][::-1] + places[j + 1:], base) > length - 0.001

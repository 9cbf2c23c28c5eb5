"""Repair sites, status intervals, the daily backlog, merged citizens and open data on small tables made by the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from wardline.functions.geo import cells_within, grid_cell, short_distance_m
from wardline.operators.citizens import merge_citizens, phone_number
from wardline.operators.history import backlog_history, status_timeline
from wardline.operators.open_data import open_data
from wardline.operators.sites import repair_sites
from wardline.schema import SCHEMAS
from wardline.tables import Tables

T0 = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


def complaint(i, citizen=1, ward=1, damage="crack", status="open", lat=None, lon=None, filed=T0, resolved=None):
    return (i, citizen, ward, None, f"complaint {i}", damage, "low", status, "a road", None, lat, lon, filed, resolved)


def tables(spark, **rows) -> Tables:
    return Tables(spark, {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()})


def metres(a, b):
    (la1, lo1), (la2, lo2) = ([math.radians(x) for x in p] for p in (a, b))
    x = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(x))


def sites_in_order(rows, radius):
    """Each complaint in order of filing joins the earliest site in reach or founds one."""
    founders, site = defaultdict(list), {}
    for r in sorted(rows, key=lambda r: (r[12], r[0])):
        if r[7] == "resolved":
            continue
        place = (r[10], r[11])
        placed = all(place)
        near = next((f for f, p in founders[r[5]] if metres(p, place) <= radius), None) if placed else None
        if near is None and placed:
            founders[r[5]].append((r[0], place))
        site[r[0]] = near or r[0]
    groups = defaultdict(list)
    for r in rows:
        if r[0] in site:
            groups[site[r[0]]].append(r[1])
    return {(i, s, len(groups[s]), len(set(groups[s]))) for i, s in site.items()}


def test_sites_equal_the_sequential_rule(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1, 3001):
        if i <= 2000:  # a crowd at one junction
            lat, lon = 18.5 + rng.gauss(0, 2e-4), 73.8 + rng.gauss(0, 2e-4)
        elif i <= 2300:  # a road of places, each within reach of the next
            lat, lon = 18.6 + (i % 40) * 1.5e-4, 73.9
        else:
            lat, lon = rng.choice([(18.51, 73.81), (0.0, 73.8), (None, 73.8), (-0.00005, 179.99999), (0.00005, -179.99999)])
        rows.append(complaint(i, rng.randint(1, 400), rng.randint(1, 3), rng.choice(["crack", "pothole"]),
                              rng.choice(["open", "open", "in_progress", "resolved"]), lat, lon, T0 - timedelta(hours=rng.randint(0, 900))))
    t = tables(spark, complaint=rows)
    for radius in (25.0, 60.0):
        got = repair_sites(t, radius).collect()
        assert len(got) == len({r.complaint_id for r in got})
        assert {tuple(r) for r in got} == sites_in_order(rows, radius)
    assert repair_sites(tables(spark)).count() == 0


def test_a_street_reported_from_end_to_end_needs_few_rounds(spark):
    # 80 complaints, each 20 m from the one before, so every site depends on all that were filed earlier.
    rows = [complaint(i, lat=18.5, lon=73.8 + i * 20 / 105_450, filed=T0 + timedelta(hours=i)) for i in range(1, 81)]
    spark.sparkContext.setJobGroup("street", "repair sites of one street")
    got = {r.complaint_id: r.site_id for r in repair_sites(tables(spark, complaint=rows)).collect()}
    assert got == {i: i - (i + 1) % 2 for i in range(1, 81)}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("street")) < 60


def test_cells_around_a_place_hold_all_near_places(spark):
    rng = random.Random(9)
    pairs = []
    for _ in range(3000):
        lat, lon = rng.choice([0, 18.5, -33, 64]) + rng.uniform(-1e-3, 1e-3), rng.choice([73.8, 180, -180, 0]) + rng.uniform(-1e-3, 1e-3)
        pairs.append((lat, lon, lat + rng.uniform(-4e-4, 4e-4), lon + rng.uniform(-6e-4, 6e-4)))
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    cell = F.array_contains(cells_within(F.col("a"), F.col("b"), 30, 18), grid_cell(F.col("c"), F.col("d"), 18))
    rows = df.select(short_distance_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m"), cell.alias("found"),
                     (grid_cell(F.col("a"), F.col("b"), 18) == grid_cell(F.col("c"), F.col("d"), 18)).alias("same")).collect()
    assert all(r.found for r in rows if r.m <= 30) and sum(r.m <= 30 for r in rows) > 100
    assert all(r.m <= 18 * 1.415 for r in rows if r.same)


@pytest.mark.parametrize("ranges", [1, 5])
def test_intervals_of_purged_busy_and_unknown_complaints(spark, ranges):
    at = lambda m: T0 + timedelta(minutes=m)
    log = [(1, 1, "open", "in_progress", "system_trigger", at(5)), (2, 1, "open", "in_progress", "Officer", at(5)),
           (3, 1, "in_progress", "resolved", "system_trigger", at(5)),  # an interval of no length
           (4, 2, "resolved", "open", "system_trigger", at(1)),  # its older history is purged
           (5, 99, "open", "resolved", "system_trigger", at(1))]  # no such complaint
    flips = ["open", "in_progress"]
    log += [(100 + i, 3, flips[i % 2], flips[(i + 1) % 2], "system_trigger", at(i)) for i in range(300)]
    t = tables(spark, complaint_log=log, complaint=[
        complaint(1), complaint(2), complaint(3), complaint(4), complaint(5, status="resolved", resolved=at(9)), complaint(6, status="in_progress")])
    got = defaultdict(list)
    for r in sorted(status_timeline(t, ranges).collect(), key=lambda r: r.position):
        back = lambda v: v and v.astimezone(timezone.utc)
        got[r.complaint_id].append((r.position, r.status, back(r.started_at), back(r.ended_at)))
    assert got[1] == [(1, "open", T0, at(5)), (2, "in_progress", at(5), at(5)), (3, "resolved", at(5), None)]
    assert got[2] == [(1, "resolved", None, at(1)), (2, "open", at(1), None)]
    assert [p for p, *_ in got[3]] == list(range(1, 302))
    assert all(a[3] == b[2] for a, b in zip(got[3], got[3][1:])) and got[3][-1][3] is None
    assert (got[4], got[5], got[6]) == ([(1, "open", T0, None)], [(1, "resolved", at(9), None)], [(1, "in_progress", None, None)])
    assert 99 not in got


def test_backlog_has_no_gaps(spark):
    day = timedelta(days=1)
    t = tables(spark, ward=[(1, "A", "Pune", None), (2, "B", "Pune", None)], complaint=[
        complaint(1), complaint(2, status="resolved", resolved=T0 + 3 * day), complaint(3, status="resolved", filed=T0 + day),
        complaint(4, status="resolved", filed=T0 + 2 * day, resolved=T0 - day), complaint(5, ward=7), complaint(6, filed=T0 + 50 * day)])
    rows = {(r.ward_id, r.day): (r.filed, r.resolved, r.pending) for r in backlog_history(t, "2026-03-06T10:00:00Z").collect()}
    assert len(rows) == 10 and {d for _, d in rows} == {date(2026, 3, d) for d in range(1, 6)}
    assert [rows[1, date(2026, 3, d)] for d in range(1, 6)] == [(2, 0, 2), (0, 0, 2), (1, 0, 2), (0, 1, 1), (0, 0, 1)]
    assert all(rows[2, date(2026, 3, d)] == (0, 0, 0) for d in range(1, 6))


def test_merged_citizens_take_their_records_along(spark):
    phones = ["9000000001", "+91 90000-00001", "919000000001", "91900000000", "none", "n/a", "9000000002"]
    t = tables(spark, citizen=[(10 * i, f"Citizen {i}", p, None, None, None) for i, p in enumerate(phones, 1)],
               complaint=[complaint(1, 20), complaint(2, 30), complaint(3, 70)],
               notification=[(1, 1, 30, "m", T0, False)], app_user=[(1, "u", "x", "citizen", 20, None, T0), (2, "v", "x", "admin", None, None, T0)])
    out = merge_citizens(t)
    assert {tuple(r) for r in out.result.collect()} == {(20, 10, phones[1]), (30, 10, phones[2])}
    ids = {name: {r[0]: r[1] for r in df.select(df.columns[0], "citizen_id").collect()} for name, df in out.tables.items()}
    assert set(ids["citizen"]) == {10, 40, 50, 60, 70}
    assert ids["complaint"] == {1: 10, 2: 10, 3: 70} and ids["notification"] == {1: 10} and ids["app_user"] == {1: 10, 2: None}
    assert spark.range(1).select(phone_number(F.lit("x"))).first()[0] is None


def levels_one_by_one(rows, least):
    left, out = list(rows), []
    cut = lambda x, n: math.floor(abs(x) * 10**n + 0.5 + 1e-7) / 10**n if x else None
    for i, place in enumerate([lambda r: (r[2], cut(r[10], 3), cut(r[11], 3)), lambda r: (r[2], cut(r[10], 2), cut(r[11], 2)),
                               lambda r: (r[2], None, None), lambda r: (None, None, None)]):
        groups = defaultdict(list)
        for r in left:
            if i >= 2 or (r[10] and r[11]):
                groups[r[12].strftime("%Y-%m"), *place(r)].append(r)
        for key, members in groups.items():
            if len({r[1] for r in members}) >= least:
                out += [(*key, r[5], r[6], r[7]) for r in members]
                left = [r for r in left if r not in members]
    return out


def test_open_data_hides_places_of_few_citizens(spark):
    rng = random.Random(1)
    rows = [complaint(i, rng.randint(1, 40), rng.randint(1, 4), rng.choice(["crack", "pothole"]), "open",
                      rng.choice([18.5125, 18.5135, 18.52, 18.6 + rng.random() / 50, None, 0.0]), 73.8 + rng.choice([0.0005, 0.01]),
                      T0 + timedelta(days=rng.choice([0, 40, 80 + 30 * (i % 9)]))) for i in range(300)]
    got = open_data(tables(spark, complaint=rows))
    assert got.columns == ["month", "ward_id", "latitude", "longitude", "damage_type", "severity", "status"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(levels_one_by_one(rows, 5), key=str)

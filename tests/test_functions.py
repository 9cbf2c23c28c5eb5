"""Column helpers and the skew-safe numbering and sequence helpers against plain Python."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardline.functions import file_extension, round_ratio, timestamp_text
from wardline.functions.ids import assign_ids, rank_rows, with_range
from wardline.functions.sequence import with_previous


def _half_away(num: int, den: int, places: int) -> float:
    q = Fraction(num, den) * 10**places
    n = abs(q.numerator) * 2 + q.denominator
    r = n // (2 * q.denominator)
    return (r if q >= 0 else -r) / 10**places


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**12)), min_size=1, max_size=200))
def test_round_ratio_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.x for r in df.select(round_ratio(F.col("n"), F.col("d"), 1).alias("x")).collect()]
    assert got == [_half_away(n, d, 1) for n, d in pairs]


def test_round_ratio_edges(spark):
    df = spark.createDataFrame([(1, 4), (-1, 4), (5, 0), (3, 2)], "n long, d long")
    assert [r.x for r in df.select(round_ratio(F.col("n"), F.col("d"), 1).alias("x")).collect()] == [0.3, -0.3, None, 1.5]


def test_file_extension_and_timestamp_text(spark):
    names = [("IMG.JPG",), (".png",), ("a.b.Png",), ("noext",), ("dir/x.jpeg",), (None,)]
    df = spark.createDataFrame(names, "n string")
    assert [r.e for r in df.select(file_extension(F.col("n")).alias("e")).collect()] == ["jpg", "", "png", "", "jpeg", None]
    ts = spark.sql("SELECT TIMESTAMP'2026-03-27 13:52:15.128045' AS a, TIMESTAMP'2026-03-27 13:52:15' AS b")
    row = ts.select(timestamp_text(F.col("a")).alias("a"), timestamp_text(F.col("b")).alias("b")).first()
    assert (row.a, row.b) == ("2026-03-27 13:52:15.128045+00:00", "2026-03-27 13:52:15+00:00")


def _hot_rows(n_hot=3000, n_other=2000, seed=7):
    """One key holds most rows, spread over the whole order range."""
    rnd = random.Random(seed)
    seqs = rnd.sample(range(1, 10**7), n_hot + n_other)
    keys = [1] * n_hot + [rnd.randint(2, 400) for _ in range(n_other)]
    vals = [rnd.choice("abc") for _ in seqs]
    return list(zip(keys, seqs, vals))


def test_with_previous_matches_a_sequential_scan(spark):
    rows = _hot_rows()
    df = spark.createDataFrame(rows, "k long, seq long, v string")
    got = {(r.k, r.seq): r.prev_v for r in with_previous(df, "k", "seq", ["v"], chunks=16).collect()}
    last = {}
    expected = {}
    for k, seq, v in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[(k, seq)] = last.get(k)
        last[k] = v
    assert got == expected


def test_assign_ids_dense_in_order(spark):
    rows = _hot_rows()
    df = spark.createDataFrame(rows, "k long, seq long, v string")
    got = sorted((r.seq, r.id) for r in assign_ids(df, "seq", "id", 1000, buckets=16).collect())
    assert [i for _, i in got] == list(range(1001, 1001 + len(rows)))


def test_rank_rows_with_a_hot_text_value(spark):
    rnd = random.Random(3)
    names = ["Anu"] * 1500 + [rnd.choice(["Zed", " Anu", "anu", "Ánu", "Bo"]) + str(rnd.randint(0, 50)) for _ in range(800)]
    rows = [(i + 1, n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "id long, name string")
    got = sorted((r.position, r.name, r.id) for r in rank_rows(df, ["name", "id"], "position", buckets=16).collect())
    want = sorted(rows, key=lambda r: (r[1].encode("utf-8"), r[0]))
    assert [(n, i) for _, n, i in got] == [(n, i) for i, n in want]
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))


def test_update_by_key_patches_only_named_rows(spark):
    from wardline.operators.common import update_by_key

    table = spark.createDataFrame([(1, "a", True), (2, "b", True), (3, "c", False)], "id long, name string, ok boolean")
    patch = spark.createDataFrame([(2, None), (3, "z"), (9, "q")], "id long, name string")
    got = sorted(tuple(r) for r in update_by_key(table, patch, "id").collect())
    assert got == [(1, "a", True), (2, None, True), (3, "z", False)]


def test_display_helpers(spark):
    from wardline.functions import changed, coord_text, ellipsis, label, marker_class, or_placeholder

    df = spark.createDataFrame(
        [("in_progress", "critical", None, "x" * 60, 18.52031, 73.84, "open"),
         ("resolved", "low", "0", "short", None, 73.8, None)],
        "status string, severity string, phone string, address string, lat double, lon double, old string")
    rows = df.select(
        label(F.col("status")).alias("t"), label(F.col("status"), "upper").alias("u"),
        label(F.col("status"), "first").alias("f"), or_placeholder(F.col("phone"), "N/A").alias("p"),
        ellipsis(F.col("address")).alias("e"), coord_text(F.col("lat"), F.col("lon")).alias("c"),
        marker_class(F.col("status"), F.col("severity")).alias("m"), changed(F.col("old"), F.col("status")).alias("x"),
    ).collect()
    assert tuple(rows[0]) == ("In Progress", "IN PROGRESS", "In progress", "N/A", "x" * 50 + "...", "18.5203, 73.8400",
                              "critical", True)
    assert tuple(rows[1]) == ("Resolved", "RESOLVED", "Resolved", "N/A", "short", None, "resolved", True)


@pytest.mark.parametrize("cuts", [[], [5.0], [1.0, 2.0, 2.0, 7.0], [float(i) for i in range(255)]])
def test_range_of_a_value_is_the_number_of_cut_points_below_it(spark, cuts):
    values = [None, -1, 0, 1, 2, 3, 5, 7, 8, 128, 254, 255, 300]
    bounds = spark.createDataFrame([(cuts,)], "b array<double>").select("b").scalar()
    df = with_range(spark.createDataFrame([(v,) for v in values], "v long"), "r", F.col("v"), bounds)
    assert all(r.r == (0 if r.v is None else sum(c < r.v for c in cuts)) for r in df.collect())

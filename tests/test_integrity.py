"""Snapshot validation, orphan report and cascading delete against reference SQL and hand-made cases."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wardline import jobs
from wardline.operators import integrity as G
from wardline.schema import FOREIGN_KEYS, SCHEMAS
from wardline.tables import Tables

T0 = datetime(2026, 4, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_load_snapshot_matches_reference_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(jobs.load_snapshot(spark, folder), duck(folder, G.LOAD_SNAPSHOT_SQL))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_check_references_matches_reference_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(jobs.check_references(spark, folder), duck(folder, G.CHECK_REFERENCES_SQL))


def test_delete_cascade_matches_reference_sql(spark, sf001):
    assert_same(jobs.delete_cascade(spark, sf001), duck(sf001, G.DELETE_CASCADE_SQL))


def test_load_snapshot_reasons_and_publish(spark, odd, scratch):
    out = G.load_snapshot(spark, odd, scratch)
    rows = {r.table_name: r for r in out.result.collect()}
    for r in rows.values():
        assert r.rows_read == r.rows_accepted + r.rows_rejected
    complaint = spark.read.parquet(f"{scratch}/complaint.parquet")
    assert complaint.columns == SCHEMAS["complaint"].fieldNames()
    assert complaint.groupBy("complaint_id").count().where("count > 1").count() == 0
    assert complaint.where(F.col("status").isNull() | ~F.col("status").isin("open", "in_progress", "resolved")).count() == 0
    bad = spark.read.parquet(f"{scratch}/quarantine/complaint.parquet")
    assert bad.count() == rows["complaint"].rows_rejected
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_delete_cascade_small(spark):
    wards = [(1, "A", "Pune", None), (2, "B", "Pune", 9)]
    t = Tables(spark, {
        "ward": spark.createDataFrame(wards, SCHEMAS["ward"]),
        "officer": spark.createDataFrame([(9, "O", "1", "JE", 2)], SCHEMAS["officer"]),
        "worker": spark.createDataFrame([(5, "W", "1", "road", 2, True, None, None)], SCHEMAS["worker"]),
        "complaint": spark.createDataFrame([
            (10, 1, 2, 5, "d", "crack", "low", "open", "a", None, None, None, T0, None),
            (11, 1, 1, 5, "d", "crack", "low", "open", "a", None, None, None, T0, None)], SCHEMAS["complaint"]),
        "complaint_log": spark.createDataFrame([(1, 10, "open", "open", "x", T0), (2, 11, "open", "open", "x", T0)],
                                               SCHEMAS["complaint_log"]),
        "notification": spark.createDataFrame([(1, 10, 1, "m", T0, False)], SCHEMAS["notification"]),
        "complaint_feedback": spark.createDataFrame([], SCHEMAS["complaint_feedback"]),
        "resource_usage": spark.createDataFrame([], SCHEMAS["resource_usage"]),
        "public_advisory": spark.createDataFrame([(1, 2, 9, "t", "m", T0, T0), (2, None, 9, "t", "m", T0, T0)],
                                                 SCHEMAS["public_advisory"]),
    })
    out = G.delete_cascade(t, [2, 77])
    got = {r.table_name: (r.rows_removed, r.rows_nulled) for r in out.result.collect()}
    assert got == {"ward": (1, 0), "officer": (0, 1), "worker": (0, 1), "complaint": (1, 0), "complaint_log": (1, 0),
                   "notification": (1, 0), "complaint_feedback": (0, 0), "resource_usage": (0, 0),
                   "public_advisory": (1, 0)}
    assert [r.ward_id for r in out.tables["officer"].collect()] == [None]
    assert [r.advisory_id for r in out.tables["public_advisory"].collect()] == [2]


def test_orphans_are_counted_and_quarantined_on_every_edge(spark, sf0001):
    real = Tables.read(spark, sf0001)
    planted = {}
    for child in {c for c, _, _ in FOREIGN_KEYS}:
        columns = [c for ch, c, _ in FOREIGN_KEYS if ch == child]
        # One row points at missing parents everywhere, and one at none at all.
        lost = real[child].limit(1).withColumns({c: F.lit(-5).cast("long") for c in columns})
        free = real[child].limit(1).withColumns({c: F.lit(None).cast("long") for c in columns})
        planted[child] = real[child].unionByName(lost).unionByName(free)
    t = Tables(spark, {name: planted.get(name, real[name]) for name in G.SNAPSHOT_TABLES})
    out = G.check_references(t)
    before = {(r.child_table, r.child_column): r for r in G.check_references(real).result.collect()}
    rows = out.result.collect()
    assert {(r.child_table, r.child_column, r.parent_table) for r in rows} == set(FOREIGN_KEYS) and len(rows) == 15
    for r in rows:
        old = before[r.child_table, r.child_column]
        assert (r.rows_checked, r.orphan_rows) == (old.rows_checked + 1, old.orphan_rows + 1), r
        kept = out.tables[f"orphans/{r.child_table}.{r.child_column}"]
        assert kept.where(F.col(r.child_column) == -5).count() == 1 and kept.count() == r.orphan_rows


def test_whole_rows_are_not_shuffled_to_be_checked(spark, sf0001):
    complaint = G.load_snapshot(spark, sf0001).tables["complaint"]
    plan = complaint._jdf.queryExecution().executedPlan().toString()
    assert "parquet" in plan.lower() and "hashpartitioning" not in plan

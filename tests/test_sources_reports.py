"""JSON export and dumps (exact round trips), photo references and the report datasets."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wardline import jobs
from wardline.operators import reports as R
from wardline.schema import SCHEMAS
from wardline.sources import json_dump as J
from wardline.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


def test_json_dump_round_trip_with_offsets(spark, sf001, scratch):
    c = Tables.read(spark, sf001).complaint
    write_ist = c.where(F.col("ward_id") % 2 == 0)
    J.write_json_dump(c.where(F.col("ward_id") % 2 == 1), os.path.join(scratch, "a"), rows_per_file=500)
    J.write_json_dump(write_ist, os.path.join(scratch, "b"), rows_per_file=500, offset="+05:30")
    files = [os.path.join(dp, f) for dp, _, fs in os.walk(scratch) for f in fs if f.endswith(".txt")]
    assert len(files) > 2
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert len(lines) == 1 and lines[0].startswith("[") and lines[0].endswith("]")
    back = J.read_json_dump(spark, scratch)
    assert _rows(back) == _rows(c.select(*SCHEMAS["complaint"].fieldNames()))


@pytest.mark.parametrize("text", [
    '[{"complaint_id": 1, "filed_at": "2026-01-01 00:00:00+00:00"}, {"complaint_id": ',
    '[{"complaint_id": 1}, {"complaint_id": 2}',
    '[{"complaint_id": 1}, ',
    '[{"complaint_id": 1, "ward_id": }]',
    '{"complaint_id": 1}]',
    '[{"complaint_id": 1}][{"complaint_id": 2}]',
])
def test_malformed_dump_fails(spark, scratch, text):
    for name, content in (("good", '[{"complaint_id": 7}]'), ("bad", text)):
        with open(os.path.join(scratch, f"{name}.json"), "w", encoding="utf-8") as fh:
            fh.write(content)
    with pytest.raises(Exception):
        J.read_json_dump(spark, scratch).collect()


def test_one_line_is_read_by_several_tasks(spark, scratch):
    # Descriptions made up to look like the places where records start and end.
    texts = ['}, {"complaint_id": 5}]', "},{", "}]", "[", '\\"', "é }\n, "]
    rows = [{"complaint_id": i, "ward_id": None, "description": texts[i % len(texts)] * (i % 50)} for i in range(5000)]
    with open(os.path.join(scratch, "dump.json"), "w", encoding="utf-8") as fh:
        json.dump(rows, fh)
    with open(os.path.join(scratch, "none.json"), "w", encoding="utf-8") as fh:
        fh.write("[]\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        back = J.read_json_dump(spark, scratch).select("complaint_id", "ward_id", "description", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r[:3] for r in back) == [(r["complaint_id"], None, r["description"]) for r in rows]
    assert len({r.task for r in back}) > 5


def test_export_json_keeps_nulls_text_and_timestamp_form(spark, sf001):
    t = Tables.read(spark, sf001)
    recs = {r.complaint_id: json.loads(r.json) for r in jobs.export_json(spark, sf001).collect()}
    src = {r.complaint_id: r for r in t.complaint.collect()}
    assert recs.keys() == src.keys()
    for cid, rec in list(recs.items())[:2000]:
        row = src[cid]
        assert set(rec) == set(SCHEMAS["complaint"].fieldNames())
        for k in ("description", "address", "photo_path", "latitude", "longitude", "worker_id", "status"):
            assert rec[k] == getattr(row, k)
        for k in ("filed_at", "resolved_at"):
            v = getattr(row, k)
            if v is None:
                assert rec[k] is None
            else:
                want = v.replace(tzinfo=timezone.utc).isoformat(sep=" ")
                assert rec[k] == want


def test_analytics_report_matches_reference_sql(spark, sf001):
    assert_same(jobs.analytics_report(spark, sf001), duck(sf001, R.ANALYTICS_REPORT_SQL))


def test_receipts_one_per_complaint_with_history(spark, sf001):
    t = Tables.read(spark, sf001)
    rec = jobs.complaint_receipts(spark, sf001)
    assert rec.count() == jobs.complaint_detail(spark, sf001).count()
    logged = t.complaint_log.groupBy("complaint_id").count()
    row = rec.join(logged, "complaint_id").orderBy(F.desc("count"), "complaint_id").first()
    assert len(row.history_lines) == row["count"]
    assert row.body.startswith(f"Complaint Report #{row.complaint_id}\n")
    assert rec.where(F.col("worker_text") == "Unassigned").count() > 0

"""Intake queries against their reference SQL, plus invariants of accepted and rejected rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from wardline import jobs
from wardline.operators import intake as I
from wardline.tables import Tables

CASES = [
    ("dedupe_requests", I.DEDUPE_REQUESTS_SQL),
    ("authorize_commands", I.AUTHORIZE_COMMANDS_SQL),
    ("ingest_photos", I.INGEST_PHOTOS_SQL),
    ("register_citizens", I.REGISTER_CITIZENS_SQL),
    ("register_users", I.REGISTER_USERS_SQL),
    ("create_wards", I.CREATE_WARDS_SQL),
    ("create_workers", I.CREATE_WORKERS_SQL),
    ("file_complaints", I.FILE_COMPLAINTS_SQL),
    ("log_resources", I.LOG_RESOURCES_SQL),
    ("post_advisories", I.POST_ADVISORIES_SQL),
    ("upsert_feedback", I.UPSERT_FEEDBACK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001, sql))


OPERATORS = {
    "register_citizens": ("POST /citizens", I.register_citizens),
    "register_users": ("POST /register", I.register_users),
    "create_wards": ("POST /wards", I.create_wards),
    "create_workers": ("POST /workers", I.create_workers),
    "file_complaints": ("POST /complaints", I.file_complaints),
    "log_resources": ("POST /complaints/{id}/resources", I.log_resources),
    "post_advisories": ("POST /advisories", I.post_advisories),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_every_request_accepted_or_rejected_once(spark, sf001, name):
    endpoint, op = OPERATORS[name]
    t = Tables.read(spark, sf001)
    out = op(t)
    distinct = t.api_request.where(F.col("endpoint") == endpoint).select("request_id").distinct().count()
    accepted = out.result.count()
    rejected = out.rejected.select("seq").distinct().count()
    assert out.rejected.count() == rejected
    assert accepted + rejected == distinct
    assert out.result.join(out.rejected, out.result["request_id"] == out.rejected["seq"], "left_semi").count() == 0


def test_register_users_twice_adds_nothing(spark, sf001):
    t = Tables.read(spark, sf001)
    first = I.register_users(t)
    again = I.register_users(t.with_tables(app_user=first.tables["app_user"]))
    assert first.result.count() > 0
    assert again.result.count() == 0


def test_new_ids_are_dense_after_the_largest(spark, sf001):
    t = Tables.read(spark, sf001)
    rows = I.register_citizens(t).result.orderBy("request_id").collect()
    top = t.citizen.agg(F.max("citizen_id")).first()[0]
    assert [r.citizen_id for r in rows] == list(range(top + 1, top + 1 + len(rows)))

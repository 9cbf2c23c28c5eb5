"""Validated intake: turn API requests into new table rows, quarantining the rest.

Each operator takes the service tables (``api_request`` included) and returns
an :class:`Outcome`: the accepted rows, the rejected requests with the first
failed check as ``reason`` (checks run in the order the service applies them),
and the new version of the table it appends to. New ids continue from the
table's largest id, numbered by request order among accepted rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import add_days, body as B, file_extension
from wardline.functions.ids import assign_ids, max_id, value_bounds
from wardline.operators.common import Outcome
from wardline.schema import (
    DAMAGE_TYPES, DEFAULT_CITY, ENDPOINT_POLICY, EP_ADVISORY, EP_CITIZEN, EP_FEEDBACK, EP_FILE_COMPLAINT,
    EP_REGISTER, EP_RESOURCES, EP_WARD, EP_WORKER, MAX_PHOTO_BYTES, PHOTO_EXTENSIONS, ROLES, SCHEMAS,
    SEVERITIES, SKILLS,
)
from wardline.sources.requests import COMMAND_COLUMNS, commands_for, dedupe_requests, reason_chain, role_allowed, unique_by_key
from wardline.tables import Tables

FORBIDDEN = "forbidden"
INVALID_BODY = "invalid_body"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"
TOO_LONG = "too_long"
NOT_FOUND = "not_found"
DUPLICATE = "duplicate"

def _v() -> Column:
    return F.col("v")


def _trimmed(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _request_bounds(t: Tables):
    return value_bounds(t.api_request, "request_id")


def _split(cmds: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = cmds.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull()).select(*COMMAND_COLUMNS, "reason")
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    return accepted, rejected


def _exists(cmds: DataFrame, key_col: Column, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``key_col`` matches a parent key (a null key gives false).

    Written as a correlated EXISTS, which Spark plans as an existence join: no
    de-duplication of the parent and no fan-out when a parent key repeats.
    """
    keyed = cmds.withColumn(f"{flag}_key", key_col)
    hit = parent.where(F.col(parent_key) == F.col(f"{flag}_key").outer()).exists()
    return keyed.withColumn(flag, hit).drop(f"{flag}_key")


def _append(table: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    cols = SCHEMAS[name].fieldNames()
    return table.select(*cols).unionByName(rows.select(*cols))


def authorize_commands(t: Tables) -> Outcome:
    """One row per distinct request with the author's role and whether the endpoint policy allows it."""
    cmds = dedupe_requests(t.api_request)
    users = unique_by_key(t.app_user, "user_id", ["role"]).withColumnRenamed("user_id", "_uid")
    cmds = cmds.join(users, F.col("user_id") == F.col("_uid"), "left").drop("_uid")
    allowed = None
    for endpoint, policy in ENDPOINT_POLICY.items():
        cond = role_allowed(F.col("role"), policy)
        allowed = F.when(F.col("kind") == endpoint, cond) if allowed is None else allowed.when(F.col("kind") == endpoint, cond)
    cmds = cmds.withColumn("allowed", allowed.otherwise(F.lit(False)))
    result = cmds.select(F.col("seq").alias("request_id"), F.col("kind").alias("endpoint"), "user_id", "role", "allowed")
    rejected = cmds.where(~F.col("allowed")).select(*COMMAND_COLUMNS, F.lit(FORBIDDEN).alias("reason"))
    return Outcome(result.orderBy("request_id"), rejected)


def _first_per_value(cands: DataFrame, value: str, taken: DataFrame, taken_col: str) -> tuple[DataFrame, DataFrame]:
    """Split candidates into (winners, duplicates): a value already in ``taken`` or
    claimed by an earlier candidate is a duplicate. The earliest request per value
    is found by a map-side-combined ``min``, so a hot value stays cheap."""
    stored = taken.select(F.col(taken_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    fresh = cands.join(stored, F.col(value) == F.col("_v"), "left_anti")
    clash = cands.join(stored, F.col(value) == F.col("_v"), "left_semi")
    first = fresh.groupBy(value).agg(F.min("seq").alias("_first"))
    ranked = fresh.join(first, value)
    winners = ranked.where(F.col("seq") == F.col("_first")).drop("_first")
    later = ranked.where(F.col("seq") != F.col("_first")).drop("_first")
    dupes = clash.unionByName(later).select(*COMMAND_COLUMNS, F.lit(DUPLICATE).alias("reason"))
    return winners, dupes


def register_citizens(t: Tables) -> Outcome:
    """New citizens from signups unless the phone is registered; the first valid request per phone wins."""
    cmds = commands_for(t, EP_CITIZEN)
    reason = reason_chain(
        (~B.is_object(_v()), INVALID_BODY),
        (~B.is_text(_v(), "name") | ~B.is_text(_v(), "phone"), MISSING_FIELD),
        (~B.optional_ok(_v(), "email", B.is_text) | ~B.optional_ok(_v(), "address", B.is_text)
         | ~B.optional_ok(_v(), "ward_no", B.is_integer), WRONG_TYPE),
        ((F.length(B.get(_v(), "name", "string")) > 100) | (F.length(B.get(_v(), "phone", "string")) > 15)
         | F.coalesce(F.length(B.get(_v(), "email", "string")) > 150, F.lit(False)), TOO_LONG),
        (B.present(_v(), "ward_no") & B.get(_v(), "ward_no", "int").isNull(), "out_of_range"),
    )
    ok, rejected = _split(cmds, reason)
    ok = ok.withColumn("phone", B.get(_v(), "phone", "string"))
    winners, dupes = _first_per_value(ok, "phone", t.citizen, "phone")
    rows = assign_ids(winners, "seq", "citizen_id", max_id(t.citizen, "citizen_id"), bounds=_request_bounds(t)).select(
        "citizen_id", F.col("seq").alias("request_id"), B.get(_v(), "name", "string").alias("name"), "phone",
        B.get(_v(), "email", "string").alias("email"), B.get(_v(), "address", "string").alias("address"),
        B.get(_v(), "ward_no", "int").alias("ward_no"),
    )
    return Outcome(rows, rejected.unionByName(dupes), {"citizen": _append(t.citizen, rows, "citizen")})


def register_users(t: Tables) -> Outcome:
    """Accounts from registrations with a new username; the submitted hash and role are kept."""
    cmds = commands_for(t, EP_REGISTER)
    role_given = B.json_type(_v(), "role").isNotNull()
    reason = reason_chain(
        (~B.is_object(_v()), INVALID_BODY),
        (~B.is_text(_v(), "username") | ~B.is_text(_v(), "password_hash"), MISSING_FIELD),
        (role_given & ~F.coalesce(B.get(_v(), "role", "string").isin(*ROLES) & B.is_text(_v(), "role"), F.lit(False)),
         "invalid_role"),
        (F.length(B.get(_v(), "username", "string")) > 100, TOO_LONG),
    )
    ok, rejected = _split(cmds, reason)
    ok = ok.withColumn("username", B.get(_v(), "username", "string"))
    winners, dupes = _first_per_value(ok, "username", t.app_user, "username")
    rows = assign_ids(winners, "seq", "user_id", max_id(t.app_user, "user_id"), bounds=_request_bounds(t)).select(
        "user_id", F.col("seq").alias("request_id"), "username",
        B.get(_v(), "password_hash", "string").alias("hashed_password"),
        F.coalesce(B.get(_v(), "role", "string"), F.lit("citizen")).alias("role"),
        F.lit(None).cast("long").alias("citizen_id"), F.lit(None).cast("long").alias("officer_id"),
        F.col("ts").alias("created_at"),
    )
    return Outcome(rows, rejected.unionByName(dupes), {"app_user": _append(t.app_user, rows, "app_user")})


def create_wards(t: Tables) -> Outcome:
    """Wards from admin requests: trimmed text, a required name and 'Pune' for a blank city."""
    cmds = commands_for(t, EP_WARD)
    name = _trimmed(B.get(_v(), "ward_name", "string"))
    city = _trimmed(B.get(_v(), "city", "string"))
    cmds = _exists(cmds, B.get(_v(), "officer_id", "long"), t.officer, "officer_id", "_officer_ok")
    reason = reason_chain(
        (~role_allowed(F.col("role"), ENDPOINT_POLICY[EP_WARD]), FORBIDDEN),
        (~B.is_object(_v()), INVALID_BODY),
        (~B.is_text(_v(), "ward_name") | ~B.optional_ok(_v(), "city", B.is_text)
         | ~B.optional_ok(_v(), "officer_id", B.is_integer), WRONG_TYPE),
        (F.length(name) == 0, MISSING_FIELD),
        ((F.length(name) > 100) | F.coalesce(F.length(city) > 100, F.lit(False)), TOO_LONG),
        (B.present(_v(), "officer_id") & ~F.col("_officer_ok"), "unknown_officer"),
    )
    ok, rejected = _split(cmds, reason)
    rows = assign_ids(ok, "seq", "ward_id", max_id(t.ward, "ward_id"), bounds=_request_bounds(t)).select(
        "ward_id", F.col("seq").alias("request_id"), name.alias("ward_name"),
        F.when(F.coalesce(F.length(city), F.lit(0)) == 0, F.lit(DEFAULT_CITY)).otherwise(city).alias("city"),
        B.get(_v(), "officer_id", "long").alias("officer_id"),
    )
    return Outcome(rows, rejected, {"ward": _append(t.ward, rows, "ward")})


def create_workers(t: Tables) -> Outcome:
    """Field workers from admin requests, stored as available."""
    cmds = commands_for(t, EP_WORKER)
    name = _trimmed(B.get(_v(), "name", "string"))
    phone = _trimmed(B.get(_v(), "phone", "string"))
    cmds = _exists(cmds, B.get(_v(), "ward_id", "long"), t.ward, "ward_id", "_ward_ok")
    reason = reason_chain(
        (~role_allowed(F.col("role"), ENDPOINT_POLICY[EP_WORKER]), FORBIDDEN),
        (~B.is_object(_v()), INVALID_BODY),
        (~B.is_text(_v(), "name") | ~B.is_text(_v(), "phone") | ~B.is_text(_v(), "skill_type"), MISSING_FIELD),
        (~B.optional_ok(_v(), "ward_id", B.is_integer) | ~B.optional_ok(_v(), "base_latitude", B.is_number)
         | ~B.optional_ok(_v(), "base_longitude", B.is_number), WRONG_TYPE),
        ((F.length(name) == 0) | (F.length(phone) == 0), MISSING_FIELD),
        ((F.length(name) > 100) | (F.length(phone) > 15), TOO_LONG),
        (~B.get(_v(), "skill_type", "string").isin(*SKILLS), "invalid_skill"),
        (B.present(_v(), "ward_id") & ~F.col("_ward_ok"), "unknown_ward"),
    )
    ok, rejected = _split(cmds, reason)
    rows = assign_ids(ok, "seq", "worker_id", max_id(t.worker, "worker_id"), bounds=_request_bounds(t)).select(
        "worker_id", F.col("seq").alias("request_id"), name.alias("name"), phone.alias("phone"),
        B.get(_v(), "skill_type", "string").alias("skill_type"), B.get(_v(), "ward_id", "long").alias("ward_id"),
        F.lit(True).alias("is_available"), B.get(_v(), "base_latitude", "double").alias("base_latitude"),
        B.get(_v(), "base_longitude", "double").alias("base_longitude"),
    )
    return Outcome(rows, rejected, {"worker": _append(t.worker, rows, "worker")})


def photo_decision(photo_name: Column, photo_bytes: Column, received_at: Column) -> tuple[Column, Column, Column]:
    """(accepted, reason, photo_path) for an uploaded photo.

    Accepted are .jpg, .jpeg and .png in any case up to and including 5 MiB; an
    unknown size counts as too large. The stored path is
    'uploads/<epoch seconds of arrival>_<file name>'.
    """
    ext_ok = F.coalesce(file_extension(photo_name).isin(*PHOTO_EXTENSIONS), F.lit(False))
    size_ok = F.coalesce(photo_bytes <= MAX_PHOTO_BYTES, F.lit(False))
    reason = F.when(~ext_ok, F.lit("extension")).when(~size_ok, F.lit("size"))
    accepted = ext_ok & size_ok
    path = F.when(
        accepted,
        F.concat(F.lit("uploads/"), F.floor(F.unix_micros(received_at) / F.lit(1_000_000)).cast("string"),
                 F.lit("_"), photo_name),
    )
    return accepted, reason, path


def ingest_photos(t: Tables) -> DataFrame:
    """Which filing photos are accepted, why not, and the storage path of accepted ones."""
    cmds = dedupe_requests(t.api_request.where((F.col("endpoint") == EP_FILE_COMPLAINT) & F.col("photo_name").isNotNull()))
    accepted, reason, path = photo_decision(F.col("photo_name"), F.col("photo_bytes"), F.col("ts"))
    return cmds.select(
        F.col("seq").alias("request_id"), "photo_name", "photo_bytes", accepted.alias("accepted"),
        reason.alias("reason"), path.alias("photo_path"),
    )


def file_complaints(t: Tables, ids: str = "dense") -> Outcome:
    """New complaints from filings: checked for account, body, citizen, ward, photo, then enums.

    Stored as 'open' with no worker; filed_at is the arrival time. Coordinates
    are optional and not range-checked. ``ids='dense'`` numbers accepted filings
    after the largest complaint_id in request order; ``ids='request'`` uses the
    largest complaint_id plus the request_id, which is stable however the
    requests are split into batches.
    """
    cmds = commands_for(t, EP_FILE_COMPLAINT)
    cmds = _exists(cmds, B.get(_v(), "citizen_id", "long"), t.citizen, "citizen_id", "_citizen_ok")
    cmds = _exists(cmds, B.get(_v(), "ward_id", "long"), t.ward, "ward_id", "_ward_ok")
    has_photo = F.coalesce(F.length(F.col("photo_name")) > 0, F.lit(False))
    photo_ok, photo_reason, photo_path = photo_decision(F.col("photo_name"), F.col("photo_bytes"), F.col("ts"))
    reason = reason_chain(
        (~role_allowed(F.col("role"), ENDPOINT_POLICY[EP_FILE_COMPLAINT]), FORBIDDEN),
        (~B.is_object(_v()), INVALID_BODY),
        (~B.is_integer(_v(), "citizen_id") | ~B.is_integer(_v(), "ward_id") | ~B.is_text(_v(), "description")
         | ~B.is_text(_v(), "damage_type") | ~B.is_text(_v(), "severity") | ~B.is_text(_v(), "address"), MISSING_FIELD),
        (~B.optional_ok(_v(), "latitude", B.is_number) | ~B.optional_ok(_v(), "longitude", B.is_number), WRONG_TYPE),
        (~F.col("_citizen_ok"), "unknown_citizen"),
        (~F.col("_ward_ok"), "unknown_ward"),
        (has_photo & F.coalesce(photo_reason == "extension", F.lit(False)), "photo_extension"),
        (has_photo & F.coalesce(photo_reason == "size", F.lit(False)), "photo_size"),
        (~B.get(_v(), "damage_type", "string").isin(*DAMAGE_TYPES), "invalid_damage_type"),
        (~B.get(_v(), "severity", "string").isin(*SEVERITIES), "invalid_severity"),
    )
    ok, rejected = _split(cmds, reason)
    if ids == "request":
        numbered = ok.withColumn("complaint_id", max_id(t.complaint, "complaint_id") + F.col("seq"))
    else:
        numbered = assign_ids(ok, "seq", "complaint_id", max_id(t.complaint, "complaint_id"), bounds=_request_bounds(t))
    rows = numbered.select(
        F.col("seq").alias("request_id"), "complaint_id",
        B.get(_v(), "citizen_id", "long").alias("citizen_id"), B.get(_v(), "ward_id", "long").alias("ward_id"),
        B.get(_v(), "description", "string").alias("description"),
        B.get(_v(), "damage_type", "string").alias("damage_type"), B.get(_v(), "severity", "string").alias("severity"),
        F.lit("open").alias("status"), B.get(_v(), "address", "string").alias("address"),
        F.when(has_photo & photo_ok, photo_path).alias("photo_path"),
        B.get(_v(), "latitude", "double").alias("latitude"), B.get(_v(), "longitude", "double").alias("longitude"),
        F.col("ts").alias("filed_at"),
    )
    stored = rows.select(
        "complaint_id", "citizen_id", "ward_id", F.lit(None).cast("long").alias("worker_id"), "description",
        "damage_type", "severity", "status", "address", "photo_path", "latitude", "longitude", "filed_at",
        F.lit(None).cast("timestamp").alias("resolved_at"),
    )
    from wardline.operators import outbox

    tables = {"complaint": _append(t.complaint, stored, "complaint")}
    if t.has("notification") and t.has("citizen"):
        tables["notification"] = outbox.append_notifications(t, outbox.filed_notifications(t, rows), "request_id")
    return Outcome(rows, rejected, tables)


def _decimal_field(name: str, places: int = 2) -> Column:
    """A JSON number rounded half away from zero to ``places``; null if not representable."""
    return F.round(B.get(_v(), name, "decimal(38,18)"), places)


def log_resources(t: Tables) -> Outcome:
    """Material usage for existing complaints in any status, as two-place decimals."""
    cmds = commands_for(t, EP_RESOURCES)
    cmds = _exists(cmds, F.col("path_id"), t.complaint, "complaint_id", "_complaint_ok")
    q = _decimal_field("quantity")
    cost = _decimal_field("cost_estimate")
    q_big = q.isNull() | (F.abs(q) >= F.lit(10**8))
    cost_big = B.present(_v(), "cost_estimate") & (cost.isNull() | (F.abs(cost) >= F.lit(10**10)))
    reason = reason_chain(
        (~role_allowed(F.col("role"), ENDPOINT_POLICY[EP_RESOURCES]), FORBIDDEN),
        (~B.is_object(_v()), INVALID_BODY),
        (B.absent(_v(), "material_name") | B.absent(_v(), "quantity") | B.absent(_v(), "unit"), MISSING_FIELD),
        (~B.is_number(_v(), "quantity") | ~B.optional_ok(_v(), "cost_estimate", B.is_number)
         | ~B.is_text(_v(), "material_name") | ~B.is_text(_v(), "unit"), WRONG_TYPE),
        (~F.col("_complaint_ok"), NOT_FOUND),
        ((F.length(B.get(_v(), "material_name", "string")) > 100) | (F.length(B.get(_v(), "unit", "string")) > 50), TOO_LONG),
        (q_big | cost_big, "out_of_range"),
    )
    ok, rejected = _split(cmds, reason)
    rows = assign_ids(ok, "seq", "usage_id", max_id(t.resource_usage, "usage_id"), bounds=_request_bounds(t)).select(
        "usage_id", F.col("seq").alias("request_id"), F.col("path_id").alias("complaint_id"),
        B.get(_v(), "material_name", "string").alias("material_name"), q.cast("decimal(10,2)").alias("quantity"),
        B.get(_v(), "unit", "string").alias("unit"), cost.cast("decimal(12,2)").alias("cost_estimate"),
        F.col("ts").alias("logged_at"),
    )
    return Outcome(rows, rejected, {"resource_usage": _append(t.resource_usage, rows, "resource_usage")})


def post_advisories(t: Tables, fallback_officer: int = 1) -> Outcome:
    """Advisories from officer requests; the author's officer (or officer 1) signs, expiry is arrival plus valid_days."""
    cmds = commands_for(t, EP_ADVISORY)
    cmds = _exists(cmds, B.get(_v(), "ward_id", "long"), t.ward, "ward_id", "_ward_ok")
    reason = reason_chain(
        (~role_allowed(F.col("role"), ENDPOINT_POLICY[EP_ADVISORY]), FORBIDDEN),
        (~B.is_object(_v()), INVALID_BODY),
        (~B.is_text(_v(), "title") | ~B.is_text(_v(), "message"), MISSING_FIELD),
        ((B.json_type(_v(), "valid_days").isNotNull() & ~B.is_integer(_v(), "valid_days"))
         | ~B.optional_ok(_v(), "ward_id", B.is_integer), WRONG_TYPE),
        (B.present(_v(), "ward_id") & ~F.col("_ward_ok"), "unknown_ward"),
        (F.length(B.get(_v(), "title", "string")) > 255, TOO_LONG),
        (B.present(_v(), "valid_days") & ~F.coalesce(B.get(_v(), "valid_days", "int").between(
            F.datediff(F.lit("0001-01-02"), "ts"), F.datediff(F.lit("9999-12-30"), "ts")), F.lit(False)), "out_of_range"),
    )
    ok, rejected = _split(cmds, reason)
    days = F.coalesce(B.get(_v(), "valid_days", "int"), F.lit(7))
    rows = assign_ids(ok, "seq", "advisory_id", max_id(t.public_advisory, "advisory_id"), bounds=_request_bounds(t)).select(
        "advisory_id", F.col("seq").alias("request_id"), B.get(_v(), "ward_id", "long").alias("ward_id"),
        F.coalesce(F.col("officer_id"), F.lit(fallback_officer)).cast("long").alias("officer_id"),
        B.get(_v(), "title", "string").alias("title"), B.get(_v(), "message", "string").alias("message"),
        add_days(F.col("ts"), days).alias("valid_until"), F.col("ts").alias("created_at"),
    )
    return Outcome(rows, rejected, {"public_advisory": _append(t.public_advisory, rows, "public_advisory")})


def upsert_feedback(t: Tables, status_at: DataFrame | None = None) -> Outcome:
    """Merge feedback requests into the one-row-per-complaint table; the latest valid request wins.

    An existing row keeps its feedback_id and photo path; a missing or null
    comment overwrites with null. New complaints get ids after the largest,
    in complaint_id order. A complaint must be resolved: by its stored status, or by that in
    ``status_at`` (seq, status), which tells what it was when each request arrived.
    """
    cmds = commands_for(t, EP_FEEDBACK)
    status = unique_by_key(t.complaint, "complaint_id", ["status"]).select(
        F.col("complaint_id").alias("_cid"), F.col("status").alias("_status"), F.lit(True).alias("_found")
    )
    cmds = cmds.join(status, F.col("path_id") == F.col("_cid"), "left")
    if status_at is not None:
        cmds = cmds.drop("_status").join(status_at.select("seq", F.col("status").alias("_status")), "seq", "left")
    rating = B.get(_v(), "rating", "int")
    reason = reason_chain(
        (F.col("role").isNull(), FORBIDDEN),
        (~B.is_object(_v()), INVALID_BODY),
        (~B.is_integer(_v(), "rating") | ~B.optional_ok(_v(), "comments", B.is_text), WRONG_TYPE),
        (F.col("_found").isNull(), NOT_FOUND),
        (F.col("_status") != "resolved", "not_resolved"),
        (~rating.between(1, 5), "invalid_rating"),
    )
    ok, rejected = _split(cmds, reason)
    latest = ok.groupBy(F.col("path_id").alias("complaint_id")).agg(
        F.max_by(F.struct(rating.alias("rating"), B.get(_v(), "comments", "string").alias("comments"),
                          F.col("ts").alias("submitted_at"), F.col("seq").alias("request_id")), F.col("seq")).alias("w")
    ).select("complaint_id", "w.*")
    existing = unique_by_key(
        t.complaint_feedback, "complaint_id", ["feedback_id", "rating", "comments", "citizen_photo_path", "submitted_at"]
    )
    merged = existing.join(latest.withColumnRenamed("rating", "_r").withColumnRenamed("comments", "_c")
                           .withColumnRenamed("submitted_at", "_s"), "complaint_id", "full_outer")
    hit = F.col("request_id").isNotNull()
    merged = merged.select(
        "feedback_id", "complaint_id",
        F.when(hit, F.col("_r")).otherwise(F.col("rating")).alias("rating"),
        F.when(hit, F.col("_c")).otherwise(F.col("comments")).alias("comments"),
        "citizen_photo_path",
        F.when(hit, F.col("_s")).otherwise(F.col("submitted_at")).alias("submitted_at"),
    )
    old = merged.where(F.col("feedback_id").isNotNull())
    new = assign_ids(
        merged.where(F.col("feedback_id").isNull()).drop("feedback_id"), "complaint_id", "feedback_id",
        max_id(t.complaint_feedback, "feedback_id"), bounds=value_bounds(t.complaint, "complaint_id"),
    )
    table = old.unionByName(new.select(*old.columns))
    return Outcome(table, rejected, {"complaint_feedback": table})


# Reference SQL (DuckDB dialect) stating what each intake query returns, over
# views named after the tables; tests compare the Spark jobs with it.
def _requests_sql(endpoint: str) -> str:
    return f"""
  r AS (
    SELECT DISTINCT ON (request_id) request_id, received_at, user_id, path_id, photo_name, photo_bytes,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS b, body
    FROM api_request WHERE endpoint = '{endpoint}' ORDER BY request_id),
  u AS (SELECT DISTINCT ON (user_id) user_id, role, officer_id FROM app_user WHERE user_id IS NOT NULL
        ORDER BY user_id, role, officer_id, citizen_id),
  q AS (SELECT r.*, u.role, u.officer_id AS author_officer FROM r LEFT JOIN u ON r.user_id = u.user_id)"""


def _jt(field: str) -> str:
    return f"coalesce(json_type(b, '$.{field}'), 'MISSING')"


def _is_text(field: str) -> str:
    return f"{_jt(field)} = 'VARCHAR'"


def _is_int(field: str) -> str:
    return f"{_jt(field)} IN ('UBIGINT', 'BIGINT')"


def _is_num(field: str) -> str:
    return f"{_jt(field)} IN ('UBIGINT', 'BIGINT', 'DOUBLE')"


def _opt(field: str, check: str) -> str:
    return f"({_jt(field)} IN ('MISSING', 'NULL') OR {check})"


REGISTER_CITIZENS_SQL = f"""
WITH {_requests_sql(EP_CITIZEN)},
c AS (SELECT *, CASE
    WHEN b IS NULL THEN 'invalid_body'
    WHEN NOT ({_is_text('name')} AND {_is_text('phone')}) THEN 'missing_field'
    WHEN NOT ({_opt('email', _is_text('email'))} AND {_opt('address', _is_text('address'))}
              AND {_opt('ward_no', _is_int('ward_no'))}) THEN 'wrong_type'
    WHEN length(b->>'name') > 100 OR length(b->>'phone') > 15 OR coalesce(length(b->>'email'), 0) > 150
      THEN 'too_long' END AS reason FROM q),
ok AS (SELECT * FROM c WHERE reason IS NULL
       AND b->>'phone' NOT IN (SELECT phone FROM citizen WHERE phone IS NOT NULL)),
win AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY b->>'phone' ORDER BY request_id) = 1)
SELECT (SELECT coalesce(max(citizen_id), 0) FROM citizen) + row_number() OVER (ORDER BY request_id) AS citizen_id,
       request_id, b->>'name' AS name, b->>'phone' AS phone, b->>'email' AS email, b->>'address' AS address,
       CAST(b->>'ward_no' AS INTEGER) AS ward_no
FROM win ORDER BY request_id
"""

REGISTER_USERS_SQL = f"""
WITH {_requests_sql(EP_REGISTER)},
c AS (SELECT *, CASE
    WHEN b IS NULL THEN 'invalid_body'
    WHEN NOT ({_is_text('username')} AND {_is_text('password_hash')}) THEN 'missing_field'
    WHEN {_jt('role')} <> 'MISSING' AND NOT ({_is_text('role')} AND b->>'role' IN ('citizen', 'officer', 'admin'))
      THEN 'invalid_role'
    WHEN length(b->>'username') > 100 THEN 'too_long' END AS reason FROM q),
ok AS (SELECT * FROM c WHERE reason IS NULL
       AND b->>'username' NOT IN (SELECT username FROM app_user WHERE username IS NOT NULL)),
win AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY b->>'username' ORDER BY request_id) = 1)
SELECT (SELECT coalesce(max(user_id), 0) FROM app_user) + row_number() OVER (ORDER BY request_id) AS user_id,
       request_id, b->>'username' AS username, b->>'password_hash' AS hashed_password,
       coalesce(b->>'role', 'citizen') AS role, CAST(NULL AS BIGINT) AS citizen_id, CAST(NULL AS BIGINT) AS officer_id,
       received_at AS created_at
FROM win ORDER BY request_id
"""

_TRIM = "regexp_replace(regexp_replace(b->>'{f}', '^\\s+', ''), '\\s+$', '')"

CREATE_WARDS_SQL = f"""
WITH {_requests_sql(EP_WARD)},
c AS (SELECT *, {_TRIM.format(f='ward_name')} AS name, {_TRIM.format(f='city')} AS city, CASE
    WHEN coalesce(role, '') <> 'admin' THEN 'forbidden'
    WHEN b IS NULL THEN 'invalid_body'
    WHEN NOT ({_is_text('ward_name')} AND {_opt('city', _is_text('city'))} AND {_opt('officer_id', _is_int('officer_id'))})
      THEN 'wrong_type'
    WHEN length({_TRIM.format(f='ward_name')}) = 0 THEN 'missing_field'
    WHEN length({_TRIM.format(f='ward_name')}) > 100 OR coalesce(length({_TRIM.format(f='city')}), 0) > 100
      THEN 'too_long'
    WHEN {_jt('officer_id')} NOT IN ('MISSING', 'NULL')
         AND CAST(b->>'officer_id' AS BIGINT) NOT IN (SELECT officer_id FROM officer WHERE officer_id IS NOT NULL)
      THEN 'unknown_officer' END AS reason FROM q)
SELECT (SELECT coalesce(max(ward_id), 0) FROM ward) + row_number() OVER (ORDER BY request_id) AS ward_id,
       request_id, name AS ward_name, CASE WHEN coalesce(length(city), 0) = 0 THEN 'Pune' ELSE city END AS city,
       CAST(b->>'officer_id' AS BIGINT) AS officer_id
FROM c WHERE reason IS NULL ORDER BY request_id
"""

CREATE_WORKERS_SQL = f"""
WITH {_requests_sql(EP_WORKER)},
c AS (SELECT *, {_TRIM.format(f='name')} AS tname, {_TRIM.format(f='phone')} AS tphone, CASE
    WHEN coalesce(role, '') <> 'admin' THEN 'forbidden'
    WHEN b IS NULL THEN 'invalid_body'
    WHEN NOT ({_is_text('name')} AND {_is_text('phone')} AND {_is_text('skill_type')}) THEN 'missing_field'
    WHEN NOT ({_opt('ward_id', _is_int('ward_id'))} AND {_opt('base_latitude', _is_num('base_latitude'))}
              AND {_opt('base_longitude', _is_num('base_longitude'))}) THEN 'wrong_type'
    WHEN length({_TRIM.format(f='name')}) = 0 OR length({_TRIM.format(f='phone')}) = 0 THEN 'missing_field'
    WHEN length({_TRIM.format(f='name')}) > 100 OR length({_TRIM.format(f='phone')}) > 15 THEN 'too_long'
    WHEN b->>'skill_type' NOT IN ('road', 'drainage', 'electrical') THEN 'invalid_skill'
    WHEN {_jt('ward_id')} NOT IN ('MISSING', 'NULL')
         AND CAST(b->>'ward_id' AS BIGINT) NOT IN (SELECT ward_id FROM ward WHERE ward_id IS NOT NULL)
      THEN 'unknown_ward' END AS reason FROM q)
SELECT (SELECT coalesce(max(worker_id), 0) FROM worker) + row_number() OVER (ORDER BY request_id) AS worker_id,
       request_id, tname AS name, tphone AS phone, b->>'skill_type' AS skill_type,
       CAST(b->>'ward_id' AS BIGINT) AS ward_id, true AS is_available,
       CAST(b->>'base_latitude' AS DOUBLE) AS base_latitude, CAST(b->>'base_longitude' AS DOUBLE) AS base_longitude
FROM c WHERE reason IS NULL ORDER BY request_id
"""

_EXT = ("CASE WHEN regexp_replace(photo_name, '^\\.+', '') LIKE '%.%' "
        "THEN lower(regexp_extract(photo_name, '\\.([^.]*)$', 1)) ELSE '' END")

INGEST_PHOTOS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_request
           WHERE endpoint = 'POST /complaints' AND photo_name IS NOT NULL ORDER BY request_id),
d AS (SELECT *, {_EXT} IN ('jpg', 'jpeg', 'png') AS ext_ok, coalesce(photo_bytes <= 5242880, false) AS size_ok FROM r)
SELECT request_id, photo_name, photo_bytes, ext_ok AND size_ok AS accepted,
       CASE WHEN NOT ext_ok THEN 'extension' WHEN NOT size_ok THEN 'size' END AS reason,
       CASE WHEN ext_ok AND size_ok
            THEN 'uploads/' || CAST(epoch_us(received_at) // 1000000 AS VARCHAR) || '_' || photo_name END AS photo_path
FROM d ORDER BY request_id
"""

FILE_COMPLAINTS_SQL = f"""
WITH {_requests_sql(EP_FILE_COMPLAINT)},
c AS (SELECT *, coalesce(length(photo_name), 0) > 0 AS has_photo,
             {_EXT} IN ('jpg', 'jpeg', 'png') AS ext_ok, coalesce(photo_bytes <= 5242880, false) AS size_ok FROM q),
d AS (SELECT *, CASE
    WHEN role IS NULL THEN 'forbidden'
    WHEN b IS NULL THEN 'invalid_body'
    WHEN NOT ({_is_int('citizen_id')} AND {_is_int('ward_id')} AND {_is_text('description')}
              AND {_is_text('damage_type')} AND {_is_text('severity')} AND {_is_text('address')}) THEN 'missing_field'
    WHEN NOT ({_opt('latitude', _is_num('latitude'))} AND {_opt('longitude', _is_num('longitude'))}) THEN 'wrong_type'
    WHEN CAST(b->>'citizen_id' AS BIGINT) NOT IN (SELECT citizen_id FROM citizen WHERE citizen_id IS NOT NULL)
      THEN 'unknown_citizen'
    WHEN CAST(b->>'ward_id' AS BIGINT) NOT IN (SELECT ward_id FROM ward WHERE ward_id IS NOT NULL) THEN 'unknown_ward'
    WHEN has_photo AND NOT coalesce(ext_ok, false) THEN 'photo_extension'
    WHEN has_photo AND NOT size_ok THEN 'photo_size'
    WHEN b->>'damage_type' NOT IN ('pothole', 'crack', 'waterlogging', 'subsidence') THEN 'invalid_damage_type'
    WHEN b->>'severity' NOT IN ('low', 'medium', 'critical') THEN 'invalid_severity' END AS reason FROM c)
SELECT request_id,
       (SELECT coalesce(max(complaint_id), 0) FROM complaint) + row_number() OVER (ORDER BY request_id) AS complaint_id,
       CAST(b->>'citizen_id' AS BIGINT) AS citizen_id, CAST(b->>'ward_id' AS BIGINT) AS ward_id,
       b->>'description' AS description, b->>'damage_type' AS damage_type, b->>'severity' AS severity,
       'open' AS status, b->>'address' AS address,
       CASE WHEN has_photo THEN 'uploads/' || CAST(epoch_us(received_at) // 1000000 AS VARCHAR) || '_' || photo_name
       END AS photo_path,
       CAST(b->>'latitude' AS DOUBLE) AS latitude, CAST(b->>'longitude' AS DOUBLE) AS longitude,
       received_at AS filed_at
FROM d WHERE reason IS NULL ORDER BY request_id
"""

LOG_RESOURCES_SQL = f"""
WITH {_requests_sql(EP_RESOURCES)},
c AS (SELECT *, round(TRY_CAST(b->>'quantity' AS DECIMAL(38, 10)), 2) AS qty,
             round(TRY_CAST(b->>'cost_estimate' AS DECIMAL(38, 10)), 2) AS cost FROM q),
d AS (SELECT *, CASE
    WHEN coalesce(role, '') NOT IN ('officer', 'admin') THEN 'forbidden'
    WHEN b IS NULL THEN 'invalid_body'
    WHEN {_jt('material_name')} IN ('MISSING', 'NULL') OR {_jt('quantity')} IN ('MISSING', 'NULL')
         OR {_jt('unit')} IN ('MISSING', 'NULL') THEN 'missing_field'
    WHEN NOT ({_is_num('quantity')} AND {_opt('cost_estimate', _is_num('cost_estimate'))}
              AND {_is_text('material_name')} AND {_is_text('unit')}) THEN 'wrong_type'
    WHEN path_id IS NULL OR path_id NOT IN (SELECT complaint_id FROM complaint WHERE complaint_id IS NOT NULL)
      THEN 'not_found'
    WHEN length(b->>'material_name') > 100 OR length(b->>'unit') > 50 THEN 'too_long'
    WHEN qty IS NULL OR abs(qty) >= 100000000
         OR ({_jt('cost_estimate')} NOT IN ('MISSING', 'NULL') AND (cost IS NULL OR abs(cost) >= 10000000000))
      THEN 'out_of_range' END AS reason FROM c)
SELECT (SELECT coalesce(max(usage_id), 0) FROM resource_usage) + row_number() OVER (ORDER BY request_id) AS usage_id,
       request_id, path_id AS complaint_id, b->>'material_name' AS material_name,
       CAST(qty AS DECIMAL(10, 2)) AS quantity, b->>'unit' AS unit, CAST(cost AS DECIMAL(12, 2)) AS cost_estimate,
       received_at AS logged_at
FROM d WHERE reason IS NULL ORDER BY request_id
"""

POST_ADVISORIES_SQL = f"""
WITH {_requests_sql(EP_ADVISORY)},
d AS (SELECT *, CASE
    WHEN coalesce(role, '') NOT IN ('officer', 'admin') THEN 'forbidden'
    WHEN b IS NULL THEN 'invalid_body'
    WHEN NOT ({_is_text('title')} AND {_is_text('message')}) THEN 'missing_field'
    WHEN ({_jt('valid_days')} <> 'MISSING' AND NOT {_is_int('valid_days')}) OR NOT {_opt('ward_id', _is_int('ward_id'))}
      THEN 'wrong_type'
    WHEN {_jt('ward_id')} NOT IN ('MISSING', 'NULL')
         AND CAST(b->>'ward_id' AS BIGINT) NOT IN (SELECT ward_id FROM ward WHERE ward_id IS NOT NULL) THEN 'unknown_ward'
    WHEN length(b->>'title') > 255 THEN 'too_long' END AS reason FROM q)
SELECT (SELECT coalesce(max(advisory_id), 0) FROM public_advisory) + row_number() OVER (ORDER BY request_id)
         AS advisory_id,
       request_id, CAST(b->>'ward_id' AS BIGINT) AS ward_id, coalesce(author_officer, 1) AS officer_id,
       b->>'title' AS title, b->>'message' AS message,
       received_at + to_days(CAST(coalesce(CAST(b->>'valid_days' AS BIGINT), 7) AS INTEGER)) AS valid_until,
       received_at AS created_at
FROM d WHERE reason IS NULL ORDER BY request_id
"""

UPSERT_FEEDBACK_SQL = f"""
WITH {_requests_sql(EP_FEEDBACK)},
s AS (SELECT DISTINCT ON (complaint_id) complaint_id, status FROM complaint WHERE complaint_id IS NOT NULL
      ORDER BY complaint_id, status),
d AS (SELECT q.*, s.status, s.complaint_id AS found, CASE
    WHEN role IS NULL THEN 'forbidden'
    WHEN b IS NULL THEN 'invalid_body'
    WHEN NOT ({_is_int('rating')} AND {_opt('comments', _is_text('comments'))}) THEN 'wrong_type'
    WHEN s.complaint_id IS NULL THEN 'not_found'
    WHEN s.status <> 'resolved' THEN 'not_resolved'
    WHEN CAST(b->>'rating' AS BIGINT) NOT BETWEEN 1 AND 5 THEN 'invalid_rating' END AS reason
    FROM q LEFT JOIN s ON q.path_id = s.complaint_id),
win AS (SELECT path_id AS complaint_id, CAST(b->>'rating' AS INTEGER) AS rating, b->>'comments' AS comments,
               received_at AS submitted_at
        FROM d WHERE reason IS NULL QUALIFY row_number() OVER (PARTITION BY path_id ORDER BY request_id DESC) = 1),
old AS (SELECT DISTINCT ON (complaint_id) * FROM complaint_feedback WHERE complaint_id IS NOT NULL
        ORDER BY complaint_id, feedback_id, rating, comments, citizen_photo_path, submitted_at),
kept AS (
  SELECT o.feedback_id, o.complaint_id, coalesce(w.rating, o.rating) AS rating,
         CASE WHEN w.complaint_id IS NOT NULL THEN w.comments ELSE o.comments END AS comments,
         o.citizen_photo_path, coalesce(w.submitted_at, o.submitted_at) AS submitted_at
  FROM old o LEFT JOIN win w ON o.complaint_id = w.complaint_id),
fresh AS (
  SELECT (SELECT coalesce(max(feedback_id), 0) FROM complaint_feedback) + row_number() OVER (ORDER BY w.complaint_id)
           AS feedback_id,
         w.complaint_id, w.rating, w.comments, CAST(NULL AS VARCHAR) AS citizen_photo_path, w.submitted_at
  FROM win w WHERE w.complaint_id NOT IN (SELECT complaint_id FROM old))
SELECT * FROM kept UNION ALL SELECT * FROM fresh
"""

AUTHORIZE_COMMANDS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, endpoint, user_id FROM api_request ORDER BY request_id),
u AS (SELECT DISTINCT ON (user_id) user_id, role FROM app_user WHERE user_id IS NOT NULL ORDER BY user_id, role,
      officer_id, citizen_id)
SELECT r.request_id, r.endpoint, r.user_id, u.role,
       CASE WHEN r.endpoint IN ('POST /wards', 'POST /workers') THEN coalesce(u.role = 'admin', false)
            WHEN r.endpoint IN ('PATCH /complaints/{id}/status', 'PATCH /complaints/{id}/worker',
                                'POST /complaints/{id}/auto-assign', 'POST /complaints/{id}/resources',
                                'POST /advisories') THEN coalesce(u.role IN ('officer', 'admin'), false)
            WHEN r.endpoint IN ('POST /complaints', 'POST /complaints/{id}/feedback') THEN u.role IS NOT NULL
            WHEN r.endpoint IN ('POST /citizens', 'POST /register') THEN true
            ELSE false END AS allowed
FROM r LEFT JOIN u ON r.user_id = u.user_id ORDER BY r.request_id
"""

DEDUPE_REQUESTS_SQL = """
SELECT DISTINCT ON (request_id) request_id AS seq, received_at AS ts, user_id, endpoint AS kind, path_id, body,
       photo_name, photo_bytes,
       body IS NULL OR coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS body_valid
FROM api_request ORDER BY request_id
"""

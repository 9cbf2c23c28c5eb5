"""Declared schemas, enum domains and column constraints of the service tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Enum domains, exact lower-case text.
SKILLS = ("road", "drainage", "electrical")
DAMAGE_TYPES = ("pothole", "crack", "waterlogging", "subsidence")
SEVERITIES = ("low", "medium", "critical")
STATUSES = ("open", "in_progress", "resolved")
ROLES = ("citizen", "officer", "admin")

SYSTEM_AUTHOR = "system_trigger"
DEFAULT_CITY = "Pune"
MAX_PHOTO_BYTES = 5 * 1024 * 1024
PHOTO_EXTENSIONS = ("jpg", "jpeg", "png")

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "officer": _struct(("officer_id", L), ("name", S), ("phone", S), ("designation", S), ("ward_id", L)),
    "ward": _struct(("ward_id", L), ("ward_name", S), ("city", S), ("officer_id", L)),
    "citizen": _struct(("citizen_id", L), ("name", S), ("phone", S), ("email", S), ("address", S), ("ward_no", I)),
    "worker": _struct(
        ("worker_id", L), ("name", S), ("phone", S), ("skill_type", S), ("ward_id", L),
        ("is_available", B), ("base_latitude", D), ("base_longitude", D),
    ),
    "complaint": _struct(
        ("complaint_id", L), ("citizen_id", L), ("ward_id", L), ("worker_id", L), ("description", S),
        ("damage_type", S), ("severity", S), ("status", S), ("address", S), ("photo_path", S),
        ("latitude", D), ("longitude", D), ("filed_at", TS), ("resolved_at", TS),
    ),
    "complaint_log": _struct(
        ("log_id", L), ("complaint_id", L), ("old_status", S), ("new_status", S), ("changed_by", S), ("changed_at", TS),
    ),
    "app_user": _struct(
        ("user_id", L), ("username", S), ("hashed_password", S), ("role", S), ("citizen_id", L),
        ("officer_id", L), ("created_at", TS),
    ),
    "notification": _struct(
        ("notification_id", L), ("complaint_id", L), ("citizen_id", L), ("message", S), ("sent_at", TS), ("is_sent", B),
    ),
    "complaint_feedback": _struct(
        ("feedback_id", L), ("complaint_id", L), ("rating", I), ("comments", S), ("citizen_photo_path", S),
        ("submitted_at", TS),
    ),
    "resource_usage": _struct(
        ("usage_id", L), ("complaint_id", L), ("material_name", S), ("quantity", T.DecimalType(10, 2)), ("unit", S),
        ("cost_estimate", T.DecimalType(12, 2)), ("logged_at", TS),
    ),
    "public_advisory": _struct(
        ("advisory_id", L), ("ward_id", L), ("officer_id", L), ("title", S), ("message", S), ("valid_until", TS),
        ("created_at", TS),
    ),
    "api_request": _struct(
        ("request_id", L), ("received_at", TS), ("user_id", L), ("endpoint", S), ("path_id", L), ("body", S),
        ("photo_name", S), ("photo_bytes", L),
    ),
    "mail_event": _struct(("event_id", L), ("notification_id", L), ("event", S), ("event_at", TS), ("reply", S)),
}

SNAPSHOT_TABLES = (
    "officer", "ward", "citizen", "worker", "complaint", "complaint_log", "app_user", "notification",
    "complaint_feedback", "resource_usage", "public_advisory",
)

KEYS = {name: SCHEMAS[name].fieldNames()[0] for name in SNAPSHOT_TABLES}

NOT_NULL = {
    "officer": ("officer_id", "name", "phone", "designation"),
    "ward": ("ward_id", "ward_name", "city"),
    "citizen": ("citizen_id", "name", "phone"),
    "worker": ("worker_id", "name", "phone", "skill_type", "is_available"),
    "complaint": (
        "complaint_id", "citizen_id", "ward_id", "description", "damage_type", "severity", "status", "address",
        "filed_at",
    ),
    "complaint_log": ("log_id", "complaint_id", "old_status", "new_status", "changed_by", "changed_at"),
    "app_user": ("user_id", "username", "hashed_password", "role", "created_at"),
    "notification": ("notification_id", "complaint_id", "citizen_id", "message", "sent_at", "is_sent"),
    "complaint_feedback": ("feedback_id", "complaint_id", "rating", "submitted_at"),
    "resource_usage": ("usage_id", "complaint_id", "material_name", "quantity", "unit", "logged_at"),
    "public_advisory": ("advisory_id", "officer_id", "title", "message", "valid_until", "created_at"),
}

ENUM_COLUMNS = {
    "worker": {"skill_type": SKILLS},
    "complaint": {"damage_type": DAMAGE_TYPES, "severity": SEVERITIES, "status": STATUSES},
    "app_user": {"role": ROLES},
}

# Bounded text columns: maximum length in characters.
MAX_LENGTH = {
    "officer": {"name": 100, "phone": 15, "designation": 100},
    "ward": {"ward_name": 100, "city": 100},
    "citizen": {"name": 100, "phone": 15, "email": 150},
    "worker": {"name": 100, "phone": 15},
    "complaint": {"photo_path": 255},
    "complaint_log": {"changed_by": 100},
    "app_user": {"username": 100, "hashed_password": 255},
    "resource_usage": {"material_name": 100, "unit": 50},
    "public_advisory": {"title": 255},
    "complaint_feedback": {"citizen_photo_path": 255},
}

# Columns unique besides the key.
UNIQUE = {"citizen": ("phone",), "app_user": ("username",), "complaint_feedback": ("complaint_id",)}

# Parents a row needs (NOT NULL foreign keys checked at load).
REQUIRED_PARENTS = {
    "complaint": (("citizen_id", "citizen"), ("ward_id", "ward")),
    "complaint_log": (("complaint_id", "complaint"),),
    "notification": (("complaint_id", "complaint"),),
    "complaint_feedback": (("complaint_id", "complaint"),),
    "resource_usage": (("complaint_id", "complaint"),),
}

# Every foreign-key edge: (child table, child column, parent table).
FOREIGN_KEYS = (
    ("officer", "ward_id", "ward"),
    ("worker", "ward_id", "ward"),
    ("complaint", "ward_id", "ward"),
    ("public_advisory", "ward_id", "ward"),
    ("ward", "officer_id", "officer"),
    ("app_user", "officer_id", "officer"),
    ("public_advisory", "officer_id", "officer"),
    ("complaint", "citizen_id", "citizen"),
    ("app_user", "citizen_id", "citizen"),
    ("notification", "citizen_id", "citizen"),
    ("complaint", "worker_id", "worker"),
    ("complaint_log", "complaint_id", "complaint"),
    ("notification", "complaint_id", "complaint"),
    ("complaint_feedback", "complaint_id", "complaint"),
    ("resource_usage", "complaint_id", "complaint"),
)

# Delete behaviour of each edge when the parent row goes: "cascade" or "set_null".
ON_DELETE = {
    ("officer", "ward_id"): "set_null",
    ("worker", "ward_id"): "set_null",
    ("complaint", "ward_id"): "cascade",
    ("public_advisory", "ward_id"): "cascade",
    ("ward", "officer_id"): "set_null",
    ("app_user", "officer_id"): "set_null",
    ("public_advisory", "officer_id"): "cascade",
    ("complaint", "citizen_id"): "cascade",
    ("app_user", "citizen_id"): "set_null",
    ("notification", "citizen_id"): "cascade",
    ("complaint", "worker_id"): "set_null",
    ("complaint_log", "complaint_id"): "cascade",
    ("notification", "complaint_id"): "cascade",
    ("complaint_feedback", "complaint_id"): "cascade",
    ("resource_usage", "complaint_id"): "cascade",
}

# Endpoints of the request log.
EP_FILE_COMPLAINT = "POST /complaints"
EP_STATUS = "PATCH /complaints/{id}/status"
EP_ASSIGN = "PATCH /complaints/{id}/worker"
EP_AUTO_ASSIGN = "POST /complaints/{id}/auto-assign"
EP_FEEDBACK = "POST /complaints/{id}/feedback"
EP_RESOURCES = "POST /complaints/{id}/resources"
EP_CITIZEN = "POST /citizens"
EP_REGISTER = "POST /register"
EP_ADVISORY = "POST /advisories"
EP_WARD = "POST /wards"
EP_WORKER = "POST /workers"

ENDPOINTS = (
    EP_FILE_COMPLAINT, EP_STATUS, EP_ASSIGN, EP_AUTO_ASSIGN, EP_FEEDBACK, EP_RESOURCES, EP_CITIZEN,
    EP_REGISTER, EP_ADVISORY, EP_WARD, EP_WORKER,
)

# Which roles may call an endpoint; None means no account is needed, "any" means any account.
ENDPOINT_POLICY: dict[str, tuple[str, ...] | str | None] = {
    EP_WARD: ("admin",),
    EP_WORKER: ("admin",),
    EP_STATUS: ("officer", "admin"),
    EP_ASSIGN: ("officer", "admin"),
    EP_AUTO_ASSIGN: ("officer", "admin"),
    EP_RESOURCES: ("officer", "admin"),
    EP_ADVISORY: ("officer", "admin"),
    EP_FILE_COMPLAINT: "any",
    EP_FEEDBACK: "any",
    EP_CITIZEN: None,
    EP_REGISTER: None,
}

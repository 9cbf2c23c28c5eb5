"""The notification outbox: rows written for transitions and filings, and the emails composed from them.

Three kinds of rows share the table, told apart by their message text: the
trigger row of every transition (never mailed), the application row of a
status change, and the application row of a new filing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import label, receipt_file_name
from wardline.functions.ids import assign_ids, max_id
from wardline.operators.common import update_by_key
from wardline.schema import SCHEMAS
from wardline.sources.requests import unique_by_key
from wardline.tables import Tables

RESOLVED_THANKS = " Thank you for your patience — the issue has been resolved."
STATUS_PREFIX = "Status changed from '"
TRIGGER_PREFIX = "Your complaint #"
FILED_PATTERN = r"^Complaint #\d+ registered successfully"


def _with_email(df: DataFrame, t: Tables) -> DataFrame:
    emails = unique_by_key(t.citizen, "citizen_id", ["email"])
    return df.join(emails, "citizen_id", "left")


def _has_email() -> F.Column:
    return F.col("email").isNotNull() & (F.col("email") != "")


def _citizen_of(t: Tables, transitions: DataFrame) -> DataFrame:
    owners = unique_by_key(t.complaint, "complaint_id", ["citizen_id"])
    return transitions.join(owners, "complaint_id", "left")


def trigger_notifications(t: Tables, transitions: DataFrame) -> DataFrame:
    """The unsent row of every transition, naming both statuses; a thank-you follows on resolve."""
    base = F.format_string('Your complaint #%s status changed from "%s" to "%s".', F.col("complaint_id"),
                           F.col("old_status"), F.col("new_status"))
    msg = F.when(F.col("new_status") == "resolved", F.concat(base, F.lit(RESOLVED_THANKS))).otherwise(base)
    return _citizen_of(t, transitions).select(
        "seq", "complaint_id", "citizen_id", msg.alias("message"), F.col("ts").alias("sent_at"),
        F.lit(False).alias("is_sent"),
    )


def status_notifications(t: Tables, transitions: DataFrame) -> DataFrame:
    """The application row of each transition whose citizen has a non-empty email."""
    rows = _with_email(_citizen_of(t, transitions), t).where(_has_email())
    msg = F.concat(F.lit(STATUS_PREFIX), F.col("old_status"), F.lit("' to '"), F.col("new_status"), F.lit("'"))
    return rows.select(
        "seq", "complaint_id", "citizen_id", msg.alias("message"), F.col("ts").alias("sent_at"),
        F.lit(False).alias("is_sent"),
    )


def filed_notifications(t: Tables, filed: DataFrame) -> DataFrame:
    """The confirmation row of each new filing (``file_complaints`` rows) to a citizen with an email."""
    rows = _with_email(filed, t).where(_has_email())
    msg = F.concat(
        F.lit("Complaint #"), F.col("complaint_id").cast("string"), F.lit(" registered successfully — "),
        F.col("damage_type"), F.lit(" ("), F.col("severity"), F.lit(") at "), F.col("address"),
    )
    return rows.select(
        "request_id", "complaint_id", "citizen_id", msg.alias("message"), F.col("filed_at").alias("sent_at"),
        F.lit(False).alias("is_sent"),
    )


def max_notification_id(t: Tables):
    """Largest stored notification id (0 when empty), as a lazy scalar."""
    return max_id(t.notification, "notification_id")


def append_notifications(t: Tables, rows: DataFrame, order_col: str, bounds=None) -> DataFrame:
    """The notification table with ``rows`` appended under new ids in ``order_col`` order."""
    numbered = assign_ids(rows, order_col, "notification_id", max_id(t.notification, "notification_id"), bounds=bounds)
    cols = SCHEMAS["notification"].fieldNames()
    return t.notification.select(*cols).unionByName(numbered.select(*cols))


def outbox_for_transitions(t: Tables, transitions: DataFrame) -> DataFrame:
    """Trigger and application rows of the transitions in creation order (trigger first per transition)."""
    trig = trigger_notifications(t, transitions).withColumn("_order", F.col("seq") * 2)
    app = status_notifications(t, transitions).withColumn("_order", F.col("seq") * 2 + 1)
    return trig.unionByName(app)


def compose_messages(t: Tables, notifications: DataFrame | None = None) -> DataFrame:
    """One email per unsent application notification to a citizen with an email.

    Status mails take the new status from the message; filing mails name the
    damage type and the complaint's ward. Both attach the complaint's receipt. Trigger rows are never mailed.
    """
    n = (notifications if notifications is not None else t.notification).where(~F.col("is_sent"))
    is_status = F.col("message").startswith(STATUS_PREFIX)
    is_filed = F.col("message").rlike(FILED_PATTERN)
    n = n.where(is_status | is_filed)
    n = _with_email(n, t).where(_has_email())
    details = unique_by_key(t.complaint, "complaint_id", ["damage_type", "ward_id"])
    wards = t.dim("ward").select("ward_id", "ward_name")
    n = n.join(details, "complaint_id", "left").join(wards, "ward_id", "left")
    new_status = F.regexp_extract(F.col("message"), r"to '([^']*)'", 1)
    cid = F.col("complaint_id").cast("string")
    attachment = receipt_file_name(F.col("complaint_id"))
    subject = F.when(
        is_status, F.concat(F.lit("Your Complaint #"), cid, F.lit(" Status Updated — "), label(new_status, "title"))
    ).otherwise(
        F.concat(F.lit("Complaint #"), cid, F.lit(" Registered — "), label(F.col("damage_type"), "title"),
                 F.lit(" at "), F.coalesce(F.col("ward_name"), F.lit("Unknown")))
    )
    body = F.when(
        is_status,
        F.concat(F.lit("The status of your complaint #"), cid, F.lit(" is now "), label(new_status, "title"),
                 F.lit(". Attached: "), attachment),
    ).otherwise(
        F.concat(F.lit("We received your complaint #"), cid, F.lit(". "), F.col("message"),
                 F.lit(". Attached: "), attachment)
    )
    return n.select(
        "notification_id", "complaint_id", F.col("email").alias("recipient"), subject.alias("subject"),
        attachment.alias("attachment"), body.alias("body"),
    )


def mark_sent(notification: DataFrame, acknowledged: DataFrame) -> DataFrame:
    """The notification table with acknowledged ids flagged sent; sent_at keeps the creation time."""
    ack = acknowledged.select(F.col(acknowledged.columns[0]).alias("notification_id")).distinct()
    return update_by_key(notification.select(*SCHEMAS["notification"].fieldNames()),
                         ack.withColumn("is_sent", F.lit(True)), "notification_id")


# Reference SQL (DuckDB dialect) for the outbox rows, reusing the transition and
# filing statements of the lifecycle and intake modules.
def _emails_cte() -> str:
    return """e AS (SELECT DISTINCT ON (citizen_id) citizen_id, email FROM citizen WHERE citizen_id IS NOT NULL
        ORDER BY citizen_id, email)"""


def _owner_cte() -> str:
    return """o AS (SELECT DISTINCT ON (complaint_id) complaint_id, citizen_id FROM complaint
        WHERE complaint_id IS NOT NULL ORDER BY complaint_id, citizen_id)"""


def _trigger_sql() -> str:
    from wardline.operators.lifecycle import TRANSITIONS_CTE

    return f"""
WITH {TRANSITIONS_CTE}, {_owner_cte()}
SELECT tr.seq, tr.complaint_id, o.citizen_id,
       'Your complaint #' || tr.complaint_id || ' status changed from "' || tr.old_status || '" to "' || tr.new_status
         || '".' || CASE WHEN tr.new_status = 'resolved' THEN '{RESOLVED_THANKS}' ELSE '' END AS message,
       tr.ts AS sent_at, false AS is_sent
FROM tr LEFT JOIN o ON tr.complaint_id = o.complaint_id
"""


def _status_sql() -> str:
    from wardline.operators.lifecycle import TRANSITIONS_CTE

    return f"""
WITH {TRANSITIONS_CTE}, {_owner_cte()}, {_emails_cte()}
SELECT tr.seq, tr.complaint_id, o.citizen_id,
       'Status changed from ''' || tr.old_status || ''' to ''' || tr.new_status || '''' AS message,
       tr.ts AS sent_at, false AS is_sent
FROM tr LEFT JOIN o ON tr.complaint_id = o.complaint_id LEFT JOIN e ON o.citizen_id = e.citizen_id
WHERE e.email IS NOT NULL AND e.email <> ''
"""


def _filed_sql() -> str:
    from wardline.operators.intake import FILE_COMPLAINTS_SQL

    return f"""
WITH f AS ({FILE_COMPLAINTS_SQL}), {_emails_cte()}
SELECT f.request_id, f.complaint_id, f.citizen_id,
       'Complaint #' || f.complaint_id || ' registered successfully — ' || f.damage_type || ' (' || f.severity
         || ') at ' || f.address AS message,
       f.filed_at AS sent_at, false AS is_sent
FROM f LEFT JOIN e ON f.citizen_id = e.citizen_id WHERE e.email IS NOT NULL AND e.email <> ''
"""


TRIGGER_NOTIFICATIONS_SQL = _trigger_sql()
STATUS_NOTIFICATIONS_SQL = _status_sql()
FILED_NOTIFICATIONS_SQL = _filed_sql()

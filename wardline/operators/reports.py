"""Report datasets: printable complaint receipts and the five-section analytics report.

The documents themselves (PDF layout) are out of scope; these jobs produce the
rows a renderer needs, as DataFrames.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import label, or_placeholder, receipt_file_name, timestamp_text
from wardline.operators import analytics, listings
from wardline.tables import Tables


def complaint_receipts(t: Tables, complaint_ids=None) -> DataFrame:
    """One receipt per complaint: labelled fields, placeholders for missing values and the status history.

    Columns: complaint_id, file_name, title, status_label, severity_label,
    damage_label, worker_text, history_lines (array of text), body (the full
    receipt text, one field per line).
    """
    d = listings.complaint_detail(t, complaint_ids)
    history = F.transform(
        "audit_log",
        lambda e: F.concat_ws(
            " | ", timestamp_text(e["changed_at"], "footer"), label(F.coalesce(e["old_status"], F.lit("-")), "title"),
            label(F.coalesce(e["new_status"], F.lit("-")), "title"), F.coalesce(e["changed_by"], F.lit("-")),
        ),
    )
    worker = F.when(F.col("worker_name").isNull(), F.lit("Unassigned")).otherwise(
        F.concat(F.col("worker_name"), F.lit(" ("), label(F.coalesce(F.col("worker_skill"), F.lit("-")), "title"), F.lit(")")))
    coords = F.when(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
        F.format_string("%.6f, %.6f", F.col("latitude"), F.col("longitude")),
    ).otherwise(F.lit("Not provided"))
    lines = [
        F.concat(F.lit("Complaint Report #"), F.col("complaint_id").cast("string")),
        F.concat(F.lit("Status: "), label(F.col("status"), "upper")),
        F.concat(F.lit("Damage type: "), label(F.col("damage_type"), "title")),
        F.concat(F.lit("Severity: "), label(F.col("severity"), "upper")),
        F.concat(F.lit("Description: "), F.coalesce(F.col("description"), F.lit(""))),
        F.concat(F.lit("Address: "), F.coalesce(F.col("address"), F.lit(""))),
        F.concat(F.lit("Coordinates: "), coords),
        F.concat(F.lit("Ward: "), F.col("ward_name"), F.lit(", "), F.col("city")),
        F.concat(F.lit("Filed: "), F.coalesce(timestamp_text(F.col("filed_at"), "footer"), F.lit("N/A"))),
        F.concat(F.lit("Resolved: "), F.coalesce(timestamp_text(F.col("resolved_at"), "footer"), F.lit("N/A"))),
        F.concat(F.lit("Citizen: "), F.col("citizen_name")),
        F.concat(F.lit("Phone: "), or_placeholder(F.col("citizen_phone"), "N/A")),
        F.concat(F.lit("Email: "), or_placeholder(F.col("citizen_email"), "N/A")),
        F.concat(F.lit("Assigned worker: "), worker),
        F.concat(F.lit("Photo: "), F.when(F.col("photo_path").isNull(), F.lit("None")).otherwise(F.col("photo_path"))),
        F.lit("Status history:"),
    ]
    no_history = F.array(F.lit("No status changes recorded."))
    hist = F.when(F.size("audit_log") > 0, history).otherwise(no_history)
    body = F.array_join(F.concat(F.array(*lines), hist), "\n")
    return d.select(
        "complaint_id",
        receipt_file_name(F.col("complaint_id")).alias("file_name"),
        F.concat(F.lit("Road Complaint #"), F.col("complaint_id").cast("string")).alias("title"),
        label(F.col("status"), "upper").alias("status_label"), label(F.col("severity"), "upper").alias("severity_label"),
        label(F.col("damage_type"), "title").alias("damage_label"), worker.alias("worker_text"),
        hist.alias("history_lines"), body.alias("body"),
    )


def _long(section: str, df: DataFrame, order: list, label_col, metrics: list[str]) -> DataFrame:
    # Each section has a bounded row count (wards, months, damage types or top 20).
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    ranked = df.select(pos.alias("position"), label_col.cast("string").alias("label"),
                       *[F.col(m).cast("double").alias(m) for m in metrics])
    stack = ", ".join(f"'{m}', `{m}`" for m in metrics)
    return ranked.select(
        F.lit(section).alias("section"), "position", "label",
        F.expr(f"stack({len(metrics)}, {stack}) AS (metric, value)"),
    )


def analytics_report(t: Tables, as_of=None) -> DataFrame:
    """The five report sections as one long table (section, position, label, metric, value)."""
    parts = [
        _long("wards_by_volume", analytics.ward_status_counts(t), [F.desc("total"), "ward_id"], F.col("ward_name"),
              ["total", "open", "in_progress", "resolved"]),
        _long("monthly_trend", analytics.monthly_trend(t), [F.desc("month")], F.col("month"), ["count"]),
        _long("damage_breakdown", analytics.damage_breakdown(t), [F.desc("count"), "damage_type"], F.col("damage_type"),
              ["count", "percentage"]),
        _long("resolution_rate", analytics.resolution_rate(t), ["ward_name"], F.col("ward_name"),
              ["total", "resolved_count", "avg_days_to_resolve"]),
        _long("top_sla_breaches", listings.top_sla_breaches(t, as_of), ["position"], F.col("complaint_id"),
              ["days_pending"]),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _analytics_report_sql() -> str:
    from wardline.operators.analytics import DAMAGE_BREAKDOWN_SQL, MONTHLY_TREND_SQL, RESOLUTION_RATE_SQL, WARDS_BY_VOLUME_SQL
    from wardline.operators.listings import TOP_SLA_BREACHES_SQL

    def sec(name, sql, order, lab, metrics):
        body = f"SELECT row_number() OVER (ORDER BY {order}) AS pos, CAST({lab} AS VARCHAR) AS label, * FROM ({sql})"
        return " UNION ALL ".join(
            f"SELECT '{name}' AS section, CAST(pos AS INTEGER) AS position, label, '{m}' AS metric, "
            f"CAST({m} AS DOUBLE) AS value FROM ({body})" for m in metrics)

    return " UNION ALL ".join([
        sec("wards_by_volume", WARDS_BY_VOLUME_SQL, "position", "ward_name", ["total", "open", "in_progress", "resolved"]),
        sec("monthly_trend", MONTHLY_TREND_SQL, "month DESC", "month", ["count"]),
        sec("damage_breakdown", DAMAGE_BREAKDOWN_SQL, "count DESC, damage_type", "damage_type", ["count", "percentage"]),
        sec("resolution_rate", RESOLUTION_RATE_SQL, "ward_name", "ward_name",
            ["total", "resolved_count", "avg_days_to_resolve"]),
        sec("top_sla_breaches", TOP_SLA_BREACHES_SQL, "position", "complaint_id", ["days_pending"]),
    ])


# Reference SQL (DuckDB dialect): the report sections from their own statements.
ANALYTICS_REPORT_SQL = _analytics_report_sql()

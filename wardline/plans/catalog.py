"""Make the service tables, the active-complaints view and the ward table functions callable from SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.listings import active_complaints
from wardline.schema import SCHEMAS
from wardline.tables import Tables

# One row for any ward id: an unknown ward has no name and no complaints.
WARD_SUMMARY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION get_ward_summary(p_ward_id BIGINT)
RETURNS TABLE (ward_id BIGINT, ward_name STRING, total_complaints BIGINT, open_complaints BIGINT,
               in_progress_complaints BIGINT, resolved_complaints BIGINT)
RETURN
SELECT p_ward_id, s.*
FROM (SELECT max(w.ward_name), count(c.complaint_id), count_if(c.status = 'open'), count_if(c.status = 'in_progress'),
             count_if(c.status = 'resolved')
      FROM ward w LEFT JOIN complaint c ON c.ward_id = w.ward_id
      WHERE w.ward_id = p_ward_id) s
"""

# The per-ward report with exact one-place rounding (halves away from zero) of the
# mean resolution time, computed from the sum of microseconds.
WARDS_REPORT_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION generate_all_wards_report(
    as_of TIMESTAMP DEFAULT TIMESTAMP'2026-04-01 00:00:00')
RETURNS TABLE (ward_id BIGINT, ward_name STRING, total_complaints BIGINT, open_complaints BIGINT,
               in_progress_complaints BIGINT, resolved_complaints BIGINT, avg_resolution_days DOUBLE,
               sla_breaches BIGINT)
RETURN
WITH flagged AS (
  SELECT ward_id, status,
         CASE WHEN status = 'resolved' AND resolved_at IS NOT NULL
              THEN CAST(unix_micros(resolved_at) - unix_micros(filed_at) AS DECIMAL(38, 0)) END AS us,
         status <> 'resolved' AND filed_at < as_of - INTERVAL 7 DAYS AS breach
  FROM complaint),
per AS (
  SELECT ward_id, count(*) AS t, count_if(status = 'open') AS o, count_if(status = 'in_progress') AS p,
         count_if(status = 'resolved') AS r, sum(us) AS us, CAST(count(us) AS DECIMAL(20, 0)) AS n, count_if(breach) AS b
  FROM flagged GROUP BY ward_id)
SELECT w.ward_id, w.ward_name, coalesce(t, 0), coalesce(o, 0), coalesce(p, 0), coalesce(r, 0),
       CASE WHEN n > 0 THEN sign(us) * ((2 * abs(us) * 10 + n * 86400000000) div (2 * n * 86400000000)) / 10.0 END,
       coalesce(b, 0)
FROM ward w LEFT JOIN per ON per.ward_id = w.ward_id
"""


def register_sql(spark: SparkSession, t: Tables) -> list[str]:
    """Register every service table as a temp view, plus the view and the two table functions.

    Afterwards ``spark.sql`` can run, for example,
    ``SELECT * FROM generate_all_wards_report(TIMESTAMP'2026-04-01 00:00:00')`` or
    ``SELECT * FROM get_ward_summary(7)``, with parameters bound through ``args=``.
    Returns the names registered.
    """
    names = []
    for name in SCHEMAS:
        if not t.has(name):
            continue
        t[name].createOrReplaceTempView(name)
        names.append(name)
    active_complaints(t).createOrReplaceTempView("active_complaints_view")
    for stmt in (WARD_SUMMARY_FUNCTION, WARDS_REPORT_FUNCTION):
        spark.sql(stmt)
    return names + ["active_complaints_view", "get_ward_summary", "generate_all_wards_report"]


def all_wards_report(spark: SparkSession, t: Tables, as_of: str = "2026-04-01 00:00:00") -> DataFrame:
    """The ward report through the SQL table function, with ``as_of`` bound as a parameter."""
    register_sql(spark, t)
    return spark.sql(
        "SELECT * FROM generate_all_wards_report(CAST(:as_of AS TIMESTAMP)) ORDER BY ward_id", args={"as_of": as_of}
    )

"""What happened over time: the intervals of each complaint's status, and each ward's daily backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import as_timestamp, utc_date
from wardline.functions.ids import value_bounds, with_range
from wardline.sources.requests import unique_by_key
from wardline.tables import Tables

# The audit row that every status change has; rows with a person's name repeat it.
CHANGE_AUTHOR = "system_trigger"


def _with_next(changes: DataFrame, ranges: int | None) -> DataFrame:
    """Add ``position`` (from 1) and ``next_at``, the time of the complaint's next change.

    A complaint's changes are cut into time ranges, so that one with very many is spread over tasks. Each range passes
    its number of changes on to later ranges and its first change back to the one before.
    """
    time = F.unix_micros("changed_at")
    bounds = value_bounds(changes.select(time.alias("at")), "at", ranges)
    cut = with_range(changes, "_range", time, bounds)
    inside = Window.partitionBy("complaint_id", "_range").orderBy("changed_at", "log_id")
    numbered = cut.withColumns({"_nth": F.row_number().over(inside), "_next": F.lead("changed_at").over(inside)})
    whole = cut.groupBy("complaint_id", "_range").agg(F.count("*").alias("_n"), F.min("changed_at").alias("_first"))
    order = Window.partitionBy("complaint_id").orderBy("_range")
    passed = whole.select("complaint_id", "_range", F.lead("_first").over(order).alias("_later"), F.coalesce(
        F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return numbered.join(passed, ["complaint_id", "_range"]).select(
        *changes.columns, (F.col("_before") + F.col("_nth")).cast("int").alias("position"),
        F.coalesce("_next", "_later").alias("next_at"))


def status_timeline(t: Tables, ranges: int | None = None) -> DataFrame:
    """The intervals in which each complaint kept one status: complaint_id, position, status, started_at, ended_at.

    A change starts an interval that the next change ends; the last one stays open. Before the first
    change lies an interval in the status it left. That one starts at filing if the status is 'open', else at an unknown
    time, since old audit rows are purged. A complaint without changes has one interval in its stored status.
    Changes of unknown complaints are ignored, and intervals of no length are kept.
    """
    changes = _with_next(t.complaint_log.where((F.col("changed_by") == CHANGE_AUTHOR) & F.col("complaint_id").isNotNull()).select(
        "complaint_id", "changed_at", "log_id", "old_status", "new_status"), ranges)
    stored = unique_by_key(t.complaint, "complaint_id", ["filed_at", "status", "resolved_at"])
    known = changes.join(stored.select("complaint_id", "filed_at"), "complaint_id")

    def interval(position, status, start, end):
        return F.struct(position.cast("int").alias("position"), status.alias("status"), start.alias("started_at"), end.alias("ended_at"))

    own = interval(F.col("position") + 1, F.col("new_status"), F.col("changed_at"), F.col("next_at"))
    before = interval(F.lit(1), F.col("old_status"), F.when(F.col("old_status") == "open", F.col("filed_at")), F.col("changed_at"))
    changed = known.select("complaint_id", F.inline(F.when(F.col("position") == 1, F.array(before, own)).otherwise(F.array(own))))
    start = F.when(F.col("status") == "open", F.col("filed_at")).when(F.col("status") == "resolved", F.col("resolved_at"))
    still = stored.join(changes.where("position = 1"), "complaint_id", "left_anti").select(
        "complaint_id", F.lit(1).alias("position"), "status", start.alias("started_at"), F.lit(None).cast("timestamp").alias("ended_at"))
    return changed.unionByName(still)


def backlog_history(t: Tables, as_of=None) -> DataFrame:
    """Complaints filed, resolved and pending at the end of each UTC day: one row per ward and day.

    Days run without gaps from the first filing to the last day that ends by ``as_of``. A reopened
    complaint is pending from its filing on, and a resolved one without a time of resolution counts nowhere.
    Complaints are reduced to counts per ward and day; the pending ones are a running total of those.
    """
    resolved = F.col("status") == "resolved"
    filed_on, resolved_on = utc_date(F.col("filed_at")), F.when(resolved, utc_date(F.col("resolved_at")))

    def event(day, filed, done, pending):
        return F.struct(day.alias("day"), F.lit(filed).alias("filed"), F.lit(done).alias("resolved"), F.lit(pending).alias("change"))

    counted = t.complaint.where(~resolved | F.col("resolved_at").isNotNull())
    events = counted.select("ward_id", F.inline(F.array(
        event(filed_on, 1, 0, 1), event(resolved_on, 0, 1, 0), event(F.when(resolved, F.greatest(filed_on, resolved_on)), 0, 0, -1))))
    daily = events.where(F.col("day").isNotNull()).groupBy("ward_id", "day").agg(
        F.sum("filed").alias("filed"), F.sum("resolved").alias("resolved"), F.sum("change").alias("change"))
    span = t.complaint.agg(F.min(filed_on).alias("first")).select(
        F.col("first"), F.date_sub(utc_date(as_timestamp(as_of)), 1).alias("last")).where("first <= last")
    days = t.dim("ward").select("ward_id").distinct().join(span).select("ward_id", F.explode(F.sequence("first", "last")).alias("day"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    so_far = Window.partitionBy("ward_id").orderBy("day")
    return days.join(daily, ["ward_id", "day"], "left").select(
        "ward_id", "day", zero("filed").alias("filed"), zero("resolved").alias("resolved"), F.sum(zero("change")).over(so_far).alias("pending"))


# Reference SQL (DuckDB dialect) for both reports; the second counts the pending complaints of every day anew.
STATUS_TIMELINE_SQL = """
WITH c AS (SELECT complaint_id, min({'f': filed_at, 's': status, 'r': resolved_at}) AS v FROM complaint WHERE complaint_id IS NOT NULL GROUP BY 1),
l AS (SELECT l.*, row_number() OVER w AS n, lead(changed_at) OVER w AS next_at, v.f AS filed_at
      FROM complaint_log l JOIN c USING (complaint_id) WHERE changed_by = 'system_trigger'
      WINDOW w AS (PARTITION BY complaint_id ORDER BY changed_at, log_id))
SELECT complaint_id, (n + 1)::INT AS position, new_status AS status, changed_at AS started_at, next_at AS ended_at FROM l
UNION ALL SELECT complaint_id, 1, old_status, CASE WHEN old_status = 'open' THEN filed_at END, changed_at FROM l WHERE n = 1
UNION ALL SELECT complaint_id, 1, v.s, CASE v.s WHEN 'open' THEN v.f WHEN 'resolved' THEN v.r END, NULL FROM c
WHERE complaint_id NOT IN (SELECT complaint_id FROM l)
"""
BACKLOG_HISTORY_SQL = """
WITH d AS (SELECT unnest(generate_series((SELECT min(filed_at)::DATE FROM complaint), DATE '2026-03-31', INTERVAL 1 DAY))::DATE AS day),
g AS (SELECT DISTINCT ward_id, day FROM ward, d),
c AS (SELECT ward_id, filed_at::DATE AS f, CASE WHEN status = 'resolved' THEN resolved_at::DATE END AS r FROM complaint
      WHERE status <> 'resolved' OR resolved_at IS NOT NULL)
SELECT g.ward_id, g.day, count(CASE WHEN f = day THEN 1 END) AS filed, count(CASE WHEN r = day THEN 1 END) AS resolved,
       count(CASE WHEN f <= day AND (r IS NULL OR r > day) THEN 1 END) AS pending
FROM g LEFT JOIN c ON c.ward_id = g.ward_id AND (f <= day OR r = day) GROUP BY 1, 2
"""

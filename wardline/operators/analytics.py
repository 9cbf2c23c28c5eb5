"""Ward reports and headline counts.

Complaints are aggregated per ward before any join (Spark does not push an
aggregate below a join), so the fact table is reduced map-side and only one
row per ward meets the ward table. Means and percentages are exact ratios of
integer sums, rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import as_timestamp, calendar_days, elapsed_micros, month_key, round_ratio, utc_date
from wardline.functions.time import MICROS_PER_DAY
from wardline.operators.common import restrict
from wardline.sources.requests import unique_by_key
from wardline.tables import Tables

SLA_DAYS = 7


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _status_counts() -> list[Column]:
    s = F.col("status")
    return [
        F.count(F.lit(1)).alias("total"),
        _count_if(s == "open").alias("open"),
        _count_if(s == "in_progress").alias("in_progress"),
        _count_if(s == "resolved").alias("resolved"),
    ]


def _resolution_sums() -> list[Column]:
    """Exact sum of resolution micros as two long sums (whole seconds and remainder).

    Splitting keeps the partial aggregation in fast long arithmetic while the
    total can exceed a long at scale; ``_res_micros`` recombines them exactly.
    """
    done = (F.col("status") == "resolved") & F.col("resolved_at").isNotNull()
    us = elapsed_micros(F.col("filed_at"), F.col("resolved_at"))
    rem = F.pmod(us, F.lit(1_000_000))
    secs = ((us - rem) / F.lit(1_000_000)).cast("long")
    return [
        _count_if(done).alias("_res_n"),
        F.sum(F.when(done, secs)).alias("_res_s"),
        F.sum(F.when(done, rem)).alias("_res_r"),
    ]


def _res_micros() -> Column:
    return F.col("_res_s").cast("decimal(38,0)") * F.lit(1_000_000) + F.col("_res_r").cast("decimal(38,0)")


def _avg_days() -> Column:
    return round_ratio(_res_micros(), F.col("_res_n").cast("decimal(38,0)") * F.lit(MICROS_PER_DAY), 1)


def z(c: str) -> Column:
    """A count column with 0 for wards that had no rows."""
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def _sla_cut(as_of) -> Column:
    return as_timestamp(as_of) - F.expr(f"INTERVAL {SLA_DAYS} DAYS")


def _breach(as_of) -> Column:
    return (F.col("status") != "resolved") & (F.col("filed_at") < _sla_cut(as_of))


def ward_status_counts(t: Tables) -> DataFrame:
    """Total and per-status counts for every ward; empty wards give zeros."""
    per_ward = t.complaint.groupBy("ward_id").agg(*_status_counts())
    out = t.dim("ward").select("ward_id", "ward_name").join(per_ward, "ward_id", "left")
    return out.select(
        "ward_id", "ward_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                                  ("total", "open", "in_progress", "resolved")]
    ).orderBy("ward_id")


def ward_summary(t: Tables, ward_ids) -> DataFrame:
    """Status counts of the requested wards; ids that are not wards give no row."""
    wards = restrict(t.dim("ward").select("ward_id", "ward_name"), "ward_id", ward_ids)
    per_ward = restrict(t.complaint, "ward_id", ward_ids).groupBy("ward_id").agg(*_status_counts())
    out = wards.join(per_ward, "ward_id", "left")
    return out.select(
        "ward_id", "ward_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(f"{c}_complaints") for c in
          ("total", "open", "in_progress", "resolved")],
    ).orderBy("ward_id")


def ward_scorecard(t: Tables, as_of=None) -> DataFrame:
    """Per ward: four counts, mean fractional days to resolve and SLA breaches at ``as_of``."""
    per_ward = t.complaint.groupBy("ward_id").agg(
        *_status_counts(), *_resolution_sums(), _count_if(_breach(as_of)).alias("sla_breaches")
    )
    out = t.dim("ward").select("ward_id", "ward_name").join(per_ward, "ward_id", "left")
    return out.select(
        "ward_id", "ward_name",
        z("total").alias("total_complaints"), z("open").alias("open_complaints"),
        z("in_progress").alias("in_progress_complaints"), z("resolved").alias("resolved_complaints"),
        _avg_days().alias("avg_resolution_days"), z("sla_breaches").alias("sla_breaches"),
    ).orderBy("ward_id")


def ward_scorecard_calendar(t: Tables, as_of=None) -> DataFrame:
    """The ward report counting UTC date boundaries; an empty ward has total 0 and nulls elsewhere."""
    as_of_ts = as_timestamp(as_of)
    s = F.col("status")
    done = (s == "resolved") & F.col("resolved_at").isNotNull()
    per_ward = t.complaint.groupBy("ward_id").agg(
        F.count(F.lit(1)).alias("total_complaints"),
        _count_if(s == "open").alias("open_complaints"),
        _count_if(s == "in_progress").alias("in_progress_complaints"),
        _count_if(s == "resolved").alias("resolved_complaints"),
        _count_if(done).alias("_n"),
        F.sum(F.when(done, calendar_days(F.col("filed_at"), F.col("resolved_at")))).alias("_days"),
        _count_if((s != "resolved") & (calendar_days(F.col("filed_at"), as_of_ts) > SLA_DAYS)).alias("sla_breaches"),
    )
    out = t.dim("ward").select("ward_id", "ward_name").join(per_ward, "ward_id", "left")
    return out.select(
        "ward_id", "ward_name",
        F.coalesce(F.col("total_complaints"), F.lit(0)).cast("long").alias("total_complaints"),
        F.col("open_complaints").cast("long").alias("open_complaints"),
        F.col("in_progress_complaints").cast("long").alias("in_progress_complaints"),
        F.col("resolved_complaints").cast("long").alias("resolved_complaints"),
        round_ratio(F.col("_days"), F.col("_n"), 1).alias("avg_resolution_days"),
        F.col("sla_breaches").cast("long").alias("sla_breaches"),
    ).orderBy("ward_id")


def scorecard_totals(t: Tables, as_of=None) -> DataFrame:
    """City-wide line of the ward report, weighted by complaint, over complaints of known wards."""
    known = t.complaint.join(t.dim("ward").select("ward_id"), "ward_id", "left_semi")
    agg = known.agg(*_status_counts(), *_resolution_sums(), _count_if(_breach(as_of)).alias("sla_breaches"))
    return agg.select(
        F.col("total").cast("long").alias("total_complaints"),
        F.col("open").cast("long").alias("open_complaints"),
        F.col("in_progress").cast("long").alias("in_progress_complaints"),
        F.col("resolved").cast("long").alias("resolved_complaints"),
        _avg_days().alias("avg_resolution_days"),
        F.col("sla_breaches").cast("long").alias("sla_breaches"),
    )


def monthly_trend(t: Tables, months: int = 6) -> DataFrame:
    """Filings per 'yyyy-MM' month (UTC) for the latest ``months`` months that have any, newest first."""
    per_month = t.complaint.groupBy(month_key(F.col("filed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return per_month.where(F.col("month").isNotNull()).orderBy(F.desc("month")).limit(months)


def damage_breakdown(t: Tables) -> DataFrame:
    """Count and one-place percentage of all complaints per damage type, largest first."""
    per_type = t.complaint.groupBy("damage_type").agg(F.count(F.lit(1)).alias("count"))
    # One row per distinct damage type: the window's single partition stays tiny.
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    return per_type.select(
        "damage_type", "count", round_ratio(F.col("count") * F.lit(100), total, 1).alias("percentage")
    ).orderBy(F.desc("count"), "damage_type")


def resolution_rate(t: Tables) -> DataFrame:
    """Totals, resolved counts and mean days per exact ward name; wards sharing a name merge."""
    per_ward = t.complaint.groupBy("ward_id").agg(*_status_counts(), *_resolution_sums())
    named = per_ward.join(t.dim("ward").select("ward_id", "ward_name"), "ward_id")
    per_name = named.groupBy("ward_name").agg(
        F.sum("total").alias("total"), F.sum("resolved").alias("resolved_count"),
        F.sum("_res_n").alias("_res_n"), F.sum("_res_s").alias("_res_s"), F.sum("_res_r").alias("_res_r"),
    )
    return per_name.select(
        "ward_name", F.col("total").cast("long").alias("total"),
        F.col("resolved_count").cast("long").alias("resolved_count"), _avg_days().alias("avg_days_to_resolve"),
    ).orderBy("ward_name")


def map_feed(t: Tables) -> DataFrame:
    """Complaints with both coordinates whose citizen and ward exist (no citizen columns)."""
    c = t.complaint.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    c = c.join(t.citizen.select("citizen_id"), "citizen_id", "left_semi")
    return c.join(t.dim("ward").select("ward_id", "ward_name"), "ward_id")


def map_stats(t: Tables) -> DataFrame:
    """Per-status counts over the map feed, and markers visible under the default filters."""
    visible = (F.col("status") != "resolved") & (F.col("latitude") != 0) & (F.col("longitude") != 0)
    agg = map_feed(t).agg(*_status_counts(), _count_if(visible).alias("visible"))
    return agg.select(*[F.col(c).cast("long").alias(c) for c in ("total", "open", "in_progress", "resolved", "visible")])


def map_wards(t: Tables) -> DataFrame:
    """Sorted distinct ward names (exact text) that have a complaint on the map."""
    names = map_feed(t).select("ward_name").distinct()
    # One row per distinct ward name: bounded by the ward table.
    return names.select(F.row_number().over(Window.orderBy("ward_name")).cast("long").alias("position"), "ward_name")


def roster_counts(t: Tables) -> DataFrame:
    """Number of ward rows and of worker rows."""
    workers = t.worker.select(F.count(F.lit(1))).scalar()
    return t.ward.agg(F.count(F.lit(1)).alias("wards")).select(
        F.col("wards").cast("long"), workers.cast("long").alias("workers")
    )


def ward_ranking(t: Tables) -> DataFrame:
    """Wards with complaints ranked by one-place percent resolved; equal rates share a rank."""
    per_ward = t.complaint.groupBy("ward_id").agg(*_status_counts())
    named = per_ward.join(t.dim("ward").select("ward_id", "ward_name"), "ward_id")
    rated = named.select(
        "ward_id", "ward_name", F.col("total").cast("long").alias("total"),
        F.col("resolved").cast("long").alias("resolved"),
        round_ratio(F.col("resolved") * F.lit(100), F.col("total"), 1).alias("resolution_rate"),
    )
    # One row per ward: the ranking window is bounded by the ward table.
    w = Window.orderBy(F.desc("resolution_rate"))
    return rated.withColumn("rank", F.rank().over(w).cast("int")).orderBy("rank", "ward_id")


def wards_by_volume(t: Tables) -> DataFrame:
    """Ward status counts ordered by total, largest first, with 1-based positions."""
    counts = ward_status_counts(t)
    w = Window.orderBy(F.desc("total"), "ward_id")
    return counts.select(
        F.row_number().over(w).cast("int").alias("position"), "ward_name", "total", "open", "in_progress", "resolved"
    ).orderBy("position")


def resolution_time_percentiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days to resolve per ward.

    ``percentile_approx`` is a mergeable sketch, so a ward holding a large share
    of complaints is still reduced map-side; its rank error is about 1/accuracy.
    """
    done = t.complaint.where((F.col("status") == "resolved") & F.col("resolved_at").isNotNull())
    days = elapsed_micros(F.col("filed_at"), F.col("resolved_at")).cast("double") / F.lit(float(MICROS_PER_DAY))
    agg = done.groupBy("ward_id").agg(
        F.count(F.lit(1)).alias("resolved_n"), F.percentile_approx(days, [0.5, 0.9], accuracy).alias("_q")
    )
    return agg.select(
        "ward_id", F.col("resolved_n").cast("long"), F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days")
    ).orderBy("ward_id")


def distinct_reporters_per_ward(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Complaints and an HyperLogLog++ estimate of distinct filing citizens per ward."""
    agg = t.complaint.groupBy("ward_id").agg(
        F.count(F.lit(1)).alias("complaints"), F.approx_count_distinct("citizen_id", rsd).alias("_est")
    )
    return agg.select("ward_id", F.col("complaints").cast("long"), F.col("_est").cast("double").alias("reporters_estimate")).orderBy("ward_id")


def worker_availability_audit(t: Tables) -> DataFrame:
    """Workers whose stored availability disagrees with the unresolved complaints they hold."""
    jobs = (
        t.complaint.where((F.col("status") != "resolved") & F.col("worker_id").isNotNull())
        .groupBy("worker_id")
        .agg(F.count(F.lit(1)).alias("open_jobs"))
    )
    w = t.worker.select("worker_id", "ward_id", "is_available").join(jobs, "worker_id", "left")
    w = w.withColumn("open_jobs", F.coalesce(F.col("open_jobs"), F.lit(0)).cast("long"))
    bad = (F.col("is_available") & (F.col("open_jobs") > 0)) | (~F.col("is_available") & (F.col("open_jobs") == 0))
    return w.where(bad).orderBy("worker_id")


def backlog_aging(t: Tables, as_of=None) -> DataFrame:
    """Unresolved complaints of every ward by whole days pending at ``as_of``.

    Bands: 0-7, 8-14, 15-30 and over 30 days; complaints filed after ``as_of``
    are not yet pending. Empty wards give zeros.
    """
    as_of_ts = as_timestamp(as_of)
    days = F.floor(elapsed_micros(F.col("filed_at"), as_of_ts) / F.lit(MICROS_PER_DAY))
    pending = t.complaint.where((F.col("status") != "resolved") & (F.col("filed_at") <= as_of_ts))
    per_ward = pending.groupBy("ward_id").agg(
        F.count(F.lit(1)).alias("unresolved"),
        _count_if(days <= 7).alias("days_0_7"),
        _count_if((days >= 8) & (days <= 14)).alias("days_8_14"),
        _count_if((days >= 15) & (days <= 30)).alias("days_15_30"),
        _count_if(days > 30).alias("days_over_30"),
    )
    out = t.dim("ward").select("ward_id", "ward_name").join(per_ward, "ward_id", "left")
    return out.select("ward_id", "ward_name", *[z(c).alias(c) for c in
                      ("unresolved", "days_0_7", "days_8_14", "days_15_30", "days_over_30")]).orderBy("ward_id")


def ward_material_costs(t: Tables) -> DataFrame:
    """Material usage per complaint ward and month of logging, with the summed cost estimate.

    A double submission (same complaint, material, amounts, unit and time
    under another usage_id) counts once. Usage rows are reduced per complaint
    and month before they meet the complaint table, so the join carries one
    row per complaint and month.
    """
    usage = t.resource_usage.dropDuplicates(
        ["complaint_id", "material_name", "quantity", "unit", "cost_estimate", "logged_at"])
    per_complaint = usage.groupBy("complaint_id", month_key(F.col("logged_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("cost_estimate").alias("_cost"),
        F.count(F.when(F.col("cost_estimate").isNull(), F.lit(1))).alias("_nocost"),
    )
    wards = t.complaint.select("complaint_id", "ward_id")
    per_ward = per_complaint.join(wards, "complaint_id").groupBy("ward_id", "month").agg(
        F.sum("_rows").cast("long").alias("usage_rows"), F.count(F.lit(1)).cast("long").alias("complaints"),
        F.sum("_cost").cast("decimal(22,2)").alias("total_cost"), F.sum("_nocost").cast("long").alias("rows_without_cost"),
    )
    return per_ward.orderBy("ward_id", "month")


def worker_workload(t: Tables) -> DataFrame:
    """Per worker: complaints holding them, open jobs, resolved jobs and mean days to resolve those.

    Complaints are reduced per worker before meeting the worker table; the mean
    is exact, rounded to one place halves away from zero, null without a
    resolution time. Workers without complaints show zeros.
    """
    per = t.complaint.where(F.col("worker_id").isNotNull()).groupBy("worker_id").agg(
        *_status_counts(), *_resolution_sums())
    w = t.worker.select("worker_id", "name", "ward_id", "is_available").join(per, "worker_id", "left")
    return w.select(
        "worker_id", "name", "ward_id", "is_available", z("total").alias("assigned"),
        (z("open") + z("in_progress")).alias("open_jobs"), z("resolved").alias("resolved_jobs"),
        _avg_days().alias("avg_resolution_days"),
    ).orderBy("worker_id")


def ward_satisfaction(t: Tables) -> DataFrame:
    """Ratings of repairs per ward and UTC month of the feedback: their number and exact mean, to one place.

    Feedback is reduced per complaint and month before it meets the complaint table. It belongs to the
    complaint's ward; feedback on unknown complaints is left out.
    """
    month = F.date_format(utc_date(F.col("submitted_at")), "yyyy-MM").alias("month")
    per_complaint = t.complaint_feedback.groupBy("complaint_id", month).agg(
        F.count("*").alias("_n"), F.count("rating").alias("_rated"), F.sum("rating").alias("_sum"))
    wards = unique_by_key(t.complaint, "complaint_id", ["ward_id"])
    return per_complaint.join(wards, "complaint_id").groupBy("ward_id", "month").agg(
        F.sum("_n").alias("ratings"), round_ratio(F.sum("_sum"), F.sum("_rated"), 1).alias("avg_rating"))


# Reference SQL (DuckDB dialect) stating what each report returns, over views
# named after the tables; tests compare the Spark jobs with it.
AS_OF_SQL = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"


def _round_sql(num: str, den: str, places: int = 1) -> str:
    s = 10**places
    return (
        f"(CASE WHEN ({den}) > 0 THEN sign({num}) * ((2 * abs(({num})::HUGEINT) * {s} + ({den})::HUGEINT)"
        f" // (2 * ({den})::HUGEINT)) / {s}.0 END)"
    )


_RES_US = "CASE WHEN status = 'resolved' AND resolved_at IS NOT NULL THEN epoch_us(resolved_at) - epoch_us(filed_at) END"
_RES_N = "count(CASE WHEN status = 'resolved' AND resolved_at IS NOT NULL THEN 1 END)"

WARD_STATUS_COUNTS_SQL = """
SELECT w.ward_id, w.ward_name, count(c.complaint_id) AS total,
       count(CASE WHEN c.status = 'open' THEN 1 END) AS open,
       count(CASE WHEN c.status = 'in_progress' THEN 1 END) AS in_progress,
       count(CASE WHEN c.status = 'resolved' THEN 1 END) AS resolved
FROM ward w LEFT JOIN complaint c ON c.ward_id = w.ward_id
GROUP BY w.ward_id, w.ward_name ORDER BY w.ward_id
"""

WARD_SUMMARY_SQL = """
SELECT w.ward_id, w.ward_name, count(c.complaint_id) AS total_complaints,
       count(CASE WHEN c.status = 'open' THEN 1 END) AS open_complaints,
       count(CASE WHEN c.status = 'in_progress' THEN 1 END) AS in_progress_complaints,
       count(CASE WHEN c.status = 'resolved' THEN 1 END) AS resolved_complaints
FROM ward w LEFT JOIN complaint c ON c.ward_id = w.ward_id
WHERE w.ward_id IN (SELECT ward_id FROM complaint)
GROUP BY w.ward_id, w.ward_name ORDER BY w.ward_id
"""

WARD_SCORECARD_SQL = f"""
WITH per AS (
  SELECT ward_id, count(*) AS t,
         count(CASE WHEN status = 'open' THEN 1 END) AS o,
         count(CASE WHEN status = 'in_progress' THEN 1 END) AS p,
         count(CASE WHEN status = 'resolved' THEN 1 END) AS r,
         sum(({_RES_US})::HUGEINT) AS us, {_RES_N} AS n,
         count(CASE WHEN status <> 'resolved' AND {AS_OF_SQL} - filed_at > INTERVAL 7 DAYS THEN 1 END) AS b
  FROM complaint GROUP BY ward_id)
SELECT w.ward_id, w.ward_name, coalesce(t, 0) AS total_complaints, coalesce(o, 0) AS open_complaints,
       coalesce(p, 0) AS in_progress_complaints, coalesce(r, 0) AS resolved_complaints,
       {_round_sql("us", "n::HUGEINT * 86400000000")} AS avg_resolution_days, coalesce(b, 0) AS sla_breaches
FROM ward w LEFT JOIN per USING (ward_id) ORDER BY w.ward_id
"""

_D = "CAST(timezone('UTC', {}) AS DATE)"
WARD_SCORECARD_CALENDAR_SQL = f"""
WITH per AS (
  SELECT ward_id, count(*) AS t,
         count(CASE WHEN status = 'open' THEN 1 END) AS o,
         count(CASE WHEN status = 'in_progress' THEN 1 END) AS p,
         count(CASE WHEN status = 'resolved' THEN 1 END) AS r,
         sum(CASE WHEN status = 'resolved' AND resolved_at IS NOT NULL
                  THEN {_D.format("resolved_at")} - {_D.format("filed_at")} END) AS days, {_RES_N} AS n,
         count(CASE WHEN status <> 'resolved' AND {_D.format(AS_OF_SQL)} - {_D.format("filed_at")} > 7 THEN 1 END) AS b
  FROM complaint GROUP BY ward_id)
SELECT w.ward_id, w.ward_name, coalesce(t, 0) AS total_complaints, o AS open_complaints,
       p AS in_progress_complaints, r AS resolved_complaints, {_round_sql("days", "n")} AS avg_resolution_days,
       b AS sla_breaches
FROM ward w LEFT JOIN per USING (ward_id) ORDER BY w.ward_id
"""

SCORECARD_TOTALS_SQL = f"""
SELECT count(*) AS total_complaints,
       count(CASE WHEN status = 'open' THEN 1 END) AS open_complaints,
       count(CASE WHEN status = 'in_progress' THEN 1 END) AS in_progress_complaints,
       count(CASE WHEN status = 'resolved' THEN 1 END) AS resolved_complaints,
       {_round_sql(f"sum(({_RES_US})::HUGEINT)", f"{_RES_N}::HUGEINT * 86400000000")} AS avg_resolution_days,
       count(CASE WHEN status <> 'resolved' AND {AS_OF_SQL} - filed_at > INTERVAL 7 DAYS THEN 1 END) AS sla_breaches
FROM complaint WHERE ward_id IN (SELECT ward_id FROM ward)
"""

MONTHLY_TREND_SQL = """
SELECT strftime(timezone('UTC', filed_at), '%Y-%m') AS month, count(*) AS count
FROM complaint WHERE filed_at IS NOT NULL GROUP BY 1 ORDER BY month DESC LIMIT 6
"""

DAMAGE_BREAKDOWN_SQL = f"""
WITH per AS (SELECT damage_type, count(*) AS count FROM complaint GROUP BY damage_type)
SELECT damage_type, count, {_round_sql("count * 100", "(SELECT count(*) FROM complaint)")} AS percentage
FROM per ORDER BY count DESC, damage_type
"""

RESOLUTION_RATE_SQL = f"""
SELECT w.ward_name, count(*) AS total, count(CASE WHEN c.status = 'resolved' THEN 1 END) AS resolved_count,
       {_round_sql(f"sum(({_RES_US.replace('status', 'c.status')})::HUGEINT)",
                   f"{_RES_N.replace('status', 'c.status')}::HUGEINT * 86400000000")} AS avg_days_to_resolve
FROM complaint c JOIN ward w ON c.ward_id = w.ward_id
GROUP BY w.ward_name ORDER BY w.ward_name
"""

_MAP_FEED = """
  SELECT c.*, w.ward_name FROM complaint c
  JOIN citizen ci ON c.citizen_id = ci.citizen_id JOIN ward w ON c.ward_id = w.ward_id
  WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL"""

MAP_STATS_SQL = f"""
WITH feed AS ({_MAP_FEED})
SELECT count(*) AS total, count(CASE WHEN status = 'open' THEN 1 END) AS open,
       count(CASE WHEN status = 'in_progress' THEN 1 END) AS in_progress,
       count(CASE WHEN status = 'resolved' THEN 1 END) AS resolved,
       count(CASE WHEN status <> 'resolved' AND latitude <> 0 AND longitude <> 0 THEN 1 END) AS visible
FROM feed
"""

MAP_WARDS_SQL = f"""
WITH feed AS ({_MAP_FEED})
SELECT row_number() OVER (ORDER BY ward_name) AS position, ward_name
FROM (SELECT DISTINCT ward_name FROM feed) ORDER BY position
"""

ROSTER_COUNTS_SQL = "SELECT (SELECT count(*) FROM ward) AS wards, (SELECT count(*) FROM worker) AS workers"

WARD_RANKING_SQL = f"""
WITH per AS (
  SELECT w.ward_id, w.ward_name, count(*) AS total, count(CASE WHEN c.status = 'resolved' THEN 1 END) AS resolved
  FROM complaint c JOIN ward w ON c.ward_id = w.ward_id GROUP BY w.ward_id, w.ward_name),
rated AS (SELECT *, {_round_sql("resolved * 100", "total")} AS resolution_rate FROM per)
SELECT ward_id, ward_name, total, resolved, resolution_rate,
       rank() OVER (ORDER BY resolution_rate DESC) AS rank
FROM rated ORDER BY rank, ward_id
"""

WARDS_BY_VOLUME_SQL = f"""
WITH counts AS ({WARD_STATUS_COUNTS_SQL.replace("ORDER BY w.ward_id", "")})
SELECT row_number() OVER (ORDER BY total DESC, ward_id) AS position, ward_name, total, open, in_progress, resolved
FROM counts ORDER BY position
"""

WORKER_AVAILABILITY_AUDIT_SQL = """
WITH jobs AS (SELECT worker_id, count(*) AS n FROM complaint WHERE status <> 'resolved' GROUP BY worker_id)
SELECT w.worker_id, w.ward_id, w.is_available, coalesce(j.n, 0) AS open_jobs
FROM worker w LEFT JOIN jobs j ON j.worker_id = w.worker_id
WHERE (w.is_available AND coalesce(j.n, 0) > 0) OR (NOT w.is_available AND coalesce(j.n, 0) = 0)
ORDER BY w.worker_id
"""

BACKLOG_AGING_SQL = f"""
WITH p AS (SELECT ward_id, (epoch_us({AS_OF_SQL}) - epoch_us(filed_at)) // 86400000000 AS d FROM complaint
           WHERE status <> 'resolved' AND filed_at <= {AS_OF_SQL})
SELECT w.ward_id, w.ward_name, count(p.d) AS unresolved,
       count(CASE WHEN d <= 7 THEN 1 END) AS days_0_7, count(CASE WHEN d BETWEEN 8 AND 14 THEN 1 END) AS days_8_14,
       count(CASE WHEN d BETWEEN 15 AND 30 THEN 1 END) AS days_15_30, count(CASE WHEN d > 30 THEN 1 END) AS days_over_30
FROM ward w LEFT JOIN p ON p.ward_id = w.ward_id GROUP BY w.ward_id, w.ward_name ORDER BY w.ward_id
"""

WARD_MATERIAL_COSTS_SQL = """
WITH u AS (SELECT DISTINCT complaint_id, material_name, quantity, unit, cost_estimate, logged_at FROM resource_usage)
SELECT c.ward_id, strftime(timezone('UTC', u.logged_at), '%Y-%m') AS month, count(*) AS usage_rows,
       count(DISTINCT u.complaint_id) AS complaints, CAST(sum(u.cost_estimate) AS DECIMAL(22, 2)) AS total_cost,
       count(*) - count(u.cost_estimate) AS rows_without_cost
FROM u JOIN complaint c ON u.complaint_id = c.complaint_id
GROUP BY c.ward_id, month ORDER BY c.ward_id, month
"""

WORKER_WORKLOAD_SQL = f"""
WITH per AS (
  SELECT worker_id, count(*) AS t, count(CASE WHEN status IN ('open', 'in_progress') THEN 1 END) AS o,
         count(CASE WHEN status = 'resolved' THEN 1 END) AS r, sum(({_RES_US})::HUGEINT) AS us, {_RES_N} AS n
  FROM complaint WHERE worker_id IS NOT NULL GROUP BY worker_id)
SELECT w.worker_id, w.name, w.ward_id, w.is_available, coalesce(t, 0) AS assigned, coalesce(o, 0) AS open_jobs,
       coalesce(r, 0) AS resolved_jobs, {_round_sql("us", "n::HUGEINT * 86400000000")} AS avg_resolution_days
FROM worker w LEFT JOIN per ON per.worker_id = w.worker_id ORDER BY w.worker_id
"""

WARD_SATISFACTION_SQL = """
WITH c AS (SELECT complaint_id, min(ward_id) AS ward_id FROM complaint GROUP BY complaint_id)
SELECT ward_id, strftime(submitted_at, '%Y-%m') AS month, count(*) AS ratings,
       floor(sum(rating) * 10 / count(rating)::DOUBLE + 0.5) / 10 AS avg_rating
FROM complaint_feedback JOIN c USING (complaint_id) GROUP BY 1, 2
"""

"""Repairs that didn't last: the same damage reported again at the same spot soon after it was resolved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.geo import cells_within, grid_cell, has_place, short_distance_m
from wardline.functions.ids import value_bounds, with_range
from wardline.session import ensure_checkpoint_dir
from wardline.tables import Tables

RADIUS_M = 25.0
DAYS = 90
DAY_MICROS = 86_400_000_000
SPOT = ["damage_type", "latitude", "longitude"]
LAST_ID = 2**63 - 1
# Complaints at one spot that are still compared one by one.
BUSY = 50


def near_spots(filings: DataFrame, repairs: DataFrame, radius_m: float) -> DataFrame:
    """Each repair with every spot of ``filings`` (``near``) of the same damage within ``radius_m``, with the spot's first and last filing.

    The few spots are copied to the cells around them, not the many repairs.
    """
    spots = filings.groupBy(*SPOT).agg(F.min("filed_at").alias("first"), F.max("filed_at").alias("last")).select(
        "damage_type", F.explode(cells_within(F.col("latitude"), F.col("longitude"), radius_m, radius_m)).alias("cell"),
        F.struct("latitude", "longitude").alias("near"), "first", "last")
    asked = repairs.withColumn("cell", grid_cell(F.col("latitude"), F.col("longitude"), radius_m))
    return asked.join(spots, ["damage_type", "cell"]).where(_within(radius_m, F.col("near.latitude"), F.col("near.longitude"))).drop("cell")


def _within(radius_m: float, lat: Column, lon: Column) -> Column:
    return F.round(1000 * short_distance_m(F.col("latitude"), F.col("longitude"), lat, lon)) <= 1000 * radius_m


def single_returns(filings: DataFrame, repairs: DataFrame, radius_m: float, days: int) -> DataFrame:
    """The returns of each repair among ``filings``, compared one by one: repair, counted and the first one (next).

    Only complaints of about the same place and time meet: both are cut into cells of a few radii and periods of ``days``.
    """
    period = days * DAY_MICROS
    side = 4 * radius_m
    asked = repairs.withColumn("cell", F.explode(cells_within(F.col("latitude"), F.col("longitude"), radius_m, side))).withColumn(
        "period", F.explode(F.sequence(F.floor(F.unix_micros("resolved_at") / period), F.floor(F.unix_micros("end") / period))))
    filed = filings.select("damage_type", grid_cell(F.col("latitude"), F.col("longitude"), side).alias("cell"),
                           F.floor(F.unix_micros("filed_at") / period).alias("period"), F.col("latitude").alias("lat"),
                           F.col("longitude").alias("lon"), F.struct(F.col("filed_at").alias("time"), F.col("complaint_id").alias("id")).alias("next"))
    in_time = (F.col("next.time") > F.col("resolved_at")) & (F.col("next.time") <= F.col("end"))
    pairs = asked.join(filed, ["damage_type", "cell", "period"]).where(
        in_time & (F.col("next.id") != F.col("complaint_id")) & _within(radius_m, F.col("lat"), F.col("lon")))
    return pairs.groupBy(F.struct("complaint_id", "worker_id", "resolved_at").alias("repair")).agg(
        F.count("*").alias("counted"), F.min("next").alias("next"))


def count_until(rows: DataFrame, bounds) -> DataFrame:
    """Add to every row ``until``, the number of filings up to it at its spot, and ``next``, the first filing after it.

    ``rows`` holds filings (``filing`` is their (time, id)) and moments to look up (``filing`` is null), ordered by ``at``.
    A spot's rows are split into ranges of time, so a spot with very many complaints is spread over many tasks.
    """
    rows = with_range(rows, "_range", F.col("at.time"), bounds)
    ranges = rows.groupBy(*SPOT, "_range").agg(F.count("filing").alias("_n"), F.min("filing").alias("_first"))
    order = Window.partitionBy(*SPOT)
    earlier = order.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    later = order.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    around = ranges.select(*SPOT, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                           F.last("_first", ignorenulls=True).over(later).alias("_then"))
    within = Window.partitionBy(*SPOT, "_range")
    filed_first = F.col("filing").isNull()
    forwards = within.orderBy("at", filed_first).rowsBetween(Window.unboundedPreceding, 0)
    backwards = within.orderBy(F.desc("at"), filed_first.desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("until", F.count("filing").over(forwards)).withColumn(
        "next", F.last("filing", ignorenulls=True).over(backwards))
    return local.join(around, [*SPOT, "_range"]).withColumns({
        "until": F.col("until") + F.col("_before"), "next": F.coalesce("next", "_then")}).drop("_range", "_before", "_then")


def counted_returns(filings: DataFrame, repairs: DataFrame, radius_m: float, bounds) -> DataFrame:
    """The same as :func:`single_returns`, for spots with very many ``filings``.

    Returns are counted as the difference of two running counts at each spot nearby, which costs a few rows a repair and
    spot, not a row for each pair.
    """
    # A complaint filed after its own resolution isn't its own return.
    own = (F.col("filed_at") > F.col("resolved_at")) & (F.col("filed_at") <= F.col("end"))
    here = F.col("near") == F.struct("latitude", "longitude")

    def moment(time: str, id_, sign: int):
        return F.struct(F.struct(F.col(time).alias("time"), id_.cast("long").alias("id")).alias("at"), F.lit(sign).alias("sign"))

    moments = F.array(moment("resolved_at", F.lit(LAST_ID), -1), moment("end", F.lit(LAST_ID), 1))
    asked = near_spots(filings, repairs, radius_m).where(
        (F.col("first") <= F.col("end")) & (F.col("last") > F.col("resolved_at"))
    ).withColumn("m", F.explode(F.when(own & here, F.array_append(moments, moment("filed_at", F.col("complaint_id"), 0))).otherwise(moments)))
    place = F.struct(F.col("filed_at").alias("time"), F.col("complaint_id").alias("id"))
    repair = F.struct("complaint_id", "worker_id", "resolved_at", "end", (own & here).cast("int").alias("own"))
    rows = asked.select("damage_type", "near.latitude", "near.longitude", "m.at", "m.sign", repair.alias("repair")).unionByName(
        filings.select(*SPOT, place.alias("at"), place.alias("filing")), allowMissingColumns=True)
    found = count_until(rows, bounds).where(F.col("repair").isNotNull())
    is_return = (F.col("next.id") != F.col("repair.complaint_id")) & (F.col("next.time") <= F.col("repair.end")) & (F.col("sign") < 1)
    # The moment of its end stands once for each spot, so a repair's own filing is taken off once.
    less = F.when(F.col("sign") == 1, F.col("repair.own")).otherwise(0)
    return found.groupBy(F.struct("repair.complaint_id", "repair.worker_id", "repair.resolved_at").alias("repair")).agg(
        F.sum(F.col("sign") * F.col("until") - less).alias("counted"), F.min(F.when(is_return, F.col("next"))).alias("next"))


def failed_repairs(t: Tables, radius_m: float = RADIUS_M, days: int = DAYS) -> DataFrame:
    """Resolved complaints whose damage was reported again within ``days`` and ``radius_m``, with the number of such returns.

    Complaints without a location are left out. Those at spots with more than ``BUSY`` complaints of a damage are counted
    (:func:`counted_returns`), all others compared one by one.
    """
    located = t.complaint.where(has_place(F.col("latitude"), F.col("longitude")))
    filings = located.select(*SPOT, "filed_at", "complaint_id")
    repairs = located.where((F.col("status") == "resolved") & F.col("resolved_at").isNotNull()).select(
        *SPOT, "complaint_id", "worker_id", "filed_at", "resolved_at",
        F.timestamp_micros(F.unix_micros("resolved_at") + F.lit(days * DAY_MICROS)).alias("end"))
    ensure_checkpoint_dir(t.spark)
    busy = filings.groupBy(*SPOT).count().where(F.col("count") > BUSY).select(*SPOT).checkpoint()
    if busy.isEmpty():
        found = single_returns(filings, repairs, radius_m, days)
    else:
        found = single_returns(filings.join(busy, SPOT, "left_anti"), repairs, radius_m, days).unionByName(
            counted_returns(filings.join(busy, SPOT), repairs, radius_m, value_bounds(t.complaint, "filed_at")))
        found = found.groupBy("repair").agg(F.sum("counted").alias("counted"), F.min("next").alias("next"))
    waited = F.unix_micros("next.time") - F.unix_micros("repair.resolved_at")
    return found.where(F.col("next").isNotNull()).select(
        "repair.complaint_id", "repair.worker_id", F.col("counted").alias("returns"),
        F.col("next.id").alias("next_complaint_id"), F.floor(waited / DAY_MICROS).cast("int").alias("days_until"))


# The same by comparing every repair with every complaint of its damage (DuckDB dialect).
FAILED_REPAIRS_SQL = """
WITH c AS (SELECT * FROM complaint WHERE latitude <> 0 AND longitude <> 0),
pairs AS (
  SELECT r.complaint_id, r.worker_id, r.resolved_at, f.complaint_id AS again, f.filed_at AS again_at,
         round(12742000000 * asin(sqrt(least(1.0, pow(sin(radians(f.latitude - r.latitude) / 2), 2)
           + cos(radians(r.latitude)) * cos(radians(f.latitude)) * pow(sin(radians(f.longitude - r.longitude) / 2), 2))))) AS mm
  FROM c r JOIN c f ON f.damage_type = r.damage_type AND f.complaint_id <> r.complaint_id
    AND f.filed_at > r.resolved_at AND f.filed_at <= r.resolved_at + INTERVAL 2160 HOUR
    AND abs(f.latitude - r.latitude) < 0.001
  WHERE r.status = 'resolved')
SELECT complaint_id, worker_id, count(*) AS returns, arg_min(again, (again_at, again)) AS next_complaint_id,
       CAST(floor((epoch_us(min(again_at)) - epoch_us(any_value(resolved_at))) / 86400000000) AS INTEGER) AS days_until
FROM pairs WHERE mm <= 25000 GROUP BY complaint_id, worker_id
"""

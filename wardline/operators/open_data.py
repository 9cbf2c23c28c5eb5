"""Complaints as open data that can't be traced to a citizen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import month_key
from wardline.functions.geo import has_place
from wardline.operators.common import Outcome
from wardline.session import ensure_checkpoint_dir
from wardline.tables import Tables

LEAST_CITIZENS = 5
# What is published of a complaint's place, from the most precise to nothing.
LEVELS = (("ward_id", "lat_3", "lon_3"), ("ward_id", "lat_2", "lon_2"), ("ward_id",), ())


def open_data(t: Tables, least_citizens: int = LEAST_CITIZENS) -> DataFrame:
    """Month, place, damage, severity and status of complaints, each place as precise as its group allows.

    Level by level, complaints not yet published are grouped by month and place. Groups with complaints of at least
    ``least_citizens`` citizens are published with that place; the others wait for the next, coarser level, and
    what remains after the last stays unpublished. Complaints without a location start with their ward alone.
    """
    ensure_checkpoint_dir(t.spark)
    placed = has_place(F.col("latitude"), F.col("longitude"))
    # Halves count as written in decimal, so the text of a coordinate is rounded, not its binary value.
    decimals = {f"{short}_{n}": F.when(placed, F.round(F.col(c).cast("string").cast("decimal(30,20)"), n).cast("double"))
                for short, c in (("lat", "latitude"), ("lon", "longitude")) for n in (3, 2)}
    rows = t.complaint.select("citizen_id", "ward_id", "damage_type", "severity", "status",
                              month_key(F.col("filed_at")).alias("month"), placed.alias("placed"),
                              *(v.alias(k) for k, v in decimals.items()))
    # The levels are settled on distinct citizens per place; complaints only look up the outcome.
    waiting = rows.select("month", "placed", "ward_id", *decimals, "citizen_id").distinct()
    level = F.lit(None).cast("int")
    for i, place in enumerate(LEVELS):
        enters = F.col("placed") | F.lit(i >= 2)
        group = F.struct("month", *place)
        open_groups = waiting.where(enters).groupBy(group.alias("_group")).agg(F.count_distinct("citizen_id").alias("_n")).where(
            F.col("_n") >= least_citizens).select("_group", F.lit(True).alias(f"_open_{i}")).checkpoint()
        match = enters & group.eqNullSafe(F.col("_group"))
        waiting = waiting.join(open_groups, match, "left_anti")
        rows = rows.join(open_groups, match, "left").drop("_group")
        level = F.coalesce(level, F.when(F.col(f"_open_{i}"), F.lit(i)))
    rows = rows.withColumn("_level", level).where(F.col("_level").isNotNull())
    at = lambda short: F.when(F.col("_level") == 0, F.col(f"{short}_3")).when(F.col("_level") == 1, F.col(f"{short}_2"))
    return rows.select("month", F.when(F.col("_level") < 3, F.col("ward_id")).alias("ward_id"), at("lat").alias("latitude"),
                       at("lon").alias("longitude"), "damage_type", "severity", "status")


def open_data_export(t: Tables) -> Outcome:
    """The open data as an outcome whose result is the folder to publish."""
    return Outcome(open_data(t))

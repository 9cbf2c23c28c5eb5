"""Repair sites: unresolved reports of the same damage at the same spot."""

from __future__ import annotations

from collections import defaultdict
from math import asin, cos, floor, radians, sin, sqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.geo import EARTH_RADIUS_KM, METRES_PER_DEGREE, cells_within, has_place, in_tiles
from wardline.session import ensure_checkpoint_dir
from wardline.tables import Tables

RADIUS_M = 25.0
# A tile sees this many radii beyond its border, and is four times as wide.
MARGIN = 8
SPOT = ["damage_type", "latitude", "longitude"]
SETTLED = "damage_type string, latitude double, longitude double, filed_at timestamp, complaint_id long, site_id long, founder boolean, settled boolean, known boolean"


def settle_tile(places: pa.Table, radius_m: float) -> pa.Table:
    """The sites of a tile's own places, as far as the places in view decide them.

    Places are taken in order of filing. One without an earlier founder within the radius founds a site, unless an earlier
    place there is itself in doubt or may be out of view (``inner`` is false). Then it is in doubt too, and not settled.
    """
    order = pc.sort_indices(places, sort_keys=[("filed_at", "ascending"), ("complaint_id", "ascending")], null_placement="at_start")
    places = places.take(order)
    lat, lon, ids, founds, inner, own = (places.column(c).to_pylist() for c in (
        "latitude", "longitude", "complaint_id", "founder", "inner", "own"))
    reach = radius_m * 1.001 / METRES_PER_DEGREE
    wide = reach / max(cos(radians(max(map(abs, lat)) + reach)), 1e-4)
    around = defaultdict(list)  # founders and places in doubt by grid cell, in order of filing
    site, settled = [None] * len(ids), [False] * len(ids)
    for i, (y, x) in enumerate(zip(lat, lon)):
        row, col = floor(y / reach), floor(((x - lon[0] + 180) % 360 - 180) / wide)
        first = doubt = len(ids)
        for cell in ((r, c) for r in (row - 1, row, row + 1) for c in (col - 1, col, col + 1)):
            for j in around.get(cell, ()):
                if j < (first if founds[j] else doubt) and _metres(y, x, lat[j], lon[j]) <= radius_m:
                    first, doubt = (j, doubt) if founds[j] else (first, j)
        if not founds[i] and first < len(ids):
            site[i], settled[i] = ids[first], first < doubt
            continue
        founds[i] = founds[i] or (inner[i] and doubt == len(ids))
        site[i], settled[i] = ids[i], founds[i]
        around[row, col].append(i)
    columns = {"site_id": pa.array(site, pa.int64()), "founder": pa.array(founds), "settled": pa.array(settled), "known": places.column("founder")}
    kept = places.select([*SPOT, "filed_at", "complaint_id"])
    for name, column in columns.items():
        kept = kept.append_column(name, column)
    return kept.filter(pa.array(own))


def _metres(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    x = sin(radians(lat2 - lat1) / 2)**2 + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lon2 - lon1) / 2)**2
    return 2000 * EARTH_RADIUS_KM * asin(sqrt(min(1.0, x)))


def spot_sites(spots: DataFrame, radius_m: float) -> DataFrame:
    """The site of every spot: ``spots`` has the first complaint of each (damage_type, latitude, longitude, filed_at, complaint_id).

    The city is cut into tiles that see a margin around them. Nearly every place is settled by the few filed before it nearby, so
    one round is enough for it. The others wait for a round in which the founders found so far, in all tiles, are known.
    """
    margin = MARGIN * radius_m
    lat, lon = F.col("latitude"), F.col("longitude")
    waiting = spots.withColumn("founder", F.lit(False))
    done = None
    while True:
        view = in_tiles(waiting, lat, lon, 4 * margin, margin).withColumn(
            "inner", F.array_contains(cells_within(lat, lon, margin - radius_m, 4 * margin), F.col("tile")))
        found = view.groupBy("damage_type", "tile").applyInArrow(lambda t: settle_tile(t, radius_m), SETTLED).checkpoint()
        new = found.where("settled and not known").select(*SPOT, "site_id")
        done = new if done is None else done.unionByName(new)
        if found.where("not settled").isEmpty():
            return done
        # Founders stay in view; as ``known`` ones they aren't passed on a second time.
        waiting = found.where("founder or not settled").drop("site_id", "settled", "known")


def repair_sites(t: Tables, radius_m: float = RADIUS_M) -> DataFrame:
    """The site of every unresolved complaint, with the site's complaints (reports) and distinct citizens (reporters).

    In order of filing, a complaint joins the earliest site of its damage type whose founding complaint
    lies at most ``radius_m`` away, or founds one. A complaint without a location is a site of its own.
    """
    ensure_checkpoint_dir(t.spark)
    rows = t.complaint.where(F.col("status") != "resolved").select(
        "complaint_id", "citizen_id", *SPOT, "filed_at", has_place(F.col("latitude"), F.col("longitude")).alias("placed"))
    placed = rows.where("placed")
    # Of complaints at exactly one spot only the first can found a site.
    spots = placed.groupBy(*SPOT).agg(F.min(F.struct("filed_at", "complaint_id")).alias("p")).select(*SPOT, "p.*")
    joined = placed.join(spot_sites(spots, radius_m), SPOT).select("complaint_id", "citizen_id", "site_id")
    alone = rows.where(~F.col("placed")).select("complaint_id", "citizen_id", F.col("complaint_id").alias("site_id"))
    members = joined.unionByName(alone)
    sites = members.groupBy("site_id").agg(F.count("*").alias("reports"), F.count_distinct("citizen_id").alias("reporters"))
    return members.join(sites, "site_id").select("complaint_id", "site_id", "reports", "reporters")

"""Complaints filed under the wrong ward, told by the wards of the complaints around them."""

from __future__ import annotations

from functools import reduce
from math import pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.geo import EARTH_RADIUS_KM, cells_within, grid_cell, has_place, in_tiles, short_distance_m
from wardline.session import ensure_checkpoint_dir
from wardline.tables import Tables

NEIGHBOURS = 15
VOTES = 12
GROWTH = 4
SPOT = ["latitude", "longitude"]
NO_ID = -2**63
VOTED = "complaint_id long, ward_id long, latitude double, longitude double, likely_ward_id long, agreeing int"


def usual_radius(places: DataFrame, count: int) -> float:
    """A radius in metres that holds about twice ``count`` complaints where complaints are as dense as usual."""
    side = 100.0
    n, cells = places.agg(F.count("*"), F.approx_count_distinct(grid_cell(*map(F.col, SPOT), side))).first()
    return side * (2 * count * cells / (pi * n)) ** 0.5


def vote_in_tile(places: pa.Table, radius_m: float, neighbours: int, votes: int) -> pa.Table:
    """The misfiled ones of a tile's own complaints, and with a null ward those that have too few others within ``radius_m``."""
    places = places.take(pc.sort_indices(places, sort_keys=[("complaint_id", "ascending")], null_placement="at_start"))
    ids, wards = (pc.fill_null(places.column(c), NO_ID).to_numpy() for c in ("complaint_id", "ward_id"))
    lat, lon = (np.radians(places.column(c).to_numpy()) for c in SPOT)
    point = np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
    count, asked = neighbours + 1, np.flatnonzero(places.column("own").to_numpy())
    some = min(2 * count, len(ids))
    rows, likely, agreeing = [], [], []
    step = max(1, 500_000 // len(ids))
    for mine in (asked[i:i + step] for i in range(0, len(asked), step)):
        if len(ids) < count:
            rows.append(mine)
            likely.append(np.full(len(mine), NO_ID))
            agreeing.append(np.zeros(len(mine), np.int64))
            continue
        # Straight lines through the earth tell which are near; only these get their distance in millimetres.
        line = sum((c - c[mine, None])**2 for c in point)
        near = np.argpartition(line, some - 1, axis=1)[:, :some]
        x = np.sin((lat[near] - lat[mine, None]) / 2)**2 + np.cos(lat[mine, None]) * np.cos(lat[near]) * np.sin((lon[near] - lon[mine, None]) / 2)**2
        mm = np.floor(2_000_000 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(x, 1))) + 0.5).astype(np.int64)
        # Of equally distant ones the lower id comes first, and rows are in order of id.
        nearest = np.sort(mm * len(ids) + near, axis=1)
        last = nearest[:, count - 1] // len(ids)
        # Beyond ``some`` there may be others just as far as the farthest of them.
        settled = (last <= 1000 * radius_m) & ((some == len(ids)) | (last + 1 < nearest[:, -1] // len(ids)))
        nearest = nearest[:, :count]
        nearest %= len(ids)
        others = ids[nearest] != ids[mine, None]
        others &= others.cumsum(axis=1) <= neighbours
        ward = np.where(others, wards[nearest], NO_ID)
        # A ward with more than half of the votes holds one of the middle places.
        middle = np.sort(ward, axis=1)[:, [(count - 1) // 2, count // 2]]
        agree = (ward[:, :, None] == middle[:, None, :]).sum(axis=1)
        best, each = agree.argmax(axis=1), np.arange(len(mine))
        winner, most = middle[each, best], agree[each, best]
        known = (winner != NO_ID) & (wards[mine] != NO_ID) & (ids[mine] != NO_ID)
        told = ~settled | (known & (most >= votes) & (winner != wards[mine]))
        rows.append(mine[told])
        likely.append(np.where(settled, winner, NO_ID)[told])
        agreeing.append(most[told])
    rows, likely, agreeing = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (rows, likely, agreeing))
    found = places.select(["complaint_id", "ward_id", *SPOT]).take(pa.array(rows))
    return found.append_column("likely_ward_id", pa.array(likely, pa.int64(), mask=likely == NO_ID)).append_column(
        "agreeing", pa.array(agreeing, pa.int32()))


def nearest_of_spots(places: DataFrame, spots: DataFrame, count: int, radius_m: float) -> DataFrame:
    """For every one of ``spots``, its ``count`` nearest complaints as an array ``near`` of (mm, complaint_id, ward_id).

    ``places`` has the first ``count`` complaints of every spot. The search starts with a circle of ``radius_m``. Spots that find
    too few complaints in it go on to one four times as wide, where they can't be many: each has almost nobody around it.
    """
    waiting, settled, radius = spots, [], radius_m
    nearest = Window.partitionBy(*SPOT).orderBy("mm", "complaint_id")
    while True:
        asked = waiting.withColumn("cell", F.explode(cells_within(F.col("latitude"), F.col("longitude"), radius, radius)))
        around = places.select(grid_cell(F.col("latitude"), F.col("longitude"), radius).alias("cell"),
                               F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "complaint_id", "ward_id")
        mm = F.round(1000 * short_distance_m(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))).cast("long")
        pairs = asked.join(around, "cell").withColumn("mm", mm).where(F.col("mm") <= 1000 * radius)
        ranked = pairs.select(*SPOT, "mm", "complaint_id", "ward_id").withColumn("_n", F.row_number().over(nearest))
        found = ranked.where(F.col("_n") <= count).groupBy(*SPOT).agg(
            F.array_sort(F.collect_list(F.struct("mm", "complaint_id", "ward_id"))).alias("near")).checkpoint()
        settled.append(found.where(F.size("near") == count))
        waiting = found.where(F.size("near") < count).select(*SPOT)
        if radius > 4000 * EARTH_RADIUS_KM or waiting.isEmpty():  # the last circle spans the earth
            return reduce(DataFrame.unionByName, settled)
        radius *= GROWTH


def misfiled_wards(t: Tables, neighbours: int = NEIGHBOURS, votes: int = VOTES) -> DataFrame:
    """Complaints of whose ``neighbours`` nearest complaints at least ``votes`` belong to one other ward.

    ``votes`` must be over half of ``neighbours``, so one ward at most can win. Complaints without a location neither
    vote nor appear. Most complaints find their neighbours within a tile of the city. Those in lonely places, and at spots with
    more complaints than can matter to anyone, are looked up spot by spot.
    """
    if 2 * votes <= neighbours:
        raise ValueError("votes must be more than half of neighbours")
    ensure_checkpoint_dir(t.spark)
    count = neighbours + 1
    places = t.complaint.where(has_place(F.col("latitude"), F.col("longitude"))).select("complaint_id", "ward_id", *SPOT)
    if places.limit(count).count() < count:
        return places.select("complaint_id", "ward_id", F.col("ward_id").alias("likely_ward_id"), F.lit(0).alias("agreeing")).limit(0)
    # Equally distant complaints come in order of id, so of one spot only the first can matter to anyone.
    by_id = Window.partitionBy(*SPOT).orderBy("complaint_id")
    held = places.withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= count).checkpoint()
    radius = usual_radius(places, count)
    tiles = in_tiles(held.drop("_n"), F.col("latitude"), F.col("longitude"), 6 * radius, radius)
    voted = tiles.groupBy("tile").applyInArrow(lambda p: vote_in_tile(p, radius, neighbours, votes), VOTED).checkpoint()
    crowded = held.where(F.col("_n") == count).select(*SPOT)
    rest = voted.where(F.col("likely_ward_id").isNull()).select(*SPOT).union(crowded).distinct().checkpoint()
    told = voted.where(F.col("likely_ward_id").isNotNull()).join(rest, SPOT, "left_anti").select(
        "complaint_id", "ward_id", "likely_ward_id", "agreeing")
    if rest.isEmpty():
        return told

    near = nearest_of_spots(held, rest, count, radius)
    others = F.slice(F.filter("near", lambda n: n.complaint_id != F.col("complaint_id")), 1, neighbours)
    asked = places.join(near, SPOT).select("complaint_id", "ward_id", F.transform(others, lambda n: n.ward_id).alias("wards"))
    tally = F.transform(F.array_distinct("wards"), lambda w: F.struct(
        F.size(F.filter("wards", lambda v: v == w)).alias("agreeing"), w.alias("ward_id")))
    won = asked.withColumn("won", F.array_max(tally))
    return told.unionByName(won.where((F.col("won.agreeing") >= votes) & (F.col("won.ward_id") != F.col("ward_id"))).select(
        "complaint_id", "ward_id", F.col("won.ward_id").alias("likely_ward_id"), "won.agreeing"))

"""Round trips of field workers through the complaints assigned to them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.geo import EARTH_RADIUS_KM, has_place
from wardline.tables import Tables

# A change to a trip counts as shorter from this many kilometres on.
GAIN_KM = 0.0005


def _points(lat, lon) -> np.ndarray:
    # Places as points on the unit sphere: their chords give distances that stay exact for near places.
    lat, lon = np.radians(np.asarray(lat, float)), np.radians(np.asarray(lon, float))
    return np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def distance_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distances between points on the unit sphere."""
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.linalg.norm(a - b, axis=-1) / 2))


def round_trip(points: np.ndarray) -> np.ndarray:
    """An order of ``points`` for a short round trip that starts at the first one.

    Starts with the nearest place each time, then reverses runs and moves single places while that makes the trip
    shorter. Memory grows with the number of places, not with its square.
    """
    left, order = np.arange(1, len(points)), [0]
    while len(left):
        at = int(np.argmin(distance_km(points[left], points[order[-1]])))
        order.append(int(left[at]))
        left = np.delete(left, at)
    order, better = np.array(order), len(points) > 3
    while better:
        better = False
        for i in range(len(order)):
            here = points[np.append(order, order[0])]
            legs = distance_km(here[1:], here[:-1])
            # Reverse the run from i + 1 to j.
            gain = legs[i] + legs[i + 1:] - distance_km(here[i], here[i + 1:-1]) - distance_km(here[i + 1], here[i + 2:])
            if len(gain) and gain.max() > GAIN_KM:
                j = i + 1 + int(np.argmax(gain))
                order[i + 1:j + 1] = order[i + 1:j + 1][::-1].copy()
                better = True
                continue
            # Take place i out and put it into another leg.
            before = (i or len(order)) - 1
            saved = legs[before] + legs[i] - distance_km(here[before], here[i + 1])
            gain = saved - distance_km(here[:-1], here[i]) - distance_km(here[1:], here[i]) + legs
            gain[[before, i]] = 0
            if gain.max() > GAIN_KM:
                leg = int(np.argmax(gain))
                moved = order[i]
                order = np.insert(np.delete(order, i), leg + 1 if leg < i else leg, moved)
                better = True
    return np.roll(order, -int(np.argmin(order)))


def plan_trip(jobs: pd.DataFrame) -> pd.DataFrame:
    """Number one worker's complaints as stops of a round trip. Complaints at one spot are visited together."""
    jobs = jobs.sort_values(["filed_at", "complaint_id"], kind="stable")
    placed, unplaced = jobs[jobs["placed"]], jobs[~jobs["placed"]]
    stops, legs = placed.iloc[:0], np.zeros(0)
    if len(placed):
        based = bool(placed["based"].iloc[0])
        spots = placed.groupby(["latitude", "longitude"], sort=False).ngroup().to_numpy()
        first = placed.iloc[np.unique(spots, return_index=True)[1]]
        points = _points(first["latitude"], first["longitude"])
        if based:
            base = placed.iloc[:1]
            points = np.vstack([_points(base["base_latitude"], base["base_longitude"]), points])
        visit = np.empty(len(points), int)
        visit[round_trip(points)] = np.arange(len(points))
        by_visit = np.argsort(visit[spots + based], kind="stable")
        stops = placed.iloc[by_visit]
        route = points[(spots + based)[by_visit]]
        start = points[:1] if based else route[:1]
        legs = distance_km(route, np.vstack([start, route[:-1]]))
        if not based:
            legs[0] = np.nan
    out = pd.concat([stops, unplaced])[["worker_id", "complaint_id"]]
    out["stop"] = np.arange(1, len(out) + 1, dtype="int32")
    # Missing legs are nulls, not NaN.
    out["leg_km"] = pd.array(np.append(legs, np.full(len(unplaced), np.nan)), dtype="Float64")
    return out


def worker_routes(t: Tables) -> DataFrame:
    """The stops of every worker's round trip: from the base through the unresolved complaints assigned to them and back.

    No trip gets shorter by reversing a run of stops or moving a stop. Complaints without a location come last, without a
    distance. A worker's trip is planned in one task, so the work grows with the square of the open jobs that one worker holds.
    """
    base = t.worker.select("worker_id", "base_latitude", "base_longitude",
                           has_place(F.col("base_latitude"), F.col("base_longitude")).alias("based"))
    jobs = t.complaint.where(F.col("status") != "resolved").select(
        "worker_id", "complaint_id", "filed_at", "latitude", "longitude",
        has_place(F.col("latitude"), F.col("longitude")).alias("placed"))
    return jobs.join(base, "worker_id").groupBy("worker_id").applyInPandas(
        plan_trip, "worker_id long, complaint_id long, stop int, leg_km double")

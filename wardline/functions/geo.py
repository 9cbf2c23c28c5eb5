"""Distances between points given in degrees, and a grid to find near points by."""

from __future__ import annotations

from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = EARTH_RADIUS_KM * 1000 * pi / 180


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Spherical law of cosines on a 6371 km sphere; the cosine is clamped to [-1, 1].

    Terms are combined in this order so that equal inputs give bit-equal
    distances: cos(lat1)cos(lat2)cos(lon2 - lon1) + sin(lat1)sin(lat2).
    """
    x = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.cos(F.radians(lon2) - F.radians(lon1)) + F.sin(
        F.radians(lat1)
    ) * F.sin(F.radians(lat2))
    return F.lit(EARTH_RADIUS_KM) * F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), x)))


def short_distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres by the haversine, which stays exact for points a few metres apart."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2))
    x = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.lit(2000 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), x)))


def has_place(lat: Column, lon: Column) -> Column:
    """Whether a row has a location: neither coordinate is null or exactly 0."""
    return F.coalesce((lat != 0) & (lon != 0), F.lit(False))


def _columns(row: Column, side_m: float) -> Column:
    # Cells around the earth in a row; at most ``side_m`` wide where the row is nearest to the equator.
    nearest = F.least(F.abs(row), F.abs(row + 1)) * F.lit(side_m / METRES_PER_DEGREE)
    widest = F.when((row < 0) & (row + 1 > 0), F.lit(1.0)).otherwise(F.cos(F.radians(nearest)))
    return F.ceil(F.lit(360 * METRES_PER_DEGREE / side_m) * F.greatest(widest, F.lit(1e-6)))


def grid_cell(lat: Column, lon: Column, side_m: float) -> Column:
    """The grid cell (row, col) of a point. Cells are at most ``side_m`` high and wide."""
    row = F.floor(lat * F.lit(METRES_PER_DEGREE / side_m))
    count = _columns(row, side_m)
    return F.struct(row.alias("row"), F.pmod(F.floor((lon + 180) / 360 * count), count).alias("col"))


def cells_within(lat: Column, lon: Column, radius_m: float, side_m: float) -> Column:
    """All grid cells that hold a point at most ``radius_m`` away, as an array; a few more may be in it.

    Meant for places outside the last kilometres before a pole.
    """
    reach = radius_m * 1.001 / METRES_PER_DEGREE
    rows = F.sequence(F.floor((lat - reach) * F.lit(METRES_PER_DEGREE / side_m)), F.floor((lat + reach) * F.lit(METRES_PER_DEGREE / side_m)))
    wide = F.lit(reach) / F.greatest(F.cos(F.radians(F.abs(lat) + reach)), F.lit(1e-4))

    def in_row(row: Column) -> Column:
        count = _columns(row, side_m)
        first, last = (F.floor((lon + d + 180) / 360 * count) for d in (-wide, wide))
        return F.transform(F.sequence(first, F.least(last, first + count - 1)),
                           lambda col: F.struct(row.alias("row"), F.pmod(col, count).alias("col")))

    return F.flatten(F.transform(rows, in_row))


def in_tiles(places: DataFrame, lat: Column, lon: Column, side_m: float, margin_m: float) -> DataFrame:
    """Copy every place to each ``tile`` (a grid cell of ``side_m``) within ``margin_m``; ``own`` marks the tile it lies in.

    A group of one tile then sees everything around its own places, and nothing else has to be compared.
    """
    tiles = places.withColumn("tile", F.explode(cells_within(lat, lon, margin_m, side_m)))
    return tiles.withColumn("own", F.col("tile") == grid_cell(lat, lon, side_m))

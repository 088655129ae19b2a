"""The nearest of many places on a sphere, without pairing every point with every place.

The globe is dealt into cubes of space, each holding smaller ones.  For every
point the search goes from large cubes to small ones and keeps those that may
hold its nearest place: a cube is out once another one is sure to hold a nearer
place.  There are no poles or date line to mind, and far-off points cost no more
than others.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.session import new_run_dir

EARTH_RADIUS_KM = 6371.0
# Each cube's edge holds so many smaller ones.
PARTS = 4
# Edges from half the globe's radius down to about 12 km.
EDGES = tuple(2.0 * PARTS**-k for k in range(1, 6))
# The eight cubes around the centre hold the whole globe.
_OUTERMOST = tuple(product((-1, 0), repeat=3))


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance over the surface between two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    part = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _in_space(lat: str, lng: str) -> list[Column]:
    """A point's place in space, in parts of the globe's radius."""
    across = F.cos(F.radians(lat))
    return [across * F.cos(F.radians(lng)), across * F.sin(F.radians(lng)), F.sin(F.radians(lat))]


def _cube(at: list[Column], edge: float) -> Column:
    # The globe's very top would begin a cube of its own.
    return F.struct(*(F.floor(F.least(x, F.lit(1 - 1e-12)) / edge).cast("int").alias(c) for c, x in zip("xyz", at, strict=True)))


def _outer(cube: Column) -> Column:
    return F.struct(*(F.floor(cube[c] / PARTS).cast("int").alias(c) for c in "xyz"))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """For every distinct point its nearest place: latitude, longitude, place_id and distance_km.

    ``points``: latitude and longitude in degrees; ``places``: place_id, latitude and longitude,
    a place possibly at several locations.  Of equally near places the smallest id counts.  Rows
    with a missing or non-finite coordinate take no part; without places there are no results.
    """
    located = lambda df, *more: df.select(*more, "latitude", "longitude").where(
        "latitude * longitude between -1e9 and 1e9").distinct()
    path = new_run_dir(places.sparkSession, "located_places")
    located(places.where("place_id is not null"), "place_id").write.parquet(path)
    known = places.sparkSession.read.parquet(path)

    outermost = F.array(*(F.struct(*(F.lit(x).alias(c) for c, x in zip("xyz", cube, strict=True))) for cube in _OUTERMOST))
    near = located(points).withColumn("cube", F.explode(outermost))
    at = _in_space("latitude", "longitude")
    for edge in EDGES:
        inner = known.select(_cube(at, edge).alias("inner")).distinct().withColumn("cube", _outer(F.col("inner")))
        middle = F.sqrt(sum(F.pow(x - (F.col("inner")[c] + 0.5) * edge, F.lit(2.0)) for c, x in zip("xyz", at, strict=True)))
        corner = edge * 3**0.5 / 2 + 1e-9
        sure = F.min(F.col("middle") + corner).over(Window.partitionBy("latitude", "longitude"))
        near = near.join(inner, "cube").withColumn("middle", middle).withColumn("sure", sure) \
            .where(F.col("middle") - corner <= F.col("sure")).select("latitude", "longitude", F.col("inner").alias("cube"))
    there = known.select("place_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lng"), _cube(at, EDGES[-1]).alias("cube"))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lng"))
    best = F.min(F.struct(distance.alias("distance_km"), "place_id")).alias("best")
    return near.join(there, "cube").groupBy("latitude", "longitude").agg(best).select(
        "latitude", "longitude", "best.place_id", "best.distance_km")

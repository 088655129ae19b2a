"""The nearest-place search against every pair, also at the poles, across the date line and far off."""

from __future__ import annotations

import math
import random

from stationflow.operators.nearest_place import nearest_places


def _km(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in point] for point in (a, b))
    part = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, part)))


def test_matches_every_pair(spark):
    chance = random.Random(8)
    near = lambda lat, lng, spread: (lat + chance.uniform(-spread, spread), lng + chance.uniform(-spread, spread))
    places = [(f"p{k:03}", *near(25, 121, 1.5)) for k in range(150)] + [("date", 10.0, 179.9), ("north", 89.9, 10.0), ("twice", 25.0, 121.0), ("again", 25.0, 121.0)]
    points = [near(25, 121, 2) for _ in range(80)] + [(chance.uniform(-90, 90), chance.uniform(-180, 180)) for _ in range(60)]
    points += [(25.0, 121.0), (10.0, -179.9), (90.0, 0.0), (0.0, 0.0), (-90.0, 0.0)]
    odd = [(None, 1.0), (1.0, None), (float("nan"), 1.0)]
    rows = nearest_places(spark.createDataFrame(points + odd + points[:3], "latitude double, longitude double"),
                          spark.createDataFrame([*places, ("none", None, 1.0), (None, 25.0, 121.0)], "place_id string, latitude double, longitude double")).collect()
    assert len(rows) == len(points)
    for r in rows:
        distance, place = min((_km((r["latitude"], r["longitude"]), (lat, lng)), name) for name, lat, lng in places)
        assert r["distance_km"] - distance < 1e-6 and (r["place_id"] == place or distance == 0)


def test_no_places(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double")
    assert nearest_places(points, spark.createDataFrame([], "place_id string, latitude double, longitude double")).count() == 0

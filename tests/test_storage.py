"""Stored layouts: dimensions by county, clustered facts, the daily build."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest

from stationflow.plans import bike, weather


def test_dimension_by_county_round_trip(spark, sf001, scratch):
    path = f"{scratch}/dim"
    stored = weather.dim_weather_stations_by_county(spark, sf001, path).collect()
    built = weather.dim_weather_stations(spark, sf001).collect()
    norm = sorted((tuple(None if (k == "county_name" and v == "") else v for k, v in r.asDict().items())
                   for r in built), key=repr)
    assert sorted((tuple(r) for r in stored), key=repr) == norm
    for f in glob.glob(f"{path}/county_name=*/*.parquet"):
        t = pq.ParquetFile(f).read().to_pylist()
        keys = [(r["town_name"] or "", r["station_name"] or "") for r in t]
        assert keys == sorted(keys)


def test_clustered_fact_files(spark, sf001, scratch):
    path = f"{scratch}/fact"
    stored = bike.clustered_fact_write(spark, sf001, path)
    assert stored.count() == bike.stg_bike_status(spark, sf001).count()
    for day in glob.glob(f"{path}/event_date=*"):
        ranges = []
        for f in glob.glob(f"{day}/*.parquet"):
            rows = pq.ParquetFile(f).read(columns=["station_id_key", "api_request_at"]).to_pylist()
            keys = [(r["station_id_key"] if r["station_id_key"] is not None else -1, r["api_request_at"]) for r in rows]
            assert keys == sorted(keys)
            if rows:
                ranges.append((keys[0][0], keys[-1][0]))
        ranges.sort()
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_approx_stations_within_five_percent(spark, sf001):
    approx = {(r.feed, r.day): r.approx_stations for r in bike.approx_active_stations_per_day(spark, sf001).collect()}
    from stationflow.plans.bike_sql import APPROX_ACTIVE_STATIONS_PER_DAY_SQL
    from tests.compare import duck
    exact = {(f, d): n for f, d, n in duck(sf001).execute(APPROX_ACTIVE_STATIONS_PER_DAY_SQL).fetchall()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

"""Staging and unwrapping on the documented sample responses and edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stationflow.operators import flatten, gate
from stationflow.schemas import BIKE_STATION_DDL

# Invented sample station entry.
STATION = {"sno": "1001", "sna": "範例站", "snaen": "Sample Station", "scity": "臺中市", "scityen": "Taichung City",
           "sarea": "西區", "sareaen": "West District", "ar": "範例路1號", "aren": "1 Sample Rd.", "lat": "24.15",
           "lng": "120.66", "tot": "20", "sbi": "7", "bemp": "13", "act": "1", "mday": "20250910172215",
           "sbi_detail": {"yb2": "5", "eyb": "2"}}


def snap(i, updated_at, ret_val):
    return (i, "bk-test", None, dt.datetime(2025, 9, 10, 9, 24), updated_at, "1", ret_val)


# Invented sample weather record, as the fixtures describe it.
RECORD = {"StationId": "X0001", "StationName": "範例", "ObsTime": {"DateTime": "2025-09-10T17:20:00+08:00"},
          "GeoInfo": {"Coordinates": [
              {"CoordinateName": "OTHER", "CoordinateFormat": "decimal degrees", "StationLatitude": "24.16",
               "StationLongitude": "120.67"},
              {"CoordinateName": "WGS84", "CoordinateFormat": "decimal degrees", "StationLatitude": "24.15",
               "StationLongitude": "120.68"}],
              "StationAltitude": "84.0", "CountyName": "臺中市", "TownName": "北區", "CountyCode": "100",
              "TownCode": "10005"},
          "WeatherElement": {"Weather": "晴", "VisibilityDescription": "-99", "SunshineDuration": "8.1",
                             "Now": {"Precipitation": "0.5"}, "WindDirection": "270.0", "WindSpeed": "2.1",
                             "AirTemperature": "31.2", "RelativeHumidity": "64", "AirPressure": "-99.0",
                             "UVIndex": "1",
                             "Max10MinAverage": {"WindSpeed": "3.0", "Occurred_at": {
                                 "WindDirection": "280.0", "DateTime": "2025-09-10T16:40:00+08:00"}},
                             "GustInfo": {"PeakGustSpeed": "-99", "Occurred_at": {"WindDirection": "-99",
                                                                                 "DateTime": "-99"}},
                             "DailyExtreme": {
                                 "DailyHigh": {"TemperatureInfo": {"AirTemperature": "33.9", "Occurred_at": {
                                     "DateTime": "2025-09-10T13:10:00+08:00"}}},
                                 "DailyLow": {"TemperatureInfo": {"AirTemperature": "25.4", "Occurred_at": {
                                     "DateTime": "2025-09-10T05:30:00+08:00"}}}}}}


def envelope(stations, sent="2025-09-10T17:30:00+08:00"):
    body = {"@xmlns": "urn:example", "sent": sent, "dataset": {}}
    if stations is not None:
        body["dataset"]["Station"] = stations
    return json.dumps({"cwaopendata": body}, ensure_ascii=False)


def test_bike_station_schema_matches_tables(spark, sf0001):
    from pyspark.sql.types import StructType
    df = spark.read.parquet(f"{sf0001}/bike_snapshots.parquet")
    assert df.schema["retVal"].dataType.elementType == StructType.fromDDL(BIKE_STATION_DDL)


def test_quarantine_and_usable_split_successful_polls(spark, odd_dir, scratch):
    from stationflow.plans import weather
    quarantined = {r.poll_id for r in weather.raw_record_quarantine(spark, odd_dir, scratch).collect()}
    usable = spark.read.parquet(f"{scratch}/usable")
    usable_ids = [r.poll_id for r in usable.collect()]
    polls = spark.read.parquet(f"{odd_dir}/weather_polls.parquet").where("status = 200")
    assert len(usable_ids) == len(set(usable_ids))
    assert not (quarantined & set(usable_ids))
    assert quarantined | set(usable_ids) == {r.poll_id for r in polls.select("poll_id").collect()}
    assert set(usable.columns) == {"poll_id", "feed", "polled_at", "status", "payload"}


def test_lenient_staging_equals_strict_where_nothing_is_flagged(spark, sf001):
    from stationflow.plans import bike
    strict = sorted((tuple(r) for r in bike.stg_bike_status(spark, sf001).collect()), key=repr)
    lenient = bike.stg_bike_status_lenient(spark, sf001)
    clean = sorted((tuple(r) for r in lenient.where("size(bad_fields) = 0").drop("bad_fields").collect()), key=repr)
    assert lenient.where("size(bad_fields) > 0").count() == 0
    assert clean == strict

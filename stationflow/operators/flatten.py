"""Staging: flatten raw responses into typed rows.

Bike: one row per response and station entry.  Weather: one row per record
and WGS84 coordinate.  Conversions are strict by default (text that does not
convert fails the job); the lenient bike variant nulls such values and names
them in ``bad_fields``.  Filters run before the casts so they reach the
explode, and only the needed leaves are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import (
    lenient_compact_local, lenient_double, lenient_long, lenient_request_instant, null_sentinel,
    null_text_sentinel, parse_compact_local, parse_request_instant, strict_double, strict_long,
    strict_offset_instant,
)

BIKE_STAGING_COLUMNS = [
    "snapshot_id", "station_id", "station_name", "district", "latitude", "longitude", "api_request_at",
    "data_updated_at", "available_bikes", "empty_docks", "total_docks", "address", "is_active",
    "electric_bikes", "normal_bikes",
]

# Staging column -> raw leaf of a station entry, for the integer and float columns.
_BIKE_LONGS = {
    "station_id": "sno", "available_bikes": "sbi", "empty_docks": "bemp", "total_docks": "tot",
    "is_active": "act", "electric_bikes": "eyb", "normal_bikes": "yb2",
}
_BIKE_DOUBLES = {"latitude": "lat", "longitude": "lng"}
# The station-entry leaves staging reads, as (output name, path inside an entry).
STAGED_LEAVES = [("sno", "sno"), ("sna", "sna"), ("sarea", "sarea"), ("ar", "ar"), ("lat", "lat"),
                 ("lng", "lng"), ("tot", "tot"), ("sbi", "sbi"), ("bemp", "bemp"), ("act", "act"),
                 ("mday", "mday"), ("eyb", "sbi_detail.eyb"), ("yb2", "sbi_detail.yb2")]


def bike_station_rows(snapshots: DataFrame, keep: tuple[str, ...] = (),
                      leaves: list[tuple[str, str]] = STAGED_LEAVES) -> DataFrame:
    """One row per retVal element (null or empty arrays give none), with the snapshot's columns.

    The entries are rebuilt from the arrays of the needed leaves only
    (``retVal.sno``, ...), so the Parquet scan reads just those leaves
    instead of every field of every entry.
    """
    zipped = F.arrays_zip(*[F.col(f"retVal.{path}").alias(name) for name, path in leaves])
    return snapshots.select("snapshot_id", "updated_at", *keep, F.inline(zipped))


def stage_bike(snapshots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed bike staging rows; any non-null value that does not convert fails the job.

    The refresh time belongs to the response, so it is parsed once per
    snapshot, before the station entries are exploded.
    """
    timed = snapshots.withColumn("_request_at", parse_request_instant(F.col("updated_at"), "updated_at"))
    rows = bike_station_rows(timed, ("_request_at", *keep))
    cols: dict[str, Column] = {
        "snapshot_id": F.col("snapshot_id"),
        "station_name": F.col("sna"), "district": F.col("sarea"), "address": F.col("ar"),
        "api_request_at": F.col("_request_at"),
        "data_updated_at": parse_compact_local(F.col("mday"), "mday"),
    }
    for name, leaf in _BIKE_LONGS.items():
        cols[name] = strict_long(F.col(leaf), leaf)
    for name, leaf in _BIKE_DOUBLES.items():
        cols[name] = strict_double(F.col(leaf), leaf)
    return rows.select(*keep, *[cols[c].alias(c) for c in BIKE_STAGING_COLUMNS])


def stage_bike_lenient(snapshots: DataFrame) -> DataFrame:
    """Bike staging that nulls unconvertible values and lists their columns in ``bad_fields``."""
    rows = bike_station_rows(snapshots)
    cols: dict[str, Column] = {
        "snapshot_id": F.col("snapshot_id"),
        "station_name": F.col("sna"), "district": F.col("sarea"), "address": F.col("ar"),
    }
    bad: dict[str, Column] = {}
    req = lenient_request_instant(F.col("updated_at"))
    cols["api_request_at"] = req
    bad["api_request_at"] = F.col("updated_at").isNotNull() & req.isNull()
    upd = lenient_compact_local(F.col("mday"))
    cols["data_updated_at"] = upd
    bad["data_updated_at"] = F.col("mday").isNotNull() & upd.isNull()
    for name, leaf in _BIKE_LONGS.items():
        cols[name], bad[name] = lenient_long(F.col(leaf))
    for name, leaf in _BIKE_DOUBLES.items():
        cols[name], bad[name] = lenient_double(F.col(leaf))
    flags = F.array_compact(F.array(*[F.when(bad[n], F.lit(n)) for n in sorted(bad)]))
    return rows.select(*[cols[c].alias(c) for c in BIKE_STAGING_COLUMNS], F.array_sort(flags).alias("bad_fields"))


WEATHER_STAGING_COLUMNS = [
    "poll_id", "station_id", "station_name", "town_name", "county_name", "town_code", "county_code",
    "station_altitude", "coordinate_name", "latitude", "longitude", "observation_timestamp",
    "visibility_description", "air_temperature", "air_pressure", "relative_humidity", "wind_speed",
    "wind_direction", "uv_index", "sunshine_duration", "precipitation", "weather_description",
    "daily_low_temp", "daily_low_temp_at", "daily_high_temp", "daily_high_temp_at", "peak_gust_speed",
    "gust_direction", "gust_occurred_at", "max_10min_avg_wind_speed", "max_10min_avg_wind_direction",
    "max_10min_avg_wind_at",
]

# Staging column -> leaf path of a parsed weather record ``r`` (c = the coordinate entry).
_W_DOUBLES = {
    "station_altitude": "r.GeoInfo.StationAltitude",
    "latitude": "c.StationLatitude", "longitude": "c.StationLongitude",
    "air_temperature": "r.WeatherElement.AirTemperature",
    "air_pressure": "r.WeatherElement.AirPressure",
    "relative_humidity": "r.WeatherElement.RelativeHumidity",
    "wind_speed": "r.WeatherElement.WindSpeed",
    "wind_direction": "r.WeatherElement.WindDirection",
    "sunshine_duration": "r.WeatherElement.SunshineDuration",
    "precipitation": "r.WeatherElement.Now.Precipitation",
    "daily_low_temp": "r.WeatherElement.DailyExtreme.DailyLow.TemperatureInfo.AirTemperature",
    "daily_high_temp": "r.WeatherElement.DailyExtreme.DailyHigh.TemperatureInfo.AirTemperature",
    "peak_gust_speed": "r.WeatherElement.GustInfo.PeakGustSpeed",
    "gust_direction": "r.WeatherElement.GustInfo.Occurred_at.WindDirection",
    "max_10min_avg_wind_speed": "r.WeatherElement.Max10MinAverage.WindSpeed",
    "max_10min_avg_wind_direction": "r.WeatherElement.Max10MinAverage.Occurred_at.WindDirection",
}
_W_LONGS = {
    "town_code": "r.GeoInfo.TownCode", "county_code": "r.GeoInfo.CountyCode",
    "uv_index": "r.WeatherElement.UVIndex",
}
_W_TIMES = {
    "daily_low_temp_at": "r.WeatherElement.DailyExtreme.DailyLow.TemperatureInfo.Occurred_at.DateTime",
    "daily_high_temp_at": "r.WeatherElement.DailyExtreme.DailyHigh.TemperatureInfo.Occurred_at.DateTime",
    "gust_occurred_at": "r.WeatherElement.GustInfo.Occurred_at.DateTime",
    "max_10min_avg_wind_at": "r.WeatherElement.Max10MinAverage.Occurred_at.DateTime",
}
_W_TEXT_SENTINEL = {
    "visibility_description": "r.WeatherElement.VisibilityDescription",
    "weather_description": "r.WeatherElement.Weather",
}
_W_TEXT = {
    "station_id": "r.StationId", "station_name": "r.StationName",
    "town_name": "r.GeoInfo.TownName", "county_name": "r.GeoInfo.CountyName",
    "coordinate_name": "c.CoordinateName",
}

WGS84 = "WGS84"


def stage_weather(parsed: DataFrame, coordinate_system: str = WGS84) -> DataFrame:
    """Typed weather staging: one row per parsed record ``r`` and coordinate named exactly
    ``coordinate_system``; -99 sentinels become NULL.  Input must carry poll_id and r."""
    coords = parsed.select("poll_id", "r", F.explode(F.col("r.GeoInfo.Coordinates")).alias("c")) \
        .where(F.col("c.CoordinateName") == coordinate_system)
    cols: dict[str, Column] = {"poll_id": F.col("poll_id")}
    for name, path in _W_TEXT.items():
        cols[name] = F.col(path)
    for name, path in _W_TEXT_SENTINEL.items():
        cols[name] = null_text_sentinel(F.col(path))
    for name, path in _W_DOUBLES.items():
        cols[name] = null_sentinel(strict_double(F.col(path), path[2:]))
    for name, path in _W_LONGS.items():
        cols[name] = null_sentinel(strict_long(F.col(path), path[2:]))
    for name, path in _W_TIMES.items():
        cols[name] = strict_offset_instant(null_text_sentinel(F.col(path)), path[2:])
    cols["observation_timestamp"] = strict_offset_instant(F.col("r.ObsTime.DateTime"), "ObsTime.DateTime")
    return coords.select(*[cols[c].alias(c) for c in WEATHER_STAGING_COLUMNS])


def coordinate_entries(parsed: DataFrame) -> DataFrame:
    """Every coordinate entry of every record, whatever its system.

    Input: poll_id, position, r.  Output: poll_id, record_position, position,
    station_id, coordinate_name, coordinate_format, latitude, longitude.
    """
    rows = parsed.select(F.col("poll_id"), F.col("position").alias("record_position"),
                         F.col("r.StationId").alias("station_id"),
                         F.posexplode(F.col("r.GeoInfo.Coordinates")).alias("position", "c"))
    return rows.select(
        "poll_id", "record_position", F.col("position").cast("int").alias("position"), "station_id",
        F.col("c.CoordinateName").alias("coordinate_name"),
        F.col("c.CoordinateFormat").alias("coordinate_format"),
        null_sentinel(strict_double(F.col("c.StationLatitude"), "StationLatitude")).alias("latitude"),
        null_sentinel(strict_double(F.col("c.StationLongitude"), "StationLongitude")).alias("longitude"),
    )


def coordinate_anomalies(parsed: DataFrame, coordinate_system: str = WGS84) -> DataFrame:
    """Records whose coordinate list holds a number of entries named exactly
    ``coordinate_system`` other than one: poll_id, record_position, station_id, wgs84_count."""
    coords = F.coalesce(F.col("r.GeoInfo.Coordinates"), F.array())
    n = F.size(F.filter(coords, lambda x: x["CoordinateName"] == coordinate_system)).cast("int")
    return (parsed.select("poll_id", F.col("position").alias("record_position"),
                          F.col("r.StationId").alias("station_id"), n.alias("wgs84_count"))
            .where(F.col("wgs84_count") != 1))

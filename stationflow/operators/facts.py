"""Fact rows from staging.

Both facts key a station at an instant.  The bike fact uses a deterministic
64-bit key; the weather fact a random UUID by default (a deterministic key is
available, under which repeated observations become visible).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import station_instant_key, utc_date
from stationflow.schemas import BIKE_FACT_COLUMNS, DAY_COLUMN, WEATHER_FACT_COLUMNS

_BIKE_MEASURES = ["api_request_at", "data_updated_at", "available_bikes", "empty_docks", "total_docks",
                  "electric_bikes", "normal_bikes", "is_active"]
_WEATHER_MEASURES = ["observation_timestamp", "air_temperature", "air_pressure", "relative_humidity",
                     "wind_speed", "precipitation", "uv_index", "sunshine_duration", "weather_description",
                     "wind_direction", "visibility_description", "daily_low_temp", "daily_high_temp"]


def bike_fact_rows(stg_bike: DataFrame, *more: str) -> DataFrame:
    """One bike fact row per staging row, keyed by (station_id, api_request_at), with ``more`` staged columns behind."""
    return stg_bike.select(
        station_instant_key(F.col("station_id"), F.col("api_request_at")).alias("Surrogate_Key"),
        F.col("station_id").alias("station_id_key"),
        *_BIKE_MEASURES, *more,
    ).select(*BIKE_FACT_COLUMNS, *more)


def weather_fact_rows(stg_weather: DataFrame, key: str = "uuid") -> DataFrame:
    """One weather fact row per staging row.

    ``key='uuid'``: a fresh random UUID per row.  ``key='hash'``: a
    deterministic 64-bit key of (station_id, observation_timestamp).
    """
    if key == "uuid":
        k = F.expr("uuid()")
    elif key == "hash":
        k = station_instant_key(F.col("station_id"), F.col("observation_timestamp"))
    else:
        raise ValueError("key must be 'uuid' or 'hash'")
    return stg_weather.select(
        k.alias("surrogate_key"), F.col("station_id").alias("weather_station_id_key"), *_WEATHER_MEASURES,
    ).select(*WEATHER_FACT_COLUMNS)


def with_day(facts: DataFrame, ts_col: str) -> DataFrame:
    """Add the UTC day partition column of ``ts_col``."""
    return facts.withColumn(DAY_COLUMN, utc_date(F.col(ts_col)))

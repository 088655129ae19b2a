"""Summaries per station and period: weather by day, bike movements by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import local_date
from stationflow.operators import facts, incremental
from stationflow.operators.scan import running_extreme
from stationflow.plans.inputs import Inputs

HOUR_MICROS = 3_600_000_000


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperatures, rainfall and strongest wind per weather station and local day.

    Covers the loaded observations and those that an incremental load adds.
    An observation loaded again under another key counts once.  Precipitation
    is a running total of the day, so its greatest value is the day's rainfall.
    """
    inp = Inputs(spark, data_dir)
    ts = "observation_timestamp"
    mark = incremental.mark_of(inp.weather_history, ts)
    new = facts.weather_fact_rows(incremental.newer_than(inp.stg_weather, ts, mark))
    loaded = inp.weather_history.select(new.columns)
    rows = loaded.drop("surrogate_key").unionByName(new.drop("surrogate_key")).distinct()
    # Per instant first: the number of instants is then a plain count.
    instants = rows.groupBy(F.col("weather_station_id_key").alias("station_id"), ts).agg(
        F.min("daily_low_temp").alias("low"), F.max("daily_high_temp").alias("high"),
        F.sum("air_temperature").alias("total"), F.count("air_temperature").alias("measured"),
        F.max("precipitation").alias("rain"), F.max("wind_speed").alias("wind"))
    return instants.groupBy("station_id", local_date(F.col(ts)).alias("day")).agg(
        F.count(F.lit(1)).alias("observations"), F.min("low").alias("low_temp"), F.max("high").alias("high_temp"),
        F.try_divide(F.sum("total"), F.sum("measured")).alias("mean_temp"),
        F.max("rain").alias("rainfall"), F.max("wind").alias("max_wind_speed"))


def bike_readings(stg_bike: DataFrame, *more: str) -> DataFrame:
    """One reading per station and instant: station_id, api_request_at, available_bikes and ``more`` staged columns.

    Of several captures of one instant the last one stored counts.
    """
    known = stg_bike.where("station_id is not null and api_request_at is not null and available_bikes is not null")
    last = F.max(F.struct("snapshot_id", "available_bikes", *more)).alias("last")
    return known.groupBy("station_id", "api_request_at").agg(last).select(
        "station_id", "api_request_at", *(f"last.{c}" for c in ("available_bikes", *more)))


def bike_changes(readings: DataFrame) -> DataFrame:
    """Each reading that has an earlier one of its station, with previous_at and the bikes taken and returned since.

    Bikes that left and came back between two readings stay unseen, so both
    counts are lower bounds.
    """
    before = running_extreme(readings, F.struct("api_request_at", "available_bikes"), "prior", order_cols=["api_request_at"],
                             group_cols=["station_id"], agg="max", direction="before")
    change = F.col("available_bikes") - F.col("prior.available_bikes")
    return before.where("prior is not null").select(
        *readings.columns, F.col("prior.api_request_at").alias("previous_at"),
        F.greatest(-change, F.lit(0)).alias("taken"), F.greatest(change, F.lit(0)).alias("returned"))


def bike_flow_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes taken from and returned to each station per hour, from the changes between its readings."""
    micros = F.unix_micros("api_request_at")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))
    return bike_changes(bike_readings(Inputs(spark, data_dir).stg_bike)).groupBy("station_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("taken").alias("bikes_taken"), F.sum("returned").alias("bikes_returned"))

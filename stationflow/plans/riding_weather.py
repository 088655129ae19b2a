"""Bike use and the weather it happened in: both feeds joined by place and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.asof import latest_at_or_before
from stationflow.operators.nearest_place import nearest_places
from stationflow.plans.inputs import Inputs
from stationflow.plans.summaries import bike_changes, bike_readings
from stationflow.session import new_run_dir

OBSERVED = ("air_temperature", "wind_speed", "precipitation", "weather_description")


def with_weather(bikes: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Bike rows with the latest observation of their nearest weather station.

    ``bikes`` has latitude, longitude and api_request_at; all its columns and rows are kept.  Adds
    weather_station_id, distance_km, observation_timestamp and the OBSERVED columns.  The station is
    chosen by place alone, so it may have no observation yet; a bike row without coordinates has no
    weather.
    """
    path = new_run_dir(bikes.sparkSession, "observed_weather")
    stg_weather.select("station_id", "latitude", "longitude", "observation_timestamp", "poll_id", *OBSERVED).write.parquet(path)
    weather = bikes.sparkSession.read.parquet(path)
    nearest = nearest_places(bikes, weather.withColumnRenamed("station_id", "place_id")).withColumnRenamed("place_id", "weather_station_id")
    placed = bikes.join(nearest, ["latitude", "longitude"], "left")

    # Of several polls with an observation the last one counts.
    known = weather.groupBy(F.col("station_id").alias("weather_station_id"), F.col("observation_timestamp").alias("api_request_at")).agg(
        F.max(F.struct("poll_id", *OBSERVED)).alias("o"))
    asked = bikes.select("latitude", "longitude", "api_request_at").distinct().join(nearest, ["latitude", "longitude"])
    latest = latest_at_or_before(asked, known, "weather_station_id", "api_request_at")
    return placed.join(latest, ["weather_station_id", "api_request_at"], "left").select(
        *(placed[c] for c in bikes.columns), placed["weather_station_id"], "distance_km", F.col("latest.api_request_at").alias("observation_timestamp"),
        *(F.col(f"latest.o.{c}").alias(c) for c in OBSERVED))


def bike_status_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bike station reading with the latest observation of the nearest weather station."""
    inp = Inputs(spark, data_dir)
    bikes = inp.stg_bike.select("snapshot_id", "station_id", "api_request_at", "available_bikes", "latitude", "longitude")
    return with_weather(bikes, inp.stg_weather).drop("latitude", "longitude")


def bike_use_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes taken and returned per weather description and band of 5 degrees, in total and per station and hour.

    Each reading counts for the time since the station's reading before it, so
    stations that report often don't weigh more.
    """
    inp = Inputs(spark, data_dir)
    changes = bike_changes(bike_readings(inp.stg_bike, "latitude", "longitude"))
    band = (F.floor(F.col("air_temperature") / 5) * 5).cast("int")
    hours = (F.unix_micros("api_request_at") - F.unix_micros("previous_at")) / F.lit(3_600_000_000)
    return with_weather(changes, inp.stg_weather).groupBy("weather_description", band.alias("temperature_band")).agg(
        F.sum(hours).alias("station_hours"), F.sum("taken").alias("bikes_taken"), F.sum("returned").alias("bikes_returned")).withColumn(
        "taken_per_station_hour", F.col("bikes_taken") / F.col("station_hours"))

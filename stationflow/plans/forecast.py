"""Forecasting each station's available bikes an hour ahead.

A station's count an hour from now lies between its count now and what is usual
at that station and hour of the day.  The model holds the usual counts, and how
far to go from the one to the other; both are learned from the days before, the
second on the last of them with counts of the earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import local_date
from stationflow.operators.asof import latest_at_or_before
from stationflow.plans.analytics import local_hour
from stationflow.plans.inputs import Inputs
from stationflow.plans.summaries import bike_readings
from stationflow.session import new_run_dir

AHEAD = dt.timedelta(hours=1)
# How far a forecast may go from the latest count to the usual one.
STEPS = tuple(k / 20 for k in range(21))


def usual_counts(readings: DataFrame) -> DataFrame:
    """Mean bikes of each station and local hour of the day."""
    return readings.groupBy("station_id", local_hour(F.col("api_request_at")).alias("hour")).agg(F.avg("available_bikes").alias("usual"))


def with_known(asked: DataFrame, readings: DataFrame, usual: DataFrame) -> DataFrame:
    """The ``asked`` readings with ``latest``, the station's latest count at least an hour older, and ``usual``."""
    times = asked.withColumns({"at": F.col("api_request_at") - F.lit(AHEAD), "hour": local_hour(F.col("api_request_at"))})
    known = latest_at_or_before(times.select("station_id", F.col("at").alias("api_request_at")), readings, "station_id", "api_request_at")
    known = known.select("station_id", F.col("api_request_at").alias("at"), F.col("latest.available_bikes").alias("latest"))
    return times.join(known, ["station_id", "at"], "left").join(usual, ["station_id", "hour"], "left").drop("at", "hour")


def train(readings: DataFrame, model: str) -> None:
    """Learn from all ``readings`` and store the model in the folder ``model``."""
    spark = readings.sparkSession
    day = local_date(F.col("api_request_at"))
    last = readings.agg(F.max(day)).first()[0]
    usual_counts(readings).write.parquet(f"{model}/usual")
    tried = with_known(readings.where(day == F.lit(last)), readings, usual_counts(readings.where(day < F.lit(last)))).dropna(subset=["latest", "usual"])
    errors = tried.agg(*(F.sum(F.abs(F.col("latest") + step * (F.col("usual") - F.col("latest")) - F.col("available_bikes"))) for step in STEPS)).first()
    # Without days to try it on, the latest count stands.
    step = min(zip(errors, STEPS, strict=True))[1] if errors[0] is not None else 0.0
    readings.agg(F.lit(step).alias("step"), F.coalesce(F.avg("available_bikes"), F.lit(0.0)).alias("overall")).write.parquet(f"{model}/step")


def forecast(asked: DataFrame, readings: DataFrame, model: str) -> DataFrame:
    """Forecast the ``asked`` readings with a stored model, from ``readings`` at least an hour older.

    Returns station_id, api_request_at, actual_bikes and predicted_bikes.  Stations without such
    readings get their usual count, or the mean of all.
    """
    read = asked.sparkSession.read
    fit = read.schema("step double, overall double").parquet(f"{model}/step").first()
    known = with_known(asked, readings, read.schema("station_id long, hour int, usual double").parquet(f"{model}/usual"))
    between = F.col("latest") + fit["step"] * (F.coalesce("usual", "latest") - F.col("latest"))
    return known.select("station_id", "api_request_at", F.col("available_bikes").alias("actual_bikes"),
                        F.greatest(F.coalesce(between, "usual", F.lit(fit["overall"])), F.lit(0.0)).alias("predicted_bikes"))


def station_bikes_forecast(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Train on the days before the last one, store the model, and forecast the last day's readings with it."""
    run = new_run_dir(spark, "bikes_forecast")
    bike_readings(Inputs(spark, data_dir).stg_bike).write.parquet(f"{run}/readings")
    readings = spark.read.schema("station_id long, api_request_at timestamp, available_bikes long").parquet(f"{run}/readings")
    day = local_date(F.col("api_request_at"))
    last = readings.agg(F.max(day)).first()[0]
    tested = readings.where(day == F.lit(last))
    # The day's first reading may know nothing of the hour before it, so neither may the model.
    end = tested.agg(F.min("api_request_at") - F.lit(AHEAD)).first()[0]
    train(readings.where(F.col("api_request_at") <= F.lit(end)), model or f"{run}/model")
    return forecast(tested, readings, model or f"{run}/model")

"""Forecasts an hour ahead: close to the counts, and made from older readings alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow.operators.asof import latest_at_or_before
from stationflow.plans import forecast
from stationflow.plans.inputs import Inputs
from stationflow.plans.summaries import bike_readings


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_no_worse_than_repeating_the_latest_count(spark, folder, request):
    data = request.getfixturevalue(folder)
    rows = forecast.station_bikes_forecast(spark, data).toPandas()
    readings = bike_readings(Inputs(spark, data).stg_bike)
    old = latest_at_or_before(readings.select("station_id", (F.col("api_request_at") - F.lit(forecast.AHEAD)).alias("api_request_at")), readings, "station_id", "api_request_at")
    old = old.select("station_id", (F.col("api_request_at") + F.lit(forecast.AHEAD)).alias("api_request_at"), F.col("latest.available_bikes").alias("old")).toPandas()
    known = rows.merge(old.dropna(), on=["station_id", "api_request_at"])
    assert (rows["predicted_bikes"] >= 0).all() and not rows.duplicated(["station_id", "api_request_at"]).any() and len(known)
    error = lambda column: (known[column] - known["actual_bikes"]).abs().mean()
    assert error("predicted_bikes") <= 1.05 * error("old") + 0.1


def test_later_readings_change_no_forecast(spark, scratch):
    # Made-up counts of two stations every half hour; the second one appears on the last day only.
    start = dt.datetime(2025, 3, 2, 16, tzinfo=dt.timezone.utc)
    at = lambda k: start + dt.timedelta(minutes=30 * k)
    rows = [(1, at(k), (k * 7) % 12) for k in range(144)] + [(2, at(k), 5) for k in range(100, 144)]
    table = spark.createDataFrame(rows, "station_id long, api_request_at timestamp, available_bikes long")
    forecast.train(table.where(F.col("api_request_at") <= F.lit(at(94))), f"{scratch}/model")
    noon = table.where(F.col("api_request_at") == F.lit(at(120)))
    changed = table.withColumn("available_bikes", F.when(F.col("api_request_at") > F.lit(at(118)), 99).otherwise(F.col("available_bikes")))
    found = [sorted(tuple(r) for r in forecast.forecast(noon, known, f"{scratch}/model").collect()) for known in (table, changed)]
    assert found[0] == found[1] and len(found[0]) == 2
    first = forecast.forecast(table.where("station_id = 2").orderBy("api_request_at").limit(1), table, f"{scratch}/model").first()
    assert first["predicted_bikes"] == pytest.approx(sum(r[2] for r in rows[:95]) / 95)

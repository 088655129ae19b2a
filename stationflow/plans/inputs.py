"""Lazily built inputs shared by the jobs: raw tables, gate, records and staging."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import flatten, gate, unwrap
from stationflow.sources import tables


class Inputs:
    """The raw tables of one data folder and the staging built from them (all lazy)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def snapshots(self) -> DataFrame:
        return tables.bike_snapshots(self.spark, self.data_dir)

    @cached_property
    def polls(self) -> DataFrame:
        return tables.weather_polls(self.spark, self.data_dir)

    @cached_property
    def bike_history(self) -> DataFrame:
        return tables.bike_status_history(self.spark, self.data_dir)

    @cached_property
    def weather_history(self) -> DataFrame:
        return tables.weather_obs_history(self.spark, self.data_dir)

    @cached_property
    def gate(self) -> DataFrame:
        return gate.gate_decisions(self.polls)

    @cached_property
    def accepted(self) -> DataFrame:
        """Accepted polls with payload: poll_id, feed, polled_at, version, payload."""
        return gate.accepted_polls(self.polls, decisions=self.gate)

    @cached_property
    def records(self) -> DataFrame:
        """poll_id, position, station_id, cleaned_path, record."""
        return unwrap.unwrap_records(self.accepted)

    @cached_property
    def parsed_records(self) -> DataFrame:
        return unwrap.parse_records(self.records.select("poll_id", "position", "record"))

    @cached_property
    def stg_bike(self) -> DataFrame:
        return flatten.stage_bike(self.snapshots)

    @cached_property
    def stg_weather(self) -> DataFrame:
        return flatten.stage_weather(self.parsed_records)

    def first_capture_day(self):
        """Local date of the earliest bike capture (one aggregate row)."""
        from stationflow.functions import local_date
        return self.snapshots.agg(F.min(local_date(F.col("captured_at"))).alias("d")).first()["d"]

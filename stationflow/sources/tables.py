"""Reading the raw capture tables and loaded fact tables from a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Only the columns a job selects are read: Parquet column pruning and filter
pushdown apply to everything below.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

BIKE_SNAPSHOTS = "bike_snapshots"
WEATHER_POLLS = "weather_polls"
BIKE_STATUS_HISTORY = "bike_status_history"
WEATHER_OBS_HISTORY = "weather_obs_history"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def bike_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per captured bike response: snapshot_id, feed, page, captured_at, updated_at, retCode, retVal."""
    return read_table(spark, data_dir, BIKE_SNAPSHOTS)


def weather_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per poll of a weather feed: poll_id, feed, polled_at, status, payload."""
    return read_table(spark, data_dir, WEATHER_POLLS)


def bike_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bike availability fact table as loaded before the capture span."""
    return read_table(spark, data_dir, BIKE_STATUS_HISTORY)


def weather_obs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather observation fact table as loaded before the capture span."""
    return read_table(spark, data_dir, WEATHER_OBS_HISTORY)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether anything has been written at ``path``."""
    try:
        spark.read.schema("x int").parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True

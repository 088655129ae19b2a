"""Streaming ingest into the fact tables, exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators import facts, flatten, unwrap
from stationflow.schemas import DAY_COLUMN
from stationflow.streaming.common import to_parquet_sink
from stationflow.streaming.gate import gate_stream


def bike_fact_stream(snapshots: DataFrame) -> DataFrame:
    """Bike fact rows (with their day column) of a snapshot stream; stateless."""
    return facts.with_day(facts.bike_fact_rows(flatten.stage_bike(snapshots)), "api_request_at")


def start_bike_status_ingest(snapshots: DataFrame, fact_path: str, checkpoint: str) -> StreamingQuery:
    """Append bike fact rows, partitioned by UTC day, to ``fact_path``."""
    return to_parquet_sink(bike_fact_stream(snapshots), fact_path, checkpoint, partition_by=(DAY_COLUMN,))


def weather_fact_stream(polls: DataFrame) -> DataFrame:
    """Weather fact rows of a poll stream: gate (stateful), unwrap, stage, fact projection."""
    accepted = gate_stream(polls)
    records = accepted.select("poll_id", F.posexplode(unwrap.station_list()).alias("position", "record"))
    staged = flatten.stage_weather(unwrap.parse_records(records))
    return facts.with_day(facts.weather_fact_rows(staged), "observation_timestamp")


def start_weather_ingest(polls: DataFrame, fact_path: str, checkpoint: str) -> StreamingQuery:
    """Append weather fact rows, partitioned by UTC day; gate state and output commit together."""
    return to_parquet_sink(weather_fact_stream(polls), fact_path, checkpoint, partition_by=(DAY_COLUMN,))


def start_version_gate(polls: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Append each accepted poll (poll_id, feed, polled_at, version) to ``out_path``."""
    return to_parquet_sink(gate_stream(polls).select("poll_id", "feed", "polled_at", "version"),
                           out_path, checkpoint)

"""Strip the weather envelope: one raw JSON record per station of each payload.

The station list is read as ``array<string>``, so each element keeps every
field exactly (nulls, and numbers versus text) as one line of JSON, whatever
the rest of the envelope holds.  Nothing is parsed beyond the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.gate import is_single_json_value
from stationflow.schemas import ENVELOPE_STATIONS_DDL, WEATHER_RECORD_DDL
from stationflow.sources.archive import archive_path, to_cleaned_path


def station_list(payload_col: str = "payload"):
    """The envelope's station array as raw JSON texts (NULL when absent).

    Parsed permissively: callers pass bodies already known to be valid JSON
    (accepted polls) or check them first with ``require_valid_json``.
    """
    return F.from_json(F.col(payload_col), ENVELOPE_STATIONS_DDL)["cwaopendata"]["dataset"]["Station"]


def require_valid_json(docs: DataFrame, payload_col: str = "payload", what_col: str = "path") -> None:
    """Fail, before anything is written, when any document is not one JSON value."""
    bad = docs.where(~is_single_json_value(F.col(payload_col))).select(what_col).limit(5).collect()
    if bad:
        raise ValueError(f"invalid JSON document(s): {[r[0] for r in bad]}")


def unwrap_records(accepted: DataFrame) -> DataFrame:
    """One row per station record of each accepted payload.

    Input: poll_id, feed, polled_at, payload.  Output: poll_id, position
    (0-based), station_id, cleaned_path, record.  A missing, null or empty
    station list gives no rows.
    """
    rows = accepted.select(
        "poll_id",
        to_cleaned_path(archive_path(F.col("feed"), F.col("polled_at"))).alias("cleaned_path"),
        F.posexplode(station_list()).alias("position", "record"),
    )
    return rows.select(
        "poll_id", F.col("position").cast("int").alias("position"),
        F.get_json_object("record", "$.StationId").alias("station_id"),
        "cleaned_path", "record",
    )


def cleaned_files(accepted: DataFrame) -> DataFrame:
    """(cleaned_path, content): each payload's records as NDJSON; payloads without records give no file."""
    stations = station_list()
    return (accepted.select(
        to_cleaned_path(archive_path(F.col("feed"), F.col("polled_at"))).alias("cleaned_path"),
        stations.alias("stations"))
        .where(F.size(F.col("stations")) > 0)
        .select("cleaned_path", F.array_join("stations", "\n").alias("content")))


def parse_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Replace the raw record text by its parsed struct (text leaves), column ``r``."""
    return records.withColumn("r", F.from_json(F.col(record_col), WEATHER_RECORD_DDL, {"mode": "FAILFAST"}))

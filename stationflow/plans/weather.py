"""Weather jobs: version gate, archive, unwrapping, staging, dimension, facts and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import local_date
from stationflow.operators import asof, dims, facts, flatten, gate, incremental, json_kinds, quality, unwrap
from stationflow.plans.inputs import Inputs
from stationflow.schemas import WEATHER_DIM_COLUMNS, WEATHER_FACT_COLUMNS, WEATHER_FACT_DDL
from stationflow.session import new_run_dir
from stationflow.sources import archive
from stationflow.sources.files import write_text_files

TS = "observation_timestamp"


# ---------------------------------------------------------------- gate and archive

def weather_version_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct poll with its version (when valid) and outcome: accepted, repeat,
    regression, failed or invalid."""
    return Inputs(spark, data_dir).gate


def raw_record_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ingest successful polls leniently: unusable bodies go, with a reason, to the side table
    ``<out>/quarantine``; usable polls go on unchanged to ``<out>/usable``.  Returns the
    quarantined polls."""
    out = out or new_run_dir(spark, "weather_intake")
    polls = Inputs(spark, data_dir).polls
    gate.quarantine_reasons(polls).write.mode("overwrite").parquet(f"{out}/quarantine")
    gate.usable_polls(polls).write.mode("overwrite").parquet(f"{out}/usable")
    return spark.read.parquet(f"{out}/quarantine")


def archive_weather(inp: Inputs, root: str) -> DataFrame:
    return archive.write_archive(archive.weather_archive_manifest(inp.accepted), root, "poll_id")


def weather_capture_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Archive each accepted poll's payload under ``<feed>_raw/YYYY/MM/DD/`` (local capture
    day); return one row per accepted poll with its archive path.  Reruns add no files."""
    root = root or new_run_dir(spark, "weather_archive")
    return archive_weather(Inputs(spark, data_dir), root)


def read_json_documents(spark: SparkSession, data_dir: str, day: dt.date | None = None,
                        root: str | None = None) -> DataFrame:
    """Each archived weather file of one local day, read whole: (path, payload).

    Archives the accepted polls first; defaults to the day of the earliest accepted poll.
    """
    inp = Inputs(spark, data_dir)
    root = root or new_run_dir(spark, "weather_archive")
    manifest = archive_weather(inp, root)
    if day is None:
        day = manifest.agg(F.min("capture_date")).first()[0]
    return archive.read_day_documents(spark, root, day)


def weather_unwrap_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One cleaned record per station of each accepted payload, also written as NDJSON
    under the cleaned zone; returns poll_id, position, station_id, cleaned_path, record."""
    inp = Inputs(spark, data_dir)
    root = root or new_run_dir(spark, "weather_archive")
    write_text_files(unwrap.cleaned_files(inp.accepted), root, "cleaned_path", "content", skip_existing=False)
    return inp.records


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local capture day, the JSON kinds found at each leaf path of the weather records."""
    inp = Inputs(spark, data_dir)
    recs = inp.accepted.select(local_date(F.col("polled_at")).alias("capture_date"),
                               F.explode(unwrap.station_list()).alias("record"))
    return json_kinds.leaf_kinds(recs, "record", ["capture_date"])


def pair_weather_bike_snapshots(spark: SparkSession, data_dir: str,
                                tolerance: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Each accepted weather version with the first bike snapshot (any feed) captured at or
    after it, within the tolerance; NULLs when none."""
    inp = Inputs(spark, data_dir)
    polls = inp.accepted.select("poll_id", "feed", "polled_at")
    snaps = inp.snapshots.select("snapshot_id", "captured_at")
    paired = asof.first_at_or_after(polls, "poll_id", "polled_at", snaps, "snapshot_id", "captured_at", tolerance)
    return paired.select("poll_id", "feed", "polled_at", F.col("match_id").alias("snapshot_id"),
                         F.col("match_time").alias("captured_at"))


# ---------------------------------------------------------------- staging

def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows per weather record and WGS84 coordinate, -99 sentinels as NULL."""
    return Inputs(spark, data_dir).stg_weather


def weather_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coordinate entry of every weather record, whatever its system."""
    return flatten.coordinate_entries(Inputs(spark, data_dir).parsed_records)


def wgs84_coordinate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with no WGS84 coordinate (dropped by staging) or several (repeated by it)."""
    return flatten.coordinate_anomalies(Inputs(spark, data_dir).parsed_records)


# ---------------------------------------------------------------- dimension

def dim_weather_stations(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild the stored weather station dimension in full and return it."""
    path = path or new_run_dir(spark, "dim_weather_stations")
    dims.weather_station_dim(Inputs(spark, data_dir).stg_weather).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


DIM_WEATHER_DDL = ("station_id string, station_name string, town_name string, station_altitude double, "
                   "latitude double, longitude double, county_name string")


def write_dim_by_county(dim: DataFrame, path: str, files: int | None = None) -> None:
    """Store the weather dimension partitioned by county and sorted by town and name.

    Range partitioning on (county, town, name) keeps each file's rows in order
    and spreads a large county over several tasks.
    """
    n = files or int(dim.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (dim.repartitionByRange(n, "county_name", "town_name", "station_name")
     .sortWithinPartitions("county_name", "town_name", "station_name")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("county_name").parquet(path))


def dim_weather_stations_by_county(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The weather dimension stored by county, read back (empty county names return NULL)."""
    path = path or new_run_dir(spark, "dim_weather_stations_by_county")
    write_dim_by_county(dims.weather_station_dim(Inputs(spark, data_dir).stg_weather), path)
    return spark.read.schema(DIM_WEATHER_DDL).parquet(path).select(*WEATHER_DIM_COLUMNS)


# ---------------------------------------------------------------- facts

def seed_weather_target(spark: SparkSession, history: DataFrame, path: str | None = None) -> str:
    """Store an existing weather fact table as the current target, partitioned by UTC day."""
    path = path or new_run_dir(spark, "fact_weather")
    incremental.write_new_table(history.select(*WEATHER_FACT_COLUMNS), path, TS)
    return path


def read_weather_target(spark: SparkSession, path: str) -> DataFrame:
    return incremental.read_fact_table(spark, path, WEATHER_FACT_DDL)


def load_weather_facts(stg: DataFrame, target: str, key: str = "uuid") -> tuple[DataFrame, dt.datetime | None]:
    """Append staging rows newer than the target's mark; return (stored new rows, mark)."""
    spark = stg.sparkSession
    mark = incremental.high_water_mark(read_weather_target(spark, target), TS)
    new = facts.weather_fact_rows(incremental.newer_than(stg, TS, mark), key=key)
    incremental.append_rows(new, target, TS)
    return incremental.rows_after(read_weather_target(spark, target), TS, mark).select(*WEATHER_FACT_COLUMNS), mark


def fact_weather_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append weather observations newer than the loaded table's latest; return them.

    The target starts as a stored copy of weather_obs_history.
    """
    inp = Inputs(spark, data_dir)
    target = target or seed_weather_target(spark, inp.weather_history)
    new, _ = load_weather_facts(inp.stg_weather, target)
    return new


def fact_weather_full_refresh(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild the weather fact table from all staged records, replacing what was stored."""
    path = path or new_run_dir(spark, "fact_weather")
    incremental.write_new_table(facts.weather_fact_rows(Inputs(spark, data_dir).stg_weather), path, TS)
    return read_weather_target(spark, path).select(*WEATHER_FACT_COLUMNS)


def fact_weather_hash_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather fact rows with a deterministic 64-bit key of (station, observation time)."""
    return facts.weather_fact_rows(Inputs(spark, data_dir).stg_weather, key="hash")


def fact_weather_insert_overwrite(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Day-replacing incremental load: observations newer than the mark replace whole UTC days."""
    inp = Inputs(spark, data_dir)
    target = target or seed_weather_target(spark, inp.weather_history)
    mark = incremental.high_water_mark(read_weather_target(spark, target), TS)
    new = facts.weather_fact_rows(incremental.newer_than(inp.stg_weather, TS, mark))
    incremental.overwrite_days(new, target, TS)
    return read_weather_target(spark, target).select(*WEATHER_FACT_COLUMNS)


def weather_obs_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded observation with the attributes of each matching current dimension row."""
    inp = Inputs(spark, data_dir)
    obs = inp.weather_history
    d = dims.weather_station_dim(inp.stg_weather)
    joined = obs.join(d, obs["weather_station_id_key"] == d["station_id"], "left")
    return joined.select("surrogate_key", "weather_station_id_key", TS, "air_temperature", "station_name",
                         "county_name", "town_name", "station_altitude", "latitude", "longitude")


def orphan_weather_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded observations whose station is missing from the current dimension."""
    inp = Inputs(spark, data_dir)
    d = dims.weather_station_dim(inp.stg_weather)
    return quality.orphans(inp.weather_history, "weather_station_id_key", d, "station_id") \
        .select("surrogate_key", "weather_station_id_key", TS)


def late_weather_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather staging rows the incremental load skips: null time, or not after the mark."""
    inp = Inputs(spark, data_dir)
    mark = incremental.mark_of(inp.weather_history, TS)
    return incremental.not_newer_than(inp.stg_weather, TS, mark).select("poll_id", "station_id", TS, "reason")


def fact_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental-load mark and row count of both loaded fact tables."""
    inp = Inputs(spark, data_dir)
    b = inp.bike_history.agg(F.lit("bike_status").alias("fact_table"), F.max("api_request_at").alias("mark"),
                             F.count(F.lit(1)).alias("row_count"))
    w = inp.weather_history.agg(F.lit("weather_obs").alias("fact_table"), F.max(TS).alias("mark"),
                                F.count(F.lit(1)).alias("row_count"))
    return b.unionByName(w)

"""Bike-share jobs: archive, staging, dimension, facts and their reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import local_date, utc_date, utc_text, wide_station_key
from stationflow.functions.farm_hash import with_fingerprint
from stationflow.operators import compaction, dims, facts, flatten, incremental, latest, merge, quality
from stationflow.plans.inputs import Inputs
from stationflow.schemas import BIKE_FACT_COLUMNS, BIKE_FACT_DDL, DAY_COLUMN
from stationflow.session import new_run_dir
from stationflow.sources import archive

TS = "api_request_at"


# ---------------------------------------------------------------- archive

def bike_capture_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Archive every bike snapshot as one single-line JSON file under
    ``<feed>_raw/YYYY/MM/DD/`` (local capture day); return one row per snapshot
    with feed, page, capture_date and archive_path.  Reruns add no files."""
    root = root or new_run_dir(spark, "bike_archive")
    manifest = archive.bike_archive_manifest(Inputs(spark, data_dir).snapshots)
    return archive.write_archive(manifest, root, "snapshot_id")


def archive_day_listing(spark: SparkSession, data_dir: str, feed: str | None = None,
                        day: dt.date | None = None, root: str | None = None) -> DataFrame:
    """(path, length) of every archived bike file of one feed and local day, as the daily
    load sees them.  Archives that day's snapshots first; defaults to the feed and day of the
    earliest capture."""
    inp = Inputs(spark, data_dir)
    root = root or new_run_dir(spark, "bike_archive")
    if feed is None or day is None:
        first = inp.snapshots.agg(F.min_by(F.struct("feed", local_date(F.col("captured_at")).alias("d")),
                                           F.struct("captured_at", "snapshot_id")).alias("f")).first()["f"]
        feed = feed or first["feed"]
        day = day or first["d"]
    wanted = inp.snapshots.where((F.col("feed") == feed) & (local_date(F.col("captured_at")) == F.lit(day)))
    archive.write_archive(archive.bike_archive_manifest(wanted), root, "snapshot_id")
    return archive.list_day_files(spark, root, day, feed)


def archive_as_partitioned_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Land bike snapshots in a Parquet table partitioned by feed and local capture day,
    with the response kept as a JSON column; snapshots already landed are skipped."""
    table = table or new_run_dir(spark, "bike_landing")
    snaps = Inputs(spark, data_dir).snapshots
    rows = snaps.select(
        "snapshot_id", "feed", local_date(F.col("captured_at")).alias("capture_date"), "captured_at",
        archive.bike_response_json(F.col("updated_at"), F.col("retCode"), F.col("retVal")).alias("payload"))
    land_snapshots(rows, table)
    return read_landing(spark, table)


LANDING_DDL = "snapshot_id long, captured_at timestamp, payload string, feed string, capture_date date"


def read_landing(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(LANDING_DDL).parquet(table).select(
        "snapshot_id", "feed", "capture_date", "captured_at", "payload")


def land_snapshots(rows: DataFrame, table: str) -> None:
    """Append rows not yet in the landing table (by snapshot_id), partitioned by feed and day."""
    spark = rows.sparkSession
    try:
        present = spark.read.schema(LANDING_DDL).parquet(table).select("snapshot_id")
        rows = rows.join(present, "snapshot_id", "left_anti")
    except Exception as err:  # first landing: the table does not exist yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
    (rows.hint("rebalance", "feed", "capture_date")
     .select("snapshot_id", "captured_at", "payload", "feed", "capture_date")
     .write.mode("append").partitionBy("feed", "capture_date").parquet(table))


# ---------------------------------------------------------------- staging and snapshots

def stg_bike_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per snapshot and station entry (strict conversions)."""
    return Inputs(spark, data_dir).stg_bike


def stg_bike_status_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike staging that nulls unconvertible values and names them in ``bad_fields``."""
    return flatten.stage_bike_lenient(Inputs(spark, data_dir).snapshots)


def latest_bike_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent snapshot of every (feed, page), failed responses included."""
    return latest.latest_per_key(Inputs(spark, data_dir).snapshots, ["feed", "page"],
                                 ["captured_at", "snapshot_id"], ["snapshot_id", "captured_at", "updated_at"])


def snapshot_duplicate_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses stored more than once: (feed, page, updated_at) groups with their snapshot ids.

    Groups are counted first; ids are gathered only for repeated groups.
    """
    snaps = Inputs(spark, data_dir).snapshots.select("feed", "page", "updated_at", "snapshot_id")
    keys = ["feed", "page", "updated_at"]
    repeated = snaps.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    cond = [snaps[k].eqNullSafe(repeated[k]) for k in keys]
    ids = (snaps.join(repeated, cond, "left_semi").groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("snapshot_id")).alias("snapshot_ids")))
    return ids


def approx_active_stations_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active stations per feed and local day (HyperLogLog++, ~1% error)."""
    stg = flatten.stage_bike(Inputs(spark, data_dir).snapshots, keep=("feed",))
    active = stg.where((F.col("is_active") == 1) & F.col("station_id").isNotNull() & F.col(TS).isNotNull())
    return (active.groupBy("feed", local_date(F.col(TS)).alias("day"))
            .agg(F.approx_count_distinct("station_id", rsd).cast("double").alias("approx_stations")))


# ---------------------------------------------------------------- dimension

def dim_bike_stations(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild the stored bike station dimension in full and return it."""
    path = path or new_run_dir(spark, "dim_bike_stations")
    dims.bike_station_dim(Inputs(spark, data_dir).stg_bike).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- facts

def seed_bike_target(spark: SparkSession, history: DataFrame, path: str | None = None) -> str:
    """Store an existing bike fact table as the current target, partitioned by UTC day."""
    path = path or new_run_dir(spark, "fact_bike_status")
    incremental.write_new_table(history.select(*BIKE_FACT_COLUMNS), path, TS)
    return path


def read_bike_target(spark: SparkSession, path: str) -> DataFrame:
    return incremental.read_fact_table(spark, path, BIKE_FACT_DDL)


def load_bike_facts(stg_bike: DataFrame, target: str) -> tuple[DataFrame, dt.datetime | None]:
    """Append staging rows newer than the target's mark; return (new rows, mark)."""
    spark = stg_bike.sparkSession
    mark = incremental.high_water_mark(read_bike_target(spark, target), TS)
    new = facts.bike_fact_rows(incremental.newer_than(stg_bike, TS, mark))
    incremental.append_rows(new, target, TS)
    return incremental.rows_after(read_bike_target(spark, target), TS, mark).select(*BIKE_FACT_COLUMNS), mark


def fact_bike_status_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append bike availability rows newer than the loaded table's latest request time.

    The target starts as a stored copy of bike_status_history.  Returns the appended rows.
    """
    inp = Inputs(spark, data_dir)
    target = target or seed_bike_target(spark, inp.bike_history)
    new, _ = load_bike_facts(inp.stg_bike, target)
    return new


def fact_bike_status_full_refresh(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild the bike fact table from all staged snapshots, replacing what was stored."""
    path = path or new_run_dir(spark, "fact_bike_status")
    incremental.write_new_table(facts.bike_fact_rows(Inputs(spark, data_dir).stg_bike), path, TS)
    return read_bike_target(spark, path).select(*BIKE_FACT_COLUMNS)


def fact_bike_status_insert_overwrite(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Day-replacing incremental load: rows newer than the mark replace whole UTC days."""
    inp = Inputs(spark, data_dir)
    target = target or seed_bike_target(spark, inp.bike_history)
    mark = incremental.high_water_mark(read_bike_target(spark, target), TS)
    new = facts.bike_fact_rows(incremental.newer_than(inp.stg_bike, TS, mark))
    incremental.overwrite_days(new, target, TS)
    return read_bike_target(spark, target).select(*BIKE_FACT_COLUMNS)


def rebuild_fact_days(spark: SparkSession, data_dir: str, days: Iterable[dt.date] | None = None,
                      target: str | None = None) -> DataFrame:
    """Replace chosen UTC days of the bike fact table with a rebuild from all snapshots.

    Defaults to every UTC day the snapshots cover.
    """
    inp = Inputs(spark, data_dir)
    target = target or seed_bike_target(spark, inp.bike_history)
    full = facts.bike_fact_rows(inp.stg_bike)
    if days is None:
        days = [r[0] for r in full.select(utc_date(F.col(TS)).alias("d")).where(F.col("d").isNotNull())
                .distinct().collect()]
    incremental.rebuild_days(full, target, TS, days)
    return read_bike_target(spark, target).select(*BIKE_FACT_COLUMNS)


def clustered_fact_write(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the fully refreshed bike fact table clustered by station within day partitions."""
    path = path or new_run_dir(spark, "fact_bike_status_clustered")
    compaction.write_clustered(facts.bike_fact_rows(Inputs(spark, data_dir).stg_bike), path, "station_id_key", TS)
    return read_bike_target(spark, path).select(*BIKE_FACT_COLUMNS)


def bike_status_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bike fact with the attributes of every matching dimension row (left join)."""
    inp = Inputs(spark, data_dir)
    f = facts.bike_fact_rows(inp.stg_bike)
    d = dims.bike_station_dim(inp.stg_bike)
    joined = f.join(d, f["station_id_key"] == d["station_id"], "left")
    return joined.select("Surrogate_Key", "station_id_key", TS, "available_bikes", "empty_docks",
                         "total_docks", "station_name", "district", "address", "latitude", "longitude")


def late_bike_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows the incremental load skips: null time, or not after the mark."""
    inp = Inputs(spark, data_dir)
    mark = incremental.mark_of(inp.bike_history, TS)
    return incremental.not_newer_than(inp.stg_bike, TS, mark).select("snapshot_id", "station_id", TS, "reason")


def insert_overwrite_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: rows after an appending load, after a day-replacing load, and the loss."""
    inp = Inputs(spark, data_dir)
    history = inp.bike_history.select(*BIKE_FACT_COLUMNS)
    mark = incremental.mark_of(history, TS)
    new = facts.bike_fact_rows(incremental.newer_than(inp.stg_bike, TS, mark))
    new_days = new.select(utc_date(F.col(TS)).alias("_d")).distinct()
    hist_d = history.withColumn("_d", utc_date(F.col(TS)))
    kept = hist_d.join(new_days, "_d", "left_anti")
    appended = hist_d.unionByName(new.withColumn("_d", utc_date(F.col(TS))))
    replaced = kept.unionByName(new.withColumn("_d", utc_date(F.col(TS))))
    a = appended.where(F.col("_d").isNotNull()).groupBy("_d").agg(F.count(F.lit(1)).alias("appended_rows"))
    r = replaced.where(F.col("_d").isNotNull()).groupBy("_d").agg(F.count(F.lit(1)).alias("replaced_rows"))
    out = a.join(r, "_d", "left").select(
        F.col("_d").alias("day"), "appended_rows",
        F.coalesce(F.col("replaced_rows"), F.lit(0)).cast("long").alias("replaced_rows"))
    return out.withColumn("lost_rows", F.col("appended_rows") - F.col("replaced_rows"))


def bike_fact_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge all staged readings into the loaded fact table, late ones included, and return the whole table.

    The target starts as a copy of bike_status_history with one row per station and time.
    Fails if two readings share a Surrogate_Key.
    """
    inp = Inputs(spark, data_dir)
    if target is None:
        target = new_run_dir(spark, "fact_bike_merged")
        merge.seed_merged(inp.bike_history.select(*BIKE_FACT_COLUMNS), target)
    staged = facts.bike_fact_rows(inp.stg_bike, "snapshot_id")
    merge.merge_readings(read_bike_target(spark, target), staged, target)
    merged = read_bike_target(spark, target).select(*BIKE_FACT_COLUMNS)
    repeated = quality.duplicate_values(merged, "Surrogate_Key").first()
    if repeated is not None:
        raise ValueError(f"two readings share the key {repeated['Surrogate_Key']}")
    return merged


def rekey_bike_facts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the loaded bike fact table under wide keys and return the list of old and new keys.

    Writes ``<out>/fact`` (wide_key in place of Surrogate_Key, by UTC day) and ``<out>/keys``.
    """
    inp = Inputs(spark, data_dir)
    out = out or new_run_dir(spark, "rekeyed_bike_facts")
    loaded = seed_bike_target(spark, inp.bike_history)
    load_bike_facts(inp.stg_bike, loaded)
    rows = read_bike_target(spark, loaded).select(wide_station_key(F.col("station_id_key"), F.col(TS)).alias("wide_key"), *BIKE_FACT_COLUMNS)
    incremental.write_new_table(rows.drop("Surrogate_Key"), f"{out}/fact", TS)
    rows.select(F.col("Surrogate_Key").alias("old_key"), "station_id_key", TS, "wide_key").write.mode("overwrite").parquet(f"{out}/keys")
    return spark.read.parquet(f"{out}/keys")


def legacy_compatible_bike_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier warehouse's own keys for all loaded and staged bike facts, to join either with its tables.

    A key is the FarmHash fingerprint of the station number and the request time.  Columns:
    source ('loaded' or 'staged'), station_id_key, api_request_at and legacy_key.
    """
    inp = Inputs(spark, data_dir)
    pair = ["station_id_key", TS]
    loaded = inp.bike_history.select(F.lit("loaded").alias("source"), *pair)
    staged = facts.bike_fact_rows(inp.stg_bike).select(F.lit("staged").alias("source"), *pair)
    named = loaded.unionByName(staged).withColumn("name", F.concat(F.col("station_id_key").cast("string"), utc_text(F.col(TS))))
    return with_fingerprint(named, "name", "legacy_key").drop("name")

"""Merging rows into a day-partitioned fact table by station and time.

An incremental load only appends what is newer than its mark.  A merge takes
late rows as well, replaces what it finds under the same station and time, and
so never stores a reading twice.  It rewrites the days that it has rows for and
leaves all others alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import station_instant_key, utc_date
from stationflow.operators import incremental
from stationflow.schemas import DAY_COLUMN

KEYS = ("station_id_key", "api_request_at")


def _keyed(rows: DataFrame) -> DataFrame:
    """The rows with the deterministic key of their station and time."""
    return rows.withColumn("Surrogate_Key", station_instant_key(*map(F.col, KEYS)))


def one_per_reading(rows: DataFrame, *order: str) -> DataFrame:
    """Of the rows of each station and time the one greatest in ``order``; rows without either all stay.

    Hot stations are aggregated in each task before they are shuffled.
    """
    whole = F.col(KEYS[0]).isNotNull() & F.col(KEYS[1]).isNotNull()
    others = [c for c in rows.columns if c not in (*KEYS, *order)]
    best = rows.where(whole).groupBy(*KEYS).agg(F.max(F.struct(*order, *others)).alias("best"))
    kept = best.select(*KEYS, "best.*").select(rows.columns)
    return kept.unionByName(rows.where(~whole))


def seed_merged(loaded: DataFrame, path: str) -> None:
    """Store an existing fact table as a merge target: one row per reading, of several the one with the greatest key."""
    incremental.write_new_table(_keyed(one_per_reading(loaded, "Surrogate_Key")), path, KEYS[1])


def merge_readings(target: DataFrame, staged: DataFrame, path: str) -> None:
    """Merge staged bike rows into the fact table at ``path``, whose rows are ``target``.

    ``staged``: the fact columns and snapshot_id.  A staged row replaces the stored one of its
    station and time; of several staged ones the greatest snapshot_id counts, then the greatest
    available_bikes.  Rows without station or time are left out.  Merging rows again changes
    nothing, and neither does the cut into batches by ascending snapshot_id.
    """
    new = one_per_reading(staged.dropna(subset=list(KEYS)), "snapshot_id", "available_bikes").drop("snapshot_id")
    days = [day for (day,) in new.select(utc_date(F.col(KEYS[1]))).distinct().collect()]
    old = target.where(F.col(DAY_COLUMN).isin(days)).drop(DAY_COLUMN)
    both = old.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
    incremental.overwrite_days(_keyed(one_per_reading(both, "_new").drop("_new")), path, KEYS[1])

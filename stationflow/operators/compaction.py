"""Rewriting a fact table so that each day's rows lie by station again, without changing any."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.facts import with_day
from stationflow.operators.published import current_version, publish
from stationflow.schemas import DAY_COLUMN


def write_clustered(rows: DataFrame, path: str, station: str, ts_col: str, files: int | None = None) -> None:
    """Store rows by UTC day, sorted by station and time, with separate station ranges in a day's files.

    ``files`` is the number of ranges over all days (default: the session's shuffle partitions).
    """
    n = files or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (with_day(rows, ts_col).repartitionByRange(n, DAY_COLUMN, station)
     .sortWithinPartitions(DAY_COLUMN, station, ts_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").option("maxRecordsPerFile", 0)
     .partitionBy(DAY_COLUMN).parquet(path))


def _per_day(rows: DataFrame, side: str) -> DataFrame:
    """Each day's rows as a count and a sum that doesn't depend on their order."""
    columns = sorted(c for c in rows.columns if c != DAY_COLUMN)
    return rows.groupBy(F.col(DAY_COLUMN).alias(f"{side}_day")).agg(
        F.count(F.lit(1)).alias(f"{side}_n"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias(f"{side}_sum"))


def compact(spark: SparkSession, table: str, ddl: str, station: str, ts_col: str, files: int | None = None) -> str:
    """Write a clustered version of a published fact table and make it current; returns its path.

    The new version is published only if it holds the same rows day by day.
    """
    version, path = current_version(spark, table)
    read = lambda where: spark.read.schema(f"{ddl}, {DAY_COLUMN} date").parquet(where)
    new = f"{table}/compacted-{uuid.uuid4().hex[:12]}"
    write_clustered(read(path).drop(DAY_COLUMN), new, station, ts_col, files)
    before, after = _per_day(read(path), "old"), _per_day(read(new), "new")
    same = F.col("old_day").eqNullSafe(F.col("new_day"))
    changed = before.join(after, same, "full").where(~(F.col("old_n").eqNullSafe(F.col("new_n")) & F.col("old_sum").eqNullSafe(F.col("new_sum")))).first()
    if changed is not None:
        raise ValueError(f"compacting {table} changed the rows of {changed['old_day'] or changed['new_day']}; the old version stays current")
    publish(spark, table, version + 1, new)
    return new

"""Incremental loads of day-partitioned fact tables.

A fact table is a Parquet dataset partitioned by ``event_date``, the UTC date
of its event time.  A load reads the table's high-water mark (the greatest
event time), keeps only staging rows strictly newer, and appends them.  An
empty table has no mark, so everything loads.

The mark is read from the newest day partition only, so it costs one
partition's column, not a scan of the whole table.  It is fixed as a literal
before anything is written, so writing the new rows cannot move it.

``insert_overwrite`` reproduces a day-replacing load: the new rows replace
whole UTC days of the table (dynamic partition overwrite), dropping older
rows of those days.  ``rebuild_days`` replaces chosen days from a full
rebuild, with no mark.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.operators.facts import with_day
from stationflow.schemas import DAY_COLUMN, STATION_KEYS


def table_schema(ddl: str) -> StructType:
    return StructType.fromDDL(f"{ddl}, {DAY_COLUMN} date")


def read_fact_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The stored fact table with its day column (schema given, so no inference)."""
    return spark.read.schema(table_schema(ddl)).parquet(path)


def _by_day(facts: DataFrame, ts_col: str) -> DataFrame:
    """Rows with their day column, rebalanced on the day and sorted by station for writing.

    The rebalance hint hash-partitions by day and lets adaptive execution
    split a large day over several tasks and merge small ones, so each day
    partition gets a few well-sized files instead of one file per task.
    Within a file, rows lie by station and time, so a lookup of one station
    reads few row groups.
    """
    stations = [c for c in STATION_KEYS if c in facts.columns]
    return with_day(facts, ts_col).hint("rebalance", DAY_COLUMN).sortWithinPartitions(DAY_COLUMN, *stations, ts_col)


def write_new_table(facts: DataFrame, path: str, ts_col: str, mode: str = "overwrite") -> None:
    """Store facts partitioned by UTC day of ``ts_col``; overwriting replaces the whole table."""
    _by_day(facts, ts_col).write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(DAY_COLUMN).parquet(path)


def rows_after(table: DataFrame, ts_col: str, mark: dt.datetime | None) -> DataFrame:
    """What a load that started from ``mark`` has added: the timed rows after it."""
    return newer_than(table, ts_col, mark)


_DAY_IN_PATH = re.compile(rf"/{DAY_COLUMN}=(\d{{4}}-\d{{2}}-\d{{2}})/")


def partition_days(table: DataFrame) -> list[dt.date]:
    """The day partitions holding files, from the table's file listing (no data is read)."""
    days = {m.group(1) for f in table.inputFiles() if (m := _DAY_IN_PATH.search(f))}
    return sorted(dt.date.fromisoformat(d) for d in days)


def high_water_mark(table: DataFrame, ts_col: str) -> dt.datetime | None:
    """Greatest non-null ``ts_col`` of a day-partitioned fact table, or None when empty.

    The newest day comes from the file listing Spark already holds for the
    table; the event column is then read from that partition only (a
    partition filter), never from the whole table.  Days are walked back
    only if the newest partitions hold no timed row.
    """
    for day in reversed(partition_days(table)):
        mark = table.where(F.col(DAY_COLUMN) == F.lit(day)).agg(F.max(ts_col).alias("m")).first()["m"]
        if mark is not None:
            return mark
    return None


def mark_of(df: DataFrame, ts_col: str) -> dt.datetime | None:
    """Greatest non-null ``ts_col`` of any DataFrame (one aggregate)."""
    return df.agg(F.max(ts_col).alias("m")).first()["m"]


def newer_than(rows: DataFrame, ts_col: str, mark: dt.datetime | None) -> DataFrame:
    """Rows with a non-null ``ts_col`` strictly after ``mark`` (no mark: every timed row)."""
    timed = rows.where(F.col(ts_col).isNotNull())
    if mark is None:
        return timed
    return timed.where(F.col(ts_col) > F.lit(mark).cast("timestamp"))


def not_newer_than(rows: DataFrame, ts_col: str, mark: dt.datetime | None) -> DataFrame:
    """The rows ``newer_than`` skips, with reason 'null_time' or 'not_after_mark'."""
    reason = F.when(F.col(ts_col).isNull(), F.lit("null_time"))
    if mark is not None:
        reason = reason.when(F.col(ts_col) <= F.lit(mark).cast("timestamp"), F.lit("not_after_mark"))
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull())


def append_rows(new_rows: DataFrame, path: str, ts_col: str) -> None:
    """Append fact rows to the table, partitioned by UTC day of ``ts_col``."""
    write_new_table(new_rows, path, ts_col, mode="append")


def overwrite_days(new_rows: DataFrame, path: str, ts_col: str) -> None:
    """Replace exactly the UTC days present in ``new_rows`` (nothing when empty)."""
    (_by_day(new_rows, ts_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY_COLUMN).parquet(path))


def replace_day(day_rows: DataFrame, path: str, day: dt.date) -> None:
    """Replace one day partition with ``day_rows`` (columns without the day), even with no rows."""
    day_rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{DAY_COLUMN}={day.isoformat()}")


def rebuild_days(full_rows: DataFrame, path: str, ts_col: str, days: Iterable[dt.date]) -> None:
    """Replace each chosen UTC day of the table with that day's rows of a full rebuild."""
    chosen = sorted(set(days))
    if not chosen:
        return
    rebuilt = with_day(full_rows, ts_col).where(F.col(DAY_COLUMN).isin([F.lit(d) for d in chosen]))
    overwrite_days(rebuilt.drop(DAY_COLUMN), path, ts_col)
    present = {r[0] for r in rebuilt.select(DAY_COLUMN).distinct().collect()}
    for day in chosen:
        if day not in present:
            replace_day(full_rows.sparkSession.createDataFrame([], full_rows.schema), path, day)

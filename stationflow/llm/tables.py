"""Intermediate tables of a job, kept in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.session import new_run_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Tables of so many given rows are sent to every executor; larger ones are joined as Spark sees fit.
LOOKUP_ROWS = 100_000


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as it ends, not when the driver next collects garbage."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there.

    Later steps neither recompute it nor depend on the executors that made it,
    and Spark knows its size, so it broadcasts it below its threshold only.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    with freed_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lookup(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Rows that a caller states, as rules, ready to be joined with: broadcast up to ``LOOKUP_ROWS`` of them."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= LOOKUP_ROWS else table


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

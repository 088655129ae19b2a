"""Tables that are replaced as a whole while others read them.

A table's folder holds complete versions and a list of them.  A new version is
written first and listed last, in one small file, so readers see the old rows or
the new ones, and a run that dies leaves the old version in place.  Old versions
stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_LIST_DDL = "version long, path string"


def publish(spark: SparkSession, table: str, version: int, path: str) -> None:
    """Make the rows at ``path`` the table's current ones; the greatest version counts."""
    spark.createDataFrame([(version, path)], _LIST_DDL).coalesce(1).write.mode("append").parquet(f"{table}/versions")


def current_version(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """Number and path of the table's current version, or None before the first."""
    try:
        listed = spark.read.schema(_LIST_DDL).parquet(f"{table}/versions")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = listed.agg(F.max(F.struct("version", "path")).alias("last")).first()["last"]
    return row and (row["version"], row["path"])

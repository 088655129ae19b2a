"""The weather version gate as a daily job that resumes from stored versions.

Each run gates one local day of polls.  It starts from the last version that
the run before stored for each feed, so a version that a cache serves again
the next day is not accepted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import in_local_day, local_date
from stationflow.operators import gate
from stationflow.plans.inputs import Inputs
from stationflow.session import new_run_dir

VERSIONS_DDL = "feed string, version string"
SUMMARY_DDL = "feed string, starting_version string, last_version string, accepted_polls long, day date"


def gate_day(polls: DataFrame, day: dt.date, versions: DataFrame, out: str) -> DataFrame:
    """Gate one local day of polls, starting from ``versions`` (feed, version).

    Writes the accepted polls with their payloads to ``<out>/accepted/day=...``,
    every feed's last version to ``<out>/versions/day=...`` and one summary row per
    polled feed to ``<out>/summary/day=...``.  Returns the versions.  Running a day
    again from the same versions into another folder gives the same rows.
    """
    spark = polls.sparkSession
    today = polls.where(in_local_day(F.col("polled_at"), day))
    decisions = gate.gate_decisions(today, starting=versions)
    decisions.write.parquet(f"{out}/decisions/day={day}")
    decisions = spark.read.schema(decisions.schema).parquet(f"{out}/decisions/day={day}")
    gate.accepted_polls(today, decisions=decisions).write.parquet(f"{out}/accepted/day={day}")

    feeds = decisions.groupBy("feed").agg(
        F.max("version").alias("newest"), F.count_if(F.col("outcome") == gate.ACCEPTED).alias("accepted_polls"))
    both = versions.join(feeds, "feed", "full").withColumn("last_version", F.greatest("version", "newest"))
    both.select("feed", F.col("last_version").alias("version")).where("version is not null").write.parquet(f"{out}/versions/day={day}")
    both.where("accepted_polls is not null").select(
        "feed", F.col("version").alias("starting_version"), "last_version", "accepted_polls").write.parquet(f"{out}/summary/day={day}")
    return spark.read.schema(VERSIONS_DDL).parquet(f"{out}/versions/day={day}")


def weather_gate_by_day(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Gate all polls day by day: per feed and local day, the versions before and after it and the accepted polls."""
    out = out or new_run_dir(spark, "weather_gate")
    polls = Inputs(spark, data_dir).polls
    versions = spark.createDataFrame([], VERSIONS_DDL)
    days = [day for (day,) in polls.select(local_date(F.col("polled_at")).alias("day")).where("day is not null").distinct().orderBy("day").collect()]
    for day in days:
        versions = gate_day(polls, day, versions, out)
    columns = ["feed", "day", "starting_version", "last_version", "accepted_polls"]
    summary = spark.read.schema(SUMMARY_DDL).parquet(f"{out}/summary") if days else spark.createDataFrame([], SUMMARY_DDL)
    return summary.select(*columns)

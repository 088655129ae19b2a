"""Physical plans: pruning and filters reach the scans, and batch staging stays in the JVM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationflow.operators import facts, flatten, gate
from stationflow.plans import bike
from stationflow.schemas import DAY_COLUMN

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_bike_staging_reads_only_needed_leaves_and_no_python(spark, sf0001):
    snaps = spark.read.parquet(f"{sf0001}/bike_snapshots.parquet")
    p = plan(flatten.stage_bike(snaps))
    read = p[p.index("ReadSchema: "):].split("\n")[0]
    assert "snaen" not in read and "scityen" not in read and "aren" not in read
    assert "sbi_detail:struct<yb2:string,eyb:string>" in read or "sbi_detail:struct<eyb:string,yb2:string>" in read
    assert not any(node in p for node in PYTHON_NODES)


def test_gate_and_weather_staging_have_no_python(spark, sf0001):
    polls = spark.read.parquet(f"{sf0001}/weather_polls.parquet")
    p = plan(gate.gate_decisions(polls))
    assert not any(node in p for node in PYTHON_NODES)


def test_mark_reads_one_day_partition(spark, scratch):
    rows = [(1, dt.datetime(2025, 3, d, 1), dt.datetime(2025, 3, d), 1, 1, 2, None, None, 1) for d in (1, 2, 3)]
    stg = spark.createDataFrame(rows, "station_id long, api_request_at timestamp, data_updated_at timestamp_ntz, "
                                      "available_bikes long, empty_docks long, total_docks long, "
                                      "electric_bikes long, normal_bikes long, is_active long")
    target = f"{scratch}/fact"
    bike.seed_bike_target(spark, facts.bike_fact_rows(stg), target)
    table = bike.read_bike_target(spark, target)
    q = table.where(F.col(DAY_COLUMN) == F.lit(dt.date(2025, 3, 3))).agg(F.max("api_request_at"))
    p = plan(q)
    assert "PartitionFilters: [isnotnull(event_date" in p and "2025-03-03" in p

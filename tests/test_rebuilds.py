"""Rebuilding stored tables in place, loads into targets without times, and colliding captures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow.operators import incremental
from stationflow.operators.scan import running_extreme
from stationflow.plans.weather import DIM_WEATHER_DDL, write_dim_by_county
from stationflow.sources import archive

FACT_DDL = "station_id_key long, api_request_at timestamp, available_bikes long"


def _facts(spark, *rows):
    return spark.createDataFrame([(s, None if t is None else dt.datetime.fromisoformat(t + "+00:00"), n) for s, t, n in rows], FACT_DDL)


def _stored(spark, path):
    table = incremental.read_fact_table(spark, path, FACT_DDL)
    return sorted((r[0], str(r[1]), r[2]) for r in table.select("station_id_key", F.date_format("api_request_at", "MM-dd HH:mm"), "available_bikes").collect())


def test_full_rebuild_drops_days_that_are_gone(spark, scratch):
    path = f"{scratch}/facts"
    incremental.write_new_table(_facts(spark, (1, "2025-03-01T10:00:00", 5), (1, "2025-03-02T10:00:00", 6)), path, "api_request_at")
    incremental.write_new_table(_facts(spark, (2, "2025-03-02T11:00:00", 7)), path, "api_request_at")
    assert _stored(spark, path) == [(2, "03-02 11:00", 7)]


def test_replacing_days_keeps_the_others(spark, scratch):
    path = f"{scratch}/facts"
    incremental.write_new_table(_facts(spark, (1, "2025-03-01T10:00:00", 5), (1, "2025-03-02T10:00:00", 6)), path, "api_request_at")
    incremental.overwrite_days(_facts(spark, (2, "2025-03-02T11:00:00", 7)), path, "api_request_at")
    assert _stored(spark, path) == [(1, "03-01 10:00", 5), (2, "03-02 11:00", 7)]


def test_dimension_rebuild_drops_counties_that_are_gone(spark, scratch):
    row = lambda station, county: (station, "name", "town", 1.0, 24.0, 121.0, county)
    for rows in ([row("a", "X"), row("b", "Y")], [row("b", "Y")]):
        write_dim_by_county(spark.createDataFrame(rows, DIM_WEATHER_DDL), f"{scratch}/dim")
    assert [r["station_id"] for r in spark.read.schema(DIM_WEATHER_DDL).parquet(f"{scratch}/dim").collect()] == ["b"]


def test_load_into_target_without_times_returns_only_new_rows(spark, scratch):
    path = f"{scratch}/facts"
    incremental.write_new_table(_facts(spark, (1, None, 5)), path, "api_request_at")
    target = incremental.read_fact_table(spark, path, FACT_DDL)
    mark = incremental.high_water_mark(target, "api_request_at")
    incremental.append_rows(_facts(spark, (2, "2025-03-02T11:00:00", 7)), path, "api_request_at")
    added = incremental.rows_after(incremental.read_fact_table(spark, path, FACT_DDL), "api_request_at", mark)
    assert [r["station_id_key"] for r in added.collect()] == [2]


def test_fact_files_are_sorted_by_station(spark, scratch):
    rows = [(s * 7 % 50, f"2025-03-02T{s % 24:02d}:00:00", s) for s in range(200)]
    incremental.write_new_table(_facts(spark, *rows), f"{scratch}/facts", "api_request_at")
    parts = spark.read.parquet(f"{scratch}/facts").select(F.input_file_name().alias("f"), "station_id_key").collect()
    for file in {r["f"] for r in parts}:
        stations = [r["station_id_key"] for r in parts if r["f"] == file]
        assert stations == sorted(stations)


def test_captures_of_one_second_are_all_archived(spark, scratch):
    day, rows = "a_raw/2025/03/03", [(1, "x", "{}"), (2, "x", "[]"), (2, "x", "[]"), (3, "x", "{}"), (4, "y", "[4]")]
    manifest = spark.createDataFrame([(k, f"{day}/{name}.json", text) for k, name, text in rows], "id long, archive_path string, payload string")
    expected = {1: f"{day}/x.json", 2: f"{day}/x_2.json", 3: f"{day}/x_3.json", 4: f"{day}/y.json"}
    for _ in range(2):  # a second run finds every file in place
        placed = archive.write_archive(manifest, scratch, "id")
        assert placed.columns == ["id", "archive_path"]
        assert sorted(map(tuple, placed.collect())) == sorted((k, expected[k]) for k, *_ in rows)
    found = {r["path"]: r["payload"] for r in archive.read_day_documents(spark, scratch, dt.date(2025, 3, 3)).collect()}
    assert found == {expected[k]: text for k, _, text in rows}


def test_a_later_capture_never_replaces_an_archived_one(spark, scratch):
    one = lambda id_, text: spark.createDataFrame([(id_, "a_raw/x.json", text)], "id long, archive_path string, payload string")
    archive.write_archive(one(1, "{}"), scratch, "id")
    archive.write_archive(one(1, "{}"), scratch, "id")
    with pytest.raises(Exception, match="holds another text"):
        archive.write_archive(one(2, "[]"), scratch, "id")


def test_looking_ahead_takes_linear_time(spark):
    rows = spark.range(100_000).select("id", (F.col("id") * 7919 % 100_003).alias("v"))
    found = running_extreme(rows, "v", "low", ["id"], agg="min", direction="after", buckets=1)
    got = dict(found.where("id % 9973 = 0 or id = 99999").select("id", "low").collect())
    values = [i * 7919 % 100_003 for i in range(100_000)]
    assert got == {i: min(values[i + 1:], default=None) for i in got}

"""Compacting a published fact table: same rows, files in station ranges, and the old version until the new one is whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationflow.operators import compaction
from stationflow.operators.published import current_version, publish
from stationflow.plans import bike
from stationflow.schemas import BIKE_FACT_COLUMNS, BIKE_FACT_DDL
from stationflow.sources.tables import bike_status_history


def test_rows_stay_and_files_hold_station_ranges(spark, odd_dir, scratch):
    history = bike_status_history(spark, odd_dir).select(*BIKE_FACT_COLUMNS)
    for part in history.randomSplit([1.0] * 3, seed=1):  # scattered as by several loads
        bike.incremental.append_rows(part, f"{scratch}/loaded", bike.TS)
    publish(spark, f"{scratch}/table", 0, f"{scratch}/loaded")
    for _ in range(2):
        path = compaction.compact(spark, f"{scratch}/table", BIKE_FACT_DDL, "station_id_key", bike.TS, files=12)
        assert current_version(spark, f"{scratch}/table")[1] == path
        stored = bike.read_bike_target(spark, path)
        assert stored.select(*BIKE_FACT_COLUMNS).exceptAll(history).isEmpty() and stored.count() == history.count()
        ranges = stored.groupBy("event_date", "_metadata.file_path").agg(F.min("station_id_key").alias("low"), F.max("station_id_key").alias("high")).collect()
        assert len(ranges) > len({r["event_date"] for r in ranges})
        for a in ranges:
            assert not any(a["event_date"] == b["event_date"] and a["file_path"] != b["file_path"] and None not in (a["low"], b["low"])
                           and a["low"] <= b["low"] <= a["high"] for b in ranges)


def test_a_broken_run_leaves_the_old_version(spark, odd_dir, scratch, monkeypatch):
    bike.seed_bike_target(spark, bike_status_history(spark, odd_dir), f"{scratch}/loaded")
    publish(spark, f"{scratch}/table", 0, f"{scratch}/loaded")
    write = compaction.write_clustered
    monkeypatch.setattr(compaction, "write_clustered", lambda rows, *rest: write(rows.where("available_bikes > 3"), *rest))
    with pytest.raises(ValueError, match="changed the rows"):
        compaction.compact(spark, f"{scratch}/table", BIKE_FACT_DDL, "station_id_key", bike.TS)
    assert current_version(spark, f"{scratch}/table") == (0, f"{scratch}/loaded")

"""Incremental loads over several runs, and the version gate as a restarted stream."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from stationflow.operators import facts, incremental
from stationflow.plans import bike
from stationflow.schemas import BIKE_FACT_COLUMNS

STG_DDL = ("snapshot_id long, station_id long, station_name string, district string, latitude double, "
           "longitude double, api_request_at timestamp, data_updated_at timestamp_ntz, available_bikes long, "
           "empty_docks long, total_docks long, address string, is_active long, electric_bikes long, "
           "normal_bikes long")


def staged(spark, times):
    rows = [(i, 1000 + i % 3, "s", "d", 24.0, 120.0, t, dt.datetime(2025, 3, 3), 1, 1, 2, "a", 1, None, None)
            for i, t in enumerate(times)]
    return spark.createDataFrame(rows, STG_DDL)


def hours(*hs):
    t0 = dt.datetime(2025, 3, 3, 0, 0)
    return [None if h is None else t0 + dt.timedelta(hours=h) for h in hs]


def test_first_load_replay_and_late_rows(spark, scratch):
    target = f"{scratch}/fact"
    # An empty target has no mark: everything with a time loads.
    bike.seed_bike_target(spark, facts.bike_fact_rows(staged(spark, [])), target)
    new, mark = bike.load_bike_facts(staged(spark, hours(1, 2, None, 30)), target)
    assert mark is None and new.count() == 3
    # Replaying the same batch adds nothing; a row exactly at the mark is dropped.
    new, mark = bike.load_bike_facts(staged(spark, hours(1, 2, 30)), target)
    assert mark == hours(30)[0] and new.count() == 0
    new, _ = bike.load_bike_facts(staged(spark, hours(29, 30, 31, 50)), target)
    assert sorted(r.api_request_at for r in new.collect()) == hours(31, 50)
    table = bike.read_bike_target(spark, target)
    assert table.count() == 5
    assert {r[0] for r in table.select("event_date").distinct().collect()} == \
        {dt.date(2025, 3, 3), dt.date(2025, 3, 4), dt.date(2025, 3, 5)}


def test_insert_overwrite_replaces_whole_days(spark, scratch):
    target = f"{scratch}/fact"
    bike.seed_bike_target(spark, facts.bike_fact_rows(staged(spark, hours(1, 5, 25, None))), target)
    mark = incremental.high_water_mark(bike.read_bike_target(spark, target), "api_request_at")
    new = facts.bike_fact_rows(incremental.newer_than(staged(spark, hours(26, 49)), "api_request_at", mark))
    incremental.overwrite_days(new, target, "api_request_at")
    got = sorted((r.api_request_at is None, r.api_request_at) for r in bike.read_bike_target(spark, target).collect())
    # Day 2025-03-04 lost its 01:00 row; 2025-03-03 and the NULL-time row stay.
    assert [t for _, t in got] == hours(1, 5, 26, 49) + [None]
    # An empty batch changes nothing.
    incremental.overwrite_days(new.where(F.lit(False)), target, "api_request_at")
    assert bike.read_bike_target(spark, target).count() == 5


def test_rebuild_days_including_a_day_without_rows(spark, scratch):
    target = f"{scratch}/fact"
    bike.seed_bike_target(spark, facts.bike_fact_rows(staged(spark, hours(1, 25, 49))), target)
    full = facts.bike_fact_rows(staged(spark, hours(2, 3, 50)))
    days = [dt.date(2025, 3, 3), dt.date(2025, 3, 4)]
    incremental.rebuild_days(full, target, "api_request_at", days)
    incremental.rebuild_days(full, target, "api_request_at", days)
    got = sorted(r.api_request_at for r in bike.read_bike_target(spark, target).collect())
    assert got == hours(2, 3, 49)
    incremental.rebuild_days(full, target, "api_request_at", [])
    assert bike.read_bike_target(spark, target).count() == 3


def test_high_water_mark_reads_newest_day(spark, scratch):
    target = f"{scratch}/fact"
    bike.seed_bike_target(spark, facts.bike_fact_rows(staged(spark, hours(1, 70, None, 3))), target)
    assert incremental.high_water_mark(bike.read_bike_target(spark, target), "api_request_at") == hours(70)[0]
    assert bike.read_bike_target(spark, target).select(*BIKE_FACT_COLUMNS).count() == 4


def test_local_day_batches_append_all_but_day_replacement_loses_rows(spark, scratch):
    # 144 readings per local (UTC+08:00) day for three days, loaded one local day at a time.
    start = dt.datetime(2025, 3, 2, 16, 0)  # 2025-03-03 00:00 local
    times = [start + dt.timedelta(minutes=10 * i) for i in range(432)]
    stg = staged(spark, times)
    appended, replaced = f"{scratch}/appended", f"{scratch}/replaced"
    empty = facts.bike_fact_rows(stg.where(F.lit(False)))
    bike.seed_bike_target(spark, empty, appended)
    bike.seed_bike_target(spark, empty, replaced)
    for day in range(3):
        lo, hi = start + dt.timedelta(days=day), start + dt.timedelta(days=day + 1)
        batch = stg.where((F.col("api_request_at") >= F.lit(lo)) & (F.col("api_request_at") < F.lit(hi)))
        bike.load_bike_facts(batch, appended)
        mark = incremental.high_water_mark(bike.read_bike_target(spark, replaced), "api_request_at")
        incremental.overwrite_days(facts.bike_fact_rows(incremental.newer_than(batch, "api_request_at", mark)),
                                   replaced, "api_request_at")
    assert bike.read_bike_target(spark, appended).count() == 432
    assert bike.read_bike_target(spark, replaced).count() == 240

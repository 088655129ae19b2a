"""Merging readings into the bike fact table: late rows, repeats and any cut into batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationflow.operators import facts, merge
from stationflow.plans import bike
from stationflow.plans.inputs import Inputs
from stationflow.schemas import BIKE_FACT_COLUMNS, BIKE_FACT_DDL


def _rows(spark, path):
    return sorted((tuple(r) for r in bike.read_bike_target(spark, path).select(*BIKE_FACT_COLUMNS).collect()), key=repr)


def test_batches_and_repeats_give_the_same_table(spark, odd_dir, scratch):
    inp = Inputs(spark, odd_dir)
    staged = facts.bike_fact_rows(inp.stg_bike, "snapshot_id")
    low, high = inp.snapshots.agg(F.expr("percentile(snapshot_id, array(0.3, 0.7))")).first()[0]
    n = F.col("snapshot_id")
    for name, batches in {"once": [n >= 0, n >= 0], "cut": [n < low, (n >= low) & (n < high), n >= high]}.items():
        merge.seed_merged(inp.bike_history.select(*BIKE_FACT_COLUMNS), f"{scratch}/{name}")
        for batch in batches:
            merge.merge_readings(bike.read_bike_target(spark, f"{scratch}/{name}"), staged.where(batch), f"{scratch}/{name}")
    assert _rows(spark, f"{scratch}/once") == _rows(spark, f"{scratch}/cut")


def test_late_readings_replace_and_unknown_stations_stay(spark, scratch):
    day = lambda d, hour=0: dt.datetime(2025, 3, d, hour, tzinfo=dt.timezone.utc)
    row = lambda key, station, at, bikes: (key, station, at, None, bikes, 1, 10, None, None, 1)
    loaded = [row(5, 1, day(1), 3), row(9, 1, day(1), 4), row(7, None, day(1), 8), row(7, None, day(1), 8), row(1, 2, day(2), 2)]
    merge.seed_merged(spark.createDataFrame(loaded, BIKE_FACT_DDL), f"{scratch}/t")
    staged = [(*row(0, 2, day(2), 6), 30), (*row(0, 2, day(2), 7), 20), (*row(0, 3, day(1, 5), 1), 30), (*row(0, None, day(1), 1), 30)]
    merge.merge_readings(bike.read_bike_target(spark, f"{scratch}/t"), spark.createDataFrame(staged, f"{BIKE_FACT_DDL}, snapshot_id long"), f"{scratch}/t")
    found = [(r[1], r[2].day, r[2].hour, r[4]) for r in _rows(spark, f"{scratch}/t")]
    assert sorted(found, key=repr) == sorted([(1, 1, 0, 4), (None, 1, 0, 8), (None, 1, 0, 8), (2, 2, 0, 6), (3, 1, 5, 1)], key=repr)

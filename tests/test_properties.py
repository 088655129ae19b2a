"""Property tests: the version gate under any batching, and incremental loads day by day."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from hypothesis import given
from hypothesis import strategies as st

from stationflow.operators import facts
from stationflow.operators.gate import gate_decisions
from stationflow.plans import bike
from stationflow.streaming.gate import feed_gate_state_function

T0 = dt.datetime(2025, 3, 3)
versions = st.lists(st.one_of(st.none(), st.sampled_from(["1", "2", "3", "10", "a", "é"])), min_size=1, max_size=25)


def sequential_accepted(vs):
    prior, out = None, []
    for i, v in enumerate(vs):
        if v is not None and (prior is None or v > prior):
            out.append(i)
            prior = v
    return out


class State:
    """Stand-in for the stream's per-key state handle."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


@given(vs=versions, cuts=st.lists(st.integers(min_value=0, max_value=25), max_size=5))
def test_stream_state_function_matches_sequential_for_any_batching(vs, cuts):
    rows = pd.DataFrame({"poll_id": range(len(vs)), "feed": "f",
                         "polled_at": [T0 + dt.timedelta(minutes=i) for i in range(len(vs))],
                         "version": vs, "payload": "{}"})
    valid = rows[rows["version"].notna()]
    bounds = sorted({0, len(valid), *[c for c in cuts if c <= len(valid)]})
    state, fn, accepted = State(), feed_gate_state_function(), []
    for lo, hi in zip(bounds, bounds[1:]):
        # Chunks inside one batch may arrive in any order; the function sorts them.
        batch = valid.iloc[lo:hi]
        for out in fn(("f",), [batch.iloc[::-1]], state):
            accepted.extend(out["poll_id"].tolist())
    assert sorted(accepted) == sequential_accepted(vs)


STG_DDL = ("snapshot_id long, station_id long, station_name string, district string, latitude double, "
           "longitude double, api_request_at timestamp, data_updated_at timestamp_ntz, available_bikes long, "
           "empty_docks long, total_docks long, address string, is_active long, electric_bikes long, "
           "normal_bikes long")


def test_loading_day_by_day_equals_one_load(spark, tmp_path):
    times = [T0 + dt.timedelta(hours=h) for h in range(0, 72, 5)]
    rows = [(i, 1000 + i % 4, "s", "d", 24.0, 120.0, t, dt.datetime(2025, 3, 3), i, 1, 2, "a", 1, None, None)
            for i, t in enumerate(times)]
    stg = spark.createDataFrame(rows, STG_DDL)
    empty = facts.bike_fact_rows(stg.where("false"))
    daily, whole = str(tmp_path / "daily"), str(tmp_path / "whole")
    bike.seed_bike_target(spark, empty, daily)
    bike.seed_bike_target(spark, empty, whole)
    for day in (3, 4, 5):
        part = stg.where(f"day(api_request_at) = {day}")
        bike.load_bike_facts(part, daily)
        bike.load_bike_facts(part, daily)  # a replay changes nothing
    bike.load_bike_facts(stg, whole)

    def table(path):
        return sorted(tuple(r) for r in bike.read_bike_target(spark, path).collect())
    assert table(daily) == table(whole) and len(table(whole)) == len(rows)

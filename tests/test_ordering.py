"""Ordered operators against brute force: running extremes, as-of pairing, version gate."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from stationflow.operators.asof import first_at_or_after
from stationflow.operators.gate import gate_decisions
from stationflow.operators.scan import running_extreme


@pytest.mark.parametrize("agg", ["max", "min"])
@pytest.mark.parametrize("direction", ["before", "after"])
@pytest.mark.parametrize("grouped", [False, True])
def test_running_extreme_brute_force(spark, agg, direction, grouped):
    rng = random.Random(7)
    # One hot group holds most rows; NULL groups and values included.
    rows = [(i, rng.choice(["hot", "hot", "hot", "cold", None]), rng.randint(0, 30),
             rng.choice([None, rng.randint(0, 100)])) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, g string, t long, v long")
    groups = ["g"] if grouped else []
    got = {r.id: r.out for r in running_extreme(df, "v", "out", ["t", "id"], groups, agg, direction, buckets=5)
           .collect()}
    for i, g, t, _ in rows:
        def earlier(x):
            return (x[2], x[0]) < (t, i) if direction == "before" else (x[2], x[0]) > (t, i)
        vals = [x[3] for x in rows if (not grouped or x[1] == g) and earlier(x) and x[3] is not None]
        want = (max(vals) if agg == "max" else min(vals)) if vals else None
        assert got[i] == want


def test_first_at_or_after_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2025, 3, 3)
    left = [(i, base + dt.timedelta(seconds=rng.randint(0, 3000))) for i in range(80)]
    # Repeated capture instants make the id tie-break matter.
    times = [base + dt.timedelta(seconds=rng.randint(0, 3600)) for _ in range(40)]
    right = [(100 + j, rng.choice(times)) for j in range(120)] + [(999, None)]
    lf = spark.createDataFrame(left, "lid long, lt timestamp")
    rf = spark.createDataFrame(right, "rid long, rt timestamp")
    tol = dt.timedelta(minutes=5)
    got = {r.lid: (r.match_id, r.match_time) for r in first_at_or_after(lf, "lid", "lt", rf, "rid", "rt", tol,
                                                                        buckets=4).collect()}
    for lid, lt in left:
        cands = sorted((t, r) for r, t in right if t is not None and lt <= t <= lt + tol)
        want = (cands[0][1], cands[0][0]) if cands else (None, None)
        assert got[lid] == want

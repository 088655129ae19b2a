"""The daily version gate on small polls with hand-made results."""

from __future__ import annotations

import datetime as dt

from stationflow.plans.daily_gate import SUMMARY_DDL, VERSIONS_DDL, gate_day


def test_versions_of_the_day_before_are_not_accepted_again(spark, scratch):
    body = '{{"cwaopendata": {{"sent": "{}"}}}}'.format
    at = lambda day, hour: dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)
    # Polls made up for the test; hours before 16:00 UTC belong to the same local day.
    polls = spark.createDataFrame(
        [(1, "north", at(3, 1), 200, body("v1")), (2, "north", at(3, 2), 200, body("v2")),
         (3, "north", at(4, 1), 200, body("v2")), (4, "north", at(4, 2), 200, body("v3")),
         (4, "north", at(4, 2), 200, body("v3")), (5, "south", at(4, 3), 500, None)],
        "poll_id long, feed string, polled_at timestamp, status int, payload string")
    first, second = dt.date(2025, 3, 3), dt.date(2025, 3, 4)
    versions = gate_day(polls, first, spark.createDataFrame([], VERSIONS_DDL), scratch)
    gate_day(polls, second, versions, scratch)
    summary = spark.read.schema(SUMMARY_DDL).parquet(f"{scratch}/summary").collect()
    assert sorted(map(tuple, summary), key=repr) == [("north", "v2", "v3", 1, second), ("north", None, "v2", 2, first), ("south", None, None, 0, second)]
    stored = spark.read.parquet(f"{scratch}/accepted/day={second}")
    assert [r["poll_id"] for r in stored.collect()] == [4]

"""Column functions on small rows built here, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow.functions import (
    lenient_compact_local, local_date, local_time_path, null_sentinel, null_text_sentinel,
    parse_offset_instant, parse_request_instant, station_instant_key, strict_long, to_double, to_long, utc_date,
)


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first()["y"]


def test_numeric_sentinels(spark):
    # Missing values arrive as -99 in several spellings; -98 is a real value.
    assert one(spark, null_sentinel(to_double(F.col("x"))), "-99") is None
    assert one(spark, null_sentinel(to_double(F.col("x"))), "-99.0") is None
    assert one(spark, null_sentinel(to_double(F.col("x"))), "-98") == -98.0
    assert one(spark, null_sentinel(to_long(F.col("x"))), "-99.0") is None
    assert one(spark, null_text_sentinel(F.col("x")), "-99") is None
    assert one(spark, null_text_sentinel(F.col("x")), "-99.0") == "-99.0"


def test_integer_conversion(spark):
    assert one(spark, strict_long(F.col("x"), "sno"), "007") == 7
    assert one(spark, to_long(F.col("x")), " 12 ") == 12
    assert one(spark, to_long(F.col("x")), "1.5") is None
    with pytest.raises(Exception, match="cannot convert sno"):
        one(spark, strict_long(F.col("x"), "sno"), "abc")


def test_times(spark):
    assert one(spark, parse_offset_instant(F.col("x")), "2025-09-10T17:20:00+08:00") == dt.datetime(2025, 9, 10, 9, 20)
    assert one(spark, parse_offset_instant(F.col("x")), "2025-09-10T17:20:00.000+08:00") == dt.datetime(2025, 9, 10, 9, 20)
    assert one(spark, parse_offset_instant(F.col("x")), "2025-09-10T09:20:00+00:00") == dt.datetime(2025, 9, 10, 9, 20)
    # Zoneless refresh times are local (UTC+08:00).
    assert one(spark, parse_request_instant(F.col("x")), "2025-09-10 17:23:00") == dt.datetime(2025, 9, 10, 9, 23)
    with pytest.raises(Exception, match="cannot convert updated_at"):
        one(spark, parse_request_instant(F.col("x")), "yesterday")
    assert one(spark, lenient_compact_local(F.col("x")), "20250910172215") == dt.datetime(2025, 9, 10, 17, 22, 15)
    assert one(spark, lenient_compact_local(F.col("x")), "20251310172215") is None


def test_dates_and_paths_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = dt.datetime(2025, 9, 9, 16, 0, 0, 400000, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        row = df.select(local_time_path(F.col("t")).alias("p"), local_date(F.col("t")).alias("l"),
                        utc_date(F.col("t")).alias("u")).first()
        assert row["p"] == "2025/09/10/20250910_000000"
        assert row["l"] == dt.date(2025, 9, 10)
        assert row["u"] == dt.date(2025, 9, 9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_station_key(spark):
    df = spark.createDataFrame([(1001, dt.datetime(2025, 9, 10, 9, 23)), (1001, dt.datetime(2025, 9, 10, 9, 23)),
                                (1002, dt.datetime(2025, 9, 10, 9, 23)), (None, dt.datetime(2025, 9, 10, 9, 23)),
                                (1001, None)], "s long, t timestamp")
    keys = [r[0] for r in df.select(station_instant_key(F.col("s"), F.col("t"))).collect()]
    assert keys[0] == keys[1] and keys[0] != keys[2]
    assert keys[3] is None and keys[4] is None

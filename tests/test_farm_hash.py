"""The FarmHash fingerprint against a known value and plain integer arithmetic."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from stationflow.functions import utc_text
from stationflow.functions.farm_hash import K1, K2, with_fingerprint
from stationflow.plans import bike

ALL = (1 << 64) - 1


def _turn(x, bits):
    x &= ALL
    return x >> bits | x << 64 - bits


def _mixed(u, v, factor):
    a = (u ^ v) * factor & ALL
    b = (v & ALL ^ a ^ a >> 47) * factor & ALL
    return (b ^ b >> 47) * factor & ALL


def _fingerprint(text):
    data, n = text.encode(), len(text)
    at = lambda k: int.from_bytes(data[k:k + 8], "little")
    factor = K2 + 2 * n & ALL
    if n <= 16:
        a = at(0) + K2
        found = _mixed(_turn(at(n - 8), 37) * factor + a & ALL, (_turn(a, 25) + at(n - 8)) * factor & ALL, factor)
    else:
        a, c, d = at(0) * (K1 if n <= 32 else K2), at(n - 8) * factor, at(n - 16) * K2
        y = _turn(a + at(8), 43) + _turn(c, 30) + d & ALL
        found = _mixed(y, a + _turn(at(8) + K2, 18) + c & ALL, factor)
        if n > 32:
            e, f, g, h = at(16) * factor, at(24), (y + at(n - 32)) * factor, (found + at(n - 24)) * factor
            found = _mixed(_turn(e + f, 43) + _turn(g, 30) + h & ALL, e + _turn(f + a, 18) + g & ALL, factor)
    return found - (1 << 64) if found >> 63 else found


def test_fingerprints(spark):
    chance = random.Random(2)
    texts = ["1footrue"] + ["".join(chance.choices("0123456789-:+ .abc", k=n)) for n in range(8, 65) for _ in range(3)] + ["short", "x" * 65, None]
    found = {r["t"]: r["h"] for r in with_fingerprint(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "h").collect()}
    assert found["1footrue"] == -1541654101129638711
    assert all(found[t] == _fingerprint(t) for t in texts[:-3]) and {found[t] for t in texts[-3:]} == {None}


def test_instants_as_text(spark):
    at = lambda micros: dt.datetime(2025, 3, 3, 1, 2, 3, micros, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(at(x),) for x in (0, 120_000, 123_456)], "t timestamp").select(utc_text(F.col("t"))).collect()
    assert [r[0] for r in rows] == [f"2025-03-03 01:02:03{x}+00" for x in ("", ".120", ".123456")]


def test_equal_pairs_have_equal_keys(spark, odd_dir):
    rows = bike.legacy_compatible_bike_keys(spark, odd_dir).distinct().collect()
    pairs = {}
    for r in rows:
        whole = r["station_id_key"] is not None and r["api_request_at"] is not None
        assert (r["legacy_key"] is not None) == whole
        assert pairs.setdefault((r["station_id_key"], r["api_request_at"]), r["legacy_key"]) == r["legacy_key"]
    assert len({r["source"] for r in rows}) == 2

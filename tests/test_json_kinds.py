"""The JSON kind report against a direct walk of the records with Python's json module."""

from __future__ import annotations

import datetime as dt
import json

from stationflow.operators.json_kinds import leaf_kinds
from stationflow.plans import weather
from stationflow.plans.weather_sql import WEATHER_CAPTURE_ARCHIVE_SQL
from tests.compare import duck


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return None


def walk(value, path, out):
    if isinstance(value, dict):
        for k, v in value.items():
            walk(v, f"{path}.{k}" if path else k, out)
    elif isinstance(value, list):
        for v in value:
            walk(v, f"{path}[]", out)
    else:
        out.add((path, kind(value)))


def test_kinds_match_a_direct_walk(spark, sf001):
    con = duck(sf001)
    accepted = con.execute(f"SELECT a.poll_id, a.capture_date, w.payload FROM ({WEATHER_CAPTURE_ARCHIVE_SQL}) a "
                           "JOIN (SELECT DISTINCT ON (poll_id) poll_id, payload FROM weather_polls) w USING (poll_id)"
                           ).fetchall()
    want: dict[tuple, set] = {}
    for _, day, payload in accepted:
        stations = (json.loads(payload).get("cwaopendata") or {}).get("dataset", {}).get("Station") or []
        for rec in stations:
            leaves: set = set()
            walk(rec, "", leaves)
            for path, k in leaves:
                want.setdefault((day, path), set()).add(k)
    got = {(r.capture_date, r.field_path): r.kinds for r in weather.infer_json_schema(spark, sf001).collect()}
    assert got == {k: sorted(v) for k, v in want.items()}


def test_kinds_on_built_records(spark):
    # Made-up records mixing kinds, nesting, arrays and absent keys.
    recs = [(dt.date(2025, 3, 3), '{"a": 1, "b": {"c": "x", "d": [1, "y", null, {"e": true}]}}'),
            (dt.date(2025, 3, 3), '{"a": "1", "b": {"d": []}}'),
            (dt.date(2025, 3, 4), '{"a": null, "f": [[2]]}')]
    df = spark.createDataFrame(recs, "day date, record string")
    got = {(r.day, r.field_path): r.kinds for r in leaf_kinds(df, "record", ["day"]).collect()}
    d3, d4 = dt.date(2025, 3, 3), dt.date(2025, 3, 4)
    assert got == {(d3, "a"): ["number", "string"], (d3, "b.c"): ["string"],
                   (d3, "b.d[]"): ["null", "number", "string"], (d3, "b.d[].e"): ["boolean"],
                   (d4, "a"): ["null"], (d4, "f[][]"): ["number"]}

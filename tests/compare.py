"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = ["bike_snapshots", "weather_polls", "bike_status_history", "weather_obs_history"]
JSON_COLUMNS = {"record", "payload"}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(value, column: str):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, column) for v in value)
    if isinstance(value, str) and column in JSON_COLUMNS:
        return json.dumps(json.loads(value), sort_keys=True, ensure_ascii=False)
    return value


def normalized_rows(columns: list[str], rows) -> list[tuple]:
    out = [tuple(_norm(v, c) for c, v in zip(columns, r)) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, normalized_rows(cols, [tuple(r) for r in df.collect()])


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, normalized_rows(cols, rel.fetchall())


def assert_same(df, data_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> None:
    """The Spark DataFrame and the SQL give the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df.drop(*ignore) if ignore else df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    if ignore:
        keep = [i for i, c in enumerate(d_cols) if c not in ignore]
        d_cols = [d_cols[i] for i in keep]
        d_rows = sorted((tuple(r[i] for i in keep) for r in d_rows), key=repr)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if s_rows != d_rows:
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = [r for r in s_rows if r not in d_set][:3]
        only_d = [r for r in d_rows if r not in s_set][:3]
        raise AssertionError(f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows; "
                             f"only in spark: {only_s}; only in sql: {only_d}")

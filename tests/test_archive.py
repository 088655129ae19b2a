"""The JSON file archive: layout, content, idempotent reruns, listing and whole-file reads."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tracemalloc

import pyarrow as pa

from stationflow.plans import bike, weather
from stationflow.sources import archive


def files_under(root):
    return sorted(os.path.relpath(p, root) for p in glob.glob(f"{root}/**/*.json", recursive=True))


def test_bike_archive_layout_and_rerun(spark, sf0001, scratch):
    root = f"{scratch}/lake"
    manifest = bike.bike_capture_archive(spark, sf0001, root).collect()
    written = files_under(root)
    assert sorted({r.archive_path for r in manifest}) == written
    for r in manifest:
        local = r.capture_date.strftime("%Y/%m/%d")
        assert r.archive_path.startswith(f"{r.feed}_raw/{local}/")
        assert r.archive_path.endswith(".json") and (r.page is None) == ("_p" not in r.archive_path)
    sample = json.loads(open(f"{root}/{written[0]}", encoding="utf-8").read())
    assert list(sample) == ["updated_at", "retCode", "retVal"]
    text = open(f"{root}/{written[0]}", encoding="utf-8").read()
    assert "\n" not in text.strip()
    before = {p: os.path.getmtime(f"{root}/{p}") for p in written}
    bike.bike_capture_archive(spark, sf0001, root).collect()
    assert files_under(root) == written
    assert all(os.path.getmtime(f"{root}/{p}") == t for p, t in before.items())


def test_listing_and_reading_one_day(spark, sf0001, scratch):
    root = f"{scratch}/lake"
    manifest = bike.bike_capture_archive(spark, sf0001, root).collect()
    first = min(manifest, key=lambda r: r.archive_path)
    listed = archive.list_day_files(spark, root, first.capture_date, first.feed).collect()
    want = {r.archive_path for r in manifest if r.feed == first.feed and r.capture_date == first.capture_date}
    assert {r.path for r in listed} == want and all(r.length > 0 for r in listed)
    assert archive.list_day_files(spark, root, dt.date(2001, 1, 1), first.feed).count() == 0
    assert archive.list_day_files(spark, root, first.capture_date, "no-such-feed").count() == 0
    docs = archive.read_day_documents(spark, root, first.capture_date, first.feed).collect()
    assert {d.path for d in docs} == want
    assert all(isinstance(json.loads(d.payload), dict) for d in docs)


def test_weather_archive_keeps_payload_text(spark, sf0001, scratch):
    root = f"{scratch}/lake"
    manifest = weather.weather_capture_archive(spark, sf0001, root).collect()
    polls = {r.poll_id: r.payload for r in spark.read.parquet(f"{sf0001}/weather_polls.parquet").collect()}
    for r in manifest:
        text = open(f"{root}/{r.archive_path}", encoding="utf-8").read()
        assert json.loads(text) == json.loads(polls[r.poll_id])
    day = min(r.capture_date for r in manifest)
    docs = weather.read_json_documents(spark, sf0001, day, root).collect()
    assert {d.path for d in docs} == {r.archive_path for r in manifest if r.capture_date == day}


def test_cleaned_zone_ndjson(spark, sf0001, scratch):
    root = f"{scratch}/lake"
    records = weather.weather_unwrap_records(spark, sf0001, root).collect()
    by_path: dict[str, list] = {}
    for r in sorted(records, key=lambda r: (r.cleaned_path, r.position)):
        by_path.setdefault(r.cleaned_path, []).append(json.loads(r.record))
    for path, recs in by_path.items():
        lines = open(f"{root}/{path}", encoding="utf-8").read().split("\n")
        assert [json.loads(x) for x in lines] == recs
    assert sorted(by_path) == files_under(root)


def test_landing_table_skips_landed_snapshots(spark, sf0001, scratch):
    table = f"{scratch}/landing"
    first = bike.archive_as_partitioned_table(spark, sf0001, table).count()
    again = bike.archive_as_partitioned_table(spark, sf0001, table)
    assert again.count() == first == spark.read.parquet(f"{sf0001}/bike_snapshots.parquet").count()
    row = again.first()
    assert set(json.loads(row.payload)) == {"updated_at", "retCode", "retVal"}


def test_a_day_of_small_files_is_read_in_few_parts(spark, scratch):
    day = dt.date(2025, 3, 3)
    folder = f"{scratch}/f_raw/2025/03/03"
    os.makedirs(folder)
    for k in range(300):
        with open(f"{folder}/{k}.json", "w", encoding="utf-8") as out:
            out.write(json.dumps({"n": k}))
    lines = archive.read_day_ndjson(spark, scratch, day, "n long")
    assert lines.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert sorted(tuple(r) for r in lines.collect()) == [(k, f"f_raw/2025/03/03/{k}.json") for k in range(300)]

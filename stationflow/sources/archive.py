"""The raw JSON archive: one file per captured response, one folder per feed and local day.

Layout under an archive root::

    <feed>_raw/YYYY/MM/DD/YYYYMMDD_HHMMSS[_p<page>].json

where the date and time are the capture instant in the feeds' local zone.
The daily load reads one day's folder, so partition pruning is by path.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import local_date, local_time_path
from stationflow.session import new_run_dir
from stationflow.sources.files import write_text_files

RAW_SUFFIX = "_raw"
CLEANED_SUFFIX = "_cleaned"
# Relative archive path at the end of a file URI: <feed>_<zone>/YYYY/MM/DD/<file>.
_RELATIVE_RE = r"([^/]+_(raw|cleaned)/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+)$"


def archive_path(feed: Column, captured_at: Column, page: Column | None = None,
                 zone: str = RAW_SUFFIX) -> Column:
    """'<feed>_raw/YYYY/MM/DD/YYYYMMDD_HHMMSS[_p<page>].json' of a capture."""
    page_part = F.lit("") if page is None else F.when(page.isNotNull(), F.concat(F.lit("_p"), page.cast("string"))).otherwise(F.lit(""))
    return F.concat(feed, F.lit(zone + "/"), local_time_path(captured_at), page_part, F.lit(".json"))


def to_cleaned_path(raw_path: Column) -> Column:
    """The cleaned-zone path of a raw archive path."""
    return F.replace(raw_path, F.lit(RAW_SUFFIX + "/"), F.lit(CLEANED_SUFFIX + "/"))


def bike_response_json(updated_at: Column, ret_code: Column, ret_val: Column) -> Column:
    """One-line JSON object of a bike response, keeping NULL fields as null."""
    return F.to_json(F.struct(updated_at.alias("updated_at"), ret_code.alias("retCode"), ret_val.alias("retVal")),
                     {"ignoreNullFields": "false"})


def bike_archive_manifest(snapshots: DataFrame) -> DataFrame:
    """Where each bike snapshot is archived, with the file's text: one row per snapshot."""
    return snapshots.select(
        "snapshot_id", "feed", "page",
        local_date(F.col("captured_at")).alias("capture_date"),
        archive_path(F.col("feed"), F.col("captured_at"), F.col("page")).alias("archive_path"),
        bike_response_json(F.col("updated_at"), F.col("retCode"), F.col("retVal")).alias("payload"),
    )


def weather_archive_manifest(accepted_polls: DataFrame) -> DataFrame:
    """Where each accepted weather poll is archived: poll_id, feed, capture_date, archive_path, payload."""
    return accepted_polls.select(
        "poll_id", "feed",
        local_date(F.col("polled_at")).alias("capture_date"),
        archive_path(F.col("feed"), F.col("polled_at")).alias("archive_path"),
        "payload",
    )


def unique_paths(manifest: DataFrame, id_col: str) -> DataFrame:
    """The manifest with a path of its own for every capture.

    Paths name a capture by feed, page and second.  Of several captures in one
    second that with the smallest id keeps the path; the others' ids are added to
    theirs (``20250303_101500_<id>.json``), so they lie in the same day folder and
    are loaded with it.  Shared paths are looked for in the narrow (path, id)
    columns; without any, payloads aren't joined with anything.
    """
    spark = manifest.sparkSession
    shared = (manifest.groupBy("archive_path").agg(F.min(id_col).alias("_first"), F.max(id_col).alias("_last"))
              .where("_first <> _last").select("archive_path", "_first"))
    # Written, so that Spark knows its size and broadcasts it only if it is small.
    path = new_run_dir(spark, "shared-archive-paths")
    shared.write.parquet(path)
    shared = spark.read.schema(shared.schema).parquet(path)
    if shared.isEmpty():
        return manifest
    own = F.concat(F.regexp_replace("archive_path", r"[.]json$", "_"), F.col(id_col).cast("string"), F.lit(".json"))
    return manifest.join(shared, "archive_path", "left").withColumn(
        "archive_path", F.when(F.col(id_col) > F.col("_first"), own).otherwise(F.col("archive_path"))).select(manifest.columns)


def write_archive(manifest: DataFrame, root: str, id_col: str, skip_existing: bool = True) -> DataFrame:
    """Write every manifest row's payload to ``root/archive_path``; return the manifest without payloads.

    Captures that share a path get paths of their own, as in ``unique_paths``.
    """
    placed = unique_paths(manifest, id_col)
    write_text_files(placed, root, "archive_path", "payload", skip_existing=skip_existing, unique=True)
    return placed.drop("payload")


def _glob_escape(text: str) -> str:
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", text)


def day_glob(root: str, day: dt.date, feed: str | None = None, zone: str = RAW_SUFFIX) -> str:
    """Glob of one local day's folders (one per feed).

    Globbing folders rather than files keeps the expansion to one entry per
    feed; the files inside are listed as those folders' leaves, filtered by
    ``pathGlobFilter``.
    """
    feed_part = "*" if feed is None else _glob_escape(feed)
    return f"{root.rstrip('/')}/{feed_part}{zone}/{day:%Y/%m/%d}"


_JSON_FILES = {"pathGlobFilter": "*.json"}


def relative_path(file_uri: Column) -> Column:
    """The archive-relative path of a file URI."""
    return F.regexp_extract(file_uri, _RELATIVE_RE, 1)


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def _missing_path(err: AnalysisException) -> bool:
    return (err.getCondition() or "").startswith("PATH_NOT_FOUND")


def list_day_files(spark: SparkSession, root: str, day: dt.date, feed: str | None = None,
                   zone: str = RAW_SUFFIX) -> DataFrame:
    """(path, length) of every archived file of one local day, optionally of one feed.

    Only file metadata is read; a day or feed without files gives no rows.
    """
    try:
        files = spark.read.format("binaryFile").options(**_JSON_FILES).load(day_glob(root, day, feed, zone))
    except AnalysisException as err:
        if _missing_path(err):
            return _empty(spark, "path string, length long")
        raise
    return files.select(relative_path(F.col("path")).alias("path"), F.col("length"))


def in_fewer_parts(small_files: DataFrame, together: int = 16) -> DataFrame:
    """Rows of many small files, with up to ``together`` of the scan's parts in one task.

    Spark puts few files in a part, however small they are, and a table written from such
    parts would again be small files.  Every core still gets a part.
    """
    parts = small_files.rdd.getNumPartitions()
    return small_files.coalesce(max(small_files.sparkSession.sparkContext.defaultParallelism, -(-parts // together)))


def read_day_documents(spark: SparkSession, root: str, day: dt.date, feed: str | None = None,
                       zone: str = RAW_SUFFIX, missing_ok: bool = True) -> DataFrame:
    """(path, payload): each archived file of one local day read whole as one UTF-8 document.

    A day without files gives no rows, or raises when ``missing_ok`` is false.
    """
    try:
        docs = spark.read.option("wholetext", "true").options(**_JSON_FILES).text(day_glob(root, day, feed, zone))
    except AnalysisException as err:
        if _missing_path(err) and missing_ok:
            return _empty(spark, "path string, payload string")
        raise
    return docs.select(relative_path(F.col("_metadata.file_path")).alias("path"),
                       F.col("value").alias("payload"))


def read_day_ndjson(spark: SparkSession, root: str, day: dt.date, schema: str,
                    zone: str = RAW_SUFFIX, missing_ok: bool = False) -> DataFrame:
    """One day's archived JSON lines under a fixed schema; a bad record fails the load.

    Raises when the day has no files, so a load never runs on an empty day by
    accident, unless ``missing_ok``.
    """
    try:
        lines = spark.read.schema(schema).option("mode", "FAILFAST").options(**_JSON_FILES).json(day_glob(root, day, None, zone))
    except AnalysisException as err:
        if _missing_path(err) and missing_ok:
            return _empty(spark, schema).withColumn("source_path", F.lit(None).cast("string"))
        raise
    return in_fewer_parts(lines.withColumn("source_path", relative_path(F.col("_metadata.file_path"))))

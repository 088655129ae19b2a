"""Writing pages to WARC archives in pieces, and reading them back.

A payload becomes rows of a record identifier, a segment number and a piece of
bounded size, each with the SHA-256 digest of all bytes so far.  Each row is one
record of the archive; the standard's continuation records hold what follows the
first piece.  Reading takes the same rows back and carries the digest from
piece to piece, so neither side builds a whole oversized record.

Spark writes and reads the archives as text whose lines are records, so they
may lie in any store that Spark reaches.  A piece ends wherever the payload holds
what would look like the next record's beginning.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 20
# Payloads below this size are stored again rather than referred to.
LEAST_SHARED = 100

# What the standard calls a record that refers to an earlier one with the same payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

_BREAK = b"\r\n\r\nWARC/1.0\r\n"


def _pieces(payload: memoryview, limit: int) -> Iterator[memoryview]:
    """Pieces of at most ``limit`` bytes that cut no character and hold no record boundary."""
    start, size = 0, len(payload)
    while True:
        end = min(start + limit, size)
        while end < size and payload[end] & 0xC0 == 0x80:
            end -= 1
        # Empty lines stand before and after each piece, and with them it may not look like a boundary either.
        found = b"".join((b"\r\n\r\n", payload[start:end], b"\r\n\r\n")).find(_BREAK)
        if found >= 0:
            end = start + found + 2
        yield payload[start:end]
        start = end
        if start >= size:
            return


def shared_payloads(pages: DataFrame) -> DataFrame:
    """(digest, first): the smallest page_id of each payload that several pages have."""
    return pages.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").select("digest", "first")


def record_rows(pages: DataFrame, limit: int = PIECE_BYTES) -> DataFrame:
    """One row per archive record, in ``value``: the header lines, an empty line and the piece.

    ``pages``: page_id, url, html, digest, and first (the page that has the same
    payload, if there is another).  Records are dated by the time of this call.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("WARC-Date: %Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, size = [], 0
            for page, url, html, digest, first in zip(*(batch.column(k) for k in range(5)), strict=True):
                page, digest, first = page.as_py(), digest.as_py(), first.as_py()
                name = lambda p, d=digest: f"<urn:page:{'' if p is None else p}:{d[:16]}>"
                head = [f"WARC-Payload-Digest: sha256:{digest}"]
                if url.is_valid:
                    head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url.as_py()))
                if first is not None and first != page:
                    values.append("\r\n".join(["WARC/1.0", "WARC-Type: revisit", f"WARC-Record-ID: {name(page)}", date,
                                               f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {name(first)}", *head, "Content-Length: 0", "", ""]))
                    continue
                payload = memoryview(html.as_buffer()) if html.is_valid else memoryview(b"")
                total, so_far = 0, hashlib.sha256()
                for number, piece in enumerate(_pieces(payload, limit), 1):
                    so_far.update(piece)
                    total += len(piece)
                    lines = ["WARC/1.0", "WARC-Type: " + ("response" if number == 1 else "continuation"),
                             f"WARC-Record-ID: {name(page)}" if number == 1 else f"WARC-Record-ID: {name(page)[:-1]}:{number}>"]
                    lines.append(date)
                    if len(piece) < len(payload):
                        lines += [f"WARC-Segment-Number: {number}", f"WARC-Running-Digest: sha256:{so_far.hexdigest()}"]
                        lines += [f"WARC-Segment-Origin-ID: {name(page)}"] * (number > 1)
                        lines += [f"WARC-Segment-Total-Length: {total}"] * (total == len(payload) and number > 1)
                    lines += [*(head if number == 1 else ()), f"Content-Length: {len(piece)}", "", ""]
                    values.append("\r\n".join(lines).encode() + piece)
                    size += len(piece)
                    if size >= limit:
                        yield pa.RecordBatch.from_arrays([pa.array(values, pa.binary()).cast(pa.string())], ["value"])
                        values, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.binary()).cast(pa.string())], ["value"])

    return pages.select("page_id", "url", "html", "digest", "first").mapInArrow(write, "value string")


def write_archives(pages: DataFrame, path: str, limit: int = PIECE_BYTES) -> None:
    """Write a record per page to gzipped WARC files in the new folder ``path``.

    ``pages``: page_id (long), url and html.  The payload is the html in UTF-8,
    null as empty.  Pages with equal payloads of 100 bytes or more refer to the
    one with the smallest page_id.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"),
                         F.sha2(F.encode(html, "UTF-8"), 256).alias("digest"))
    pages = pages.join(shared_payloads(pages), "digest", "left")
    record_rows(pages, limit).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _header(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", rf"(?:^|\r\n){name}: ([^\r\n]*)", 1), F.lit(""))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: record_id, kind, refers_to, digest, origin, number, running and the piece in bytes."""
    lines = spark.read.option("lineSep", _BREAK.decode()).text(path)
    parts = lines.select(F.split("value", "\r\n\r\n", 2).alias("parts")).select(
        F.col("parts")[0].alias("head"), F.encode(F.col("parts")[1], "UTF-8").alias("rest"))
    strip = lambda c: F.regexp_replace(c, "^sha256:", "")
    return parts.select(
        _header("WARC-Record-ID").alias("record_id"), _header("WARC-Type").alias("kind"), _header("WARC-Refers-To").alias("refers_to"),
        strip(_header("WARC-Payload-Digest")).alias("digest"), F.coalesce(_header("WARC-Segment-Origin-ID"), _header("WARC-Record-ID")).alias("origin"),
        _header("WARC-Segment-Number").cast("int").alias("number"), strip(_header("WARC-Running-Digest")).alias("running"),
        F.substring("rest", F.lit(1), _header("Content-Length").cast("int")).alias("piece"))


def _whole_payloads(pieces: DataFrame) -> DataFrame:
    """(record_id, size, digest) of payloads in several pieces, read in order one piece at a time.

    Fails if a piece is missing or doesn't fit the digest that it carries.
    """
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        origin, number, size, so_far, done = None, 0, 0, hashlib.sha256(), []
        for batch in batches:
            for name, n, running, piece in zip(*(batch.column(k) for k in range(4)), strict=True):
                name, n = name.as_py(), n.as_py()
                if name != origin:
                    if origin is not None:
                        done.append((origin, size, so_far.hexdigest()))
                    origin, number, size, so_far = name, 0, 0, hashlib.sha256()
                if n == number:  # the same page stored twice
                    continue
                so_far.update(piece.as_buffer())
                number, size = number + 1, size + len(piece.as_buffer())
                if n != number or running.as_py() != so_far.hexdigest():
                    raise ValueError(f"{name}: piece {number} is missing or damaged")
        if origin is not None:
            done.append((origin, size, so_far.hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in done], t) for k, t in enumerate((pa.string(), pa.int64(), pa.string()))], ["record_id", "size", "digest"])

    return pieces.select("origin", "number", "running", "piece").repartition("origin").sortWithinPartitions(
        "origin", "number").mapInArrow(follow, "record_id string, size long, digest string")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """What the archives hold of each page, with sizes and digests taken from the payloads themselves.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    Rows that were equal in page and payload are one row.  Fails if a payload
    doesn't fit the digest stored with it.
    """
    records = read_records(spark, path)
    found = F.sha2("piece", 256)
    damaged = F.raise_error(F.concat("record_id", F.lit(": payload is damaged")))
    whole = records.where("kind = 'response' and number is null").select(
        "record_id", F.octet_length("piece").cast("long").alias("size"), F.when(found == F.col("digest"), found).otherwise(damaged).alias("digest"))
    responses = whole.unionAll(_whole_payloads(records.where("number is not null"))).distinct()
    revisits = records.where("kind = 'revisit'").select("record_id", "refers_to").distinct()
    page = lambda name: F.split(name, ":")[2].try_cast("long")
    referred = revisits.join(responses.withColumnRenamed("record_id", "refers_to"), "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(page(F.col("record_id")), "size", "digest", F.lit("response"), F.lit(None).cast("long")).toDF(*columns).unionAll(
        referred.select(page(F.col("record_id")), "size", "digest", F.lit("revisit"), page(F.col("refers_to"))).toDF(*columns))

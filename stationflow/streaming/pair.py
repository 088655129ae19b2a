"""Pair weather versions with bike captures while both streams arrive.

Both streams arrive in time order, each at its own pace.  Every micro-batch
(of the union of accepted polls and snapshots) updates a small durable state:

* open polls, each with the best snapshot found so far (smallest
  (captured_at, snapshot_id) at or after the poll, within the tolerance);
* a buffer of snapshots that a future poll could still match: those not
  older than the newest poll seen, since later polls are not older;
* the newest poll and snapshot times seen (the two watermarks).

A poll is final once the snapshot watermark has passed its window
(``polled_at + tolerance``): a later snapshot cannot fall inside it.  Final
rows are emitted once, into the output partition of their batch.  State and
output are written per batch id and the state of batch ``n`` is derived only
from that of batch ``n - 1``, so a replayed batch reproduces both.  At the
end of the input ``flush`` finalises the polls still open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stationflow.operators.asof import first_at_or_after
from stationflow.streaming.common import foreach_batch, read_batch, write_batch
from stationflow.streaming.gate import gate_stream

EVENT_DDL = "kind string, id long, t timestamp, feed string"
OPEN_DDL = "poll_id long, feed string, polled_at timestamp, best_t timestamp, best_id long"
BUFFER_DDL = "snapshot_id long, captured_at timestamp"
MARKS_DDL = "poll_mark timestamp, snapshot_mark timestamp"
PAIR_DDL = "poll_id long, feed string, polled_at timestamp, snapshot_id long, captured_at timestamp"
BATCH = "batch_id"


def events(polls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One stream of accepted polls and bike snapshots."""
    p = gate_stream(polls).select(F.lit("poll").alias("kind"), F.col("poll_id").alias("id"),
                                  F.col("polled_at").alias("t"), "feed")
    s = snapshots.select(F.lit("snapshot").alias("kind"), F.col("snapshot_id").alias("id"),
                         F.col("captured_at").alias("t"), F.lit(None).cast("string").alias("feed"))
    return p.unionByName(s)


def _read(spark: SparkSession, path: str, ddl: str, batch: int) -> DataFrame:
    return read_batch(spark, path, ddl, BATCH, batch)


def _write(df: DataFrame, path: str, batch: int) -> None:
    write_batch(df, path, BATCH, batch)


def _least(a_t, a_id, b_t, b_id):
    """The smaller (time, id) pair of two, NULLs losing."""
    a = F.when(a_t.isNotNull(), F.struct(a_t.alias("t"), a_id.alias("id")))
    b = F.when(b_t.isNotNull(), F.struct(b_t.alias("t"), b_id.alias("id")))
    return F.least(a, b)


def step(spark: SparkSession, state: str, out: str, batch: DataFrame, batch_id: int,
         tolerance: dt.timedelta) -> None:
    """Advance the pairing state by one micro-batch of events."""
    prev = batch_id - 1
    open_polls = _read(spark, f"{state}/open", OPEN_DDL, prev)
    buffer = _read(spark, f"{state}/buffer", BUFFER_DDL, prev)
    marks = _read(spark, f"{state}/marks", MARKS_DDL, prev).first()
    new_polls = batch.where(F.col("kind") == "poll").select(
        F.col("id").alias("poll_id"), "feed", F.col("t").alias("polled_at"),
        F.lit(None).cast("timestamp").alias("best_t"), F.lit(None).cast("long").alias("best_id"))
    new_snaps = batch.where(F.col("kind") == "snapshot").select(
        F.col("id").alias("snapshot_id"), F.col("t").alias("captured_at"))
    seen = batch.groupBy().agg(
        F.max(F.when(F.col("kind") == "poll", F.col("t"))).alias("p"),
        F.max(F.when(F.col("kind") == "snapshot", F.col("t"))).alias("s")).first()
    poll_mark = max([m for m in [marks and marks["poll_mark"], seen["p"]] if m is not None], default=None)
    snap_mark = max([m for m in [marks and marks["snapshot_mark"], seen["s"]] if m is not None], default=None)

    candidates = buffer.unionByName(new_snaps)
    polls = open_polls.unionByName(new_polls)
    matched = first_at_or_after(polls, "poll_id", "polled_at", candidates, "snapshot_id", "captured_at", tolerance)
    best = _least(F.col("best_t"), F.col("best_id"), F.col("match_time"), F.col("match_id"))
    updated = matched.select("poll_id", "feed", "polled_at", best.alias("b")).select(
        "poll_id", "feed", "polled_at", F.col("b.t").alias("best_t"), F.col("b.id").alias("best_id")).persist()
    limit = F.col("polled_at") + F.make_dt_interval(secs=F.lit(tolerance.total_seconds()))
    closed = F.lit(False) if snap_mark is None else limit < F.lit(snap_mark).cast("timestamp")
    _write(updated.where(closed).select("poll_id", "feed", "polled_at", F.col("best_id").alias("snapshot_id"),
                                        F.col("best_t").alias("captured_at")), out, batch_id)
    _write(updated.where(~closed), f"{state}/open", batch_id)
    keep = candidates if poll_mark is None else candidates.where(
        F.col("captured_at") >= F.lit(poll_mark).cast("timestamp"))
    _write(keep, f"{state}/buffer", batch_id)
    _write(spark.createDataFrame([(poll_mark, snap_mark)], MARKS_DDL), f"{state}/marks", batch_id)
    updated.unpersist()


def start_pairing(polls: DataFrame, snapshots: DataFrame, state: str, out: str, checkpoint: str,
                  tolerance: dt.timedelta = dt.timedelta(minutes=10)) -> StreamingQuery:
    """Pair accepted weather polls with the first bike capture at or after each."""
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            step(batch.sparkSession, state, out, batch, batch_id, tolerance)
        finally:
            batch.unpersist()
    return foreach_batch(events(polls, snapshots), process, checkpoint)


def flush(spark: SparkSession, state: str, out: str) -> None:
    """End of input: finalise every poll still open with its best match.

    Flushing again, as after a crash, keeps what was finalised before.
    """
    # The marks table has exactly one row per processed batch, so it names the latest one.
    schema = StructType.fromDDL(f"{MARKS_DDL}, {BATCH} long")
    try:
        last = spark.read.schema(schema).parquet(f"{state}/marks").agg(F.max(BATCH)).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return
        raise
    if last is None:
        return
    remaining = _read(spark, f"{state}/open", OPEN_DDL, last)
    if remaining.isEmpty():
        return
    remaining.select("poll_id", "feed", "polled_at", F.col("best_id").alias("snapshot_id"),
                     F.col("best_t").alias("captured_at")) \
        .write.mode("overwrite").parquet(f"{out.rstrip('/')}/{BATCH}=flush-{last}")
    # A stream that goes on from here must not finalise them again.
    _write(spark.createDataFrame([], OPEN_DDL), f"{state}/open", last)


def read_pairs(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(StructType.fromDDL(f"{PAIR_DDL}, {BATCH} string")).parquet(out).drop(BATCH)

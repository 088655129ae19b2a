"""An always-current table of the latest snapshot per bike feed and page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators.published import current_version, publish
from stationflow.streaming.common import foreach_batch

LATEST_DDL = "feed string, page int, snapshot_id long, captured_at timestamp, updated_at string"


def latest_stream(snapshots: DataFrame) -> DataFrame:
    """Streaming aggregate: per (feed, page), the snapshot greatest in (captured_at, snapshot_id).

    The running maximum lives in the checkpointed state store, so a late
    snapshot never replaces a newer one and restarts keep the state.
    """
    best = F.max(F.struct("captured_at", "snapshot_id", "updated_at")).alias("best")
    return snapshots.groupBy("feed", "page").agg(best).select(
        "feed", "page", F.col("best.snapshot_id").alias("snapshot_id"),
        F.col("best.captured_at").alias("captured_at"), F.col("best.updated_at").alias("updated_at"))


def start_latest_snapshot(snapshots: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep ``table`` equal to the latest snapshot per key; each batch publishes the keyed table anew.

    The table has one row per (feed, page), so it stays small whatever the
    stream's volume.  Readers see the rows of the batch before until the new ones are complete.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        path = f"{table}/batch-{batch_id}"
        # Dealt out anew, so that each part of the state keeps a task of its own and few files are written.
        batch.hint("rebalance").write.mode("overwrite").parquet(path)
        publish(batch.sparkSession, table, batch_id, path)
    return foreach_batch(latest_stream(snapshots), upsert, checkpoint, output_mode="complete")


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The table as the latest finished batch left it."""
    found = current_version(spark, table)
    return spark.read.schema(LATEST_DDL).parquet(found[1]) if found else spark.createDataFrame([], LATEST_DDL)

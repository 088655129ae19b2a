"""Alerts for stations without bikes or without free docks, opened and closed while snapshots arrive.

An alert begins with the first reading that meets its condition and ends with
the station's next reading that doesn't.  After every micro-batch each station's
latest reading and open alerts are stored under the batch's id, together with
the alerts that the batch closed.  A batch starts from what the one before it
stored, so a replayed batch writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators import flatten
from stationflow.streaming.common import foreach_batch, read_batch, write_batch

BATCH = "batch_id"
# since: when the station's open alert of this kind began, if it has one.
STATE_DDL = "station_id long, kind string, at timestamp, since timestamp"
ALERT_DDL = "station_id long, kind string, started_at timestamp, ended_at timestamp"
# Each kind of alert and the staged count that is zero meanwhile.
KINDS = {"no_bikes": "available_bikes", "no_docks": "empty_docks"}


def advance(state: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Carry the stations' state on over a batch of snapshots.

    Returns one row per station, kind and reading that counts, plus one for each state row:
    station_id, kind, at, since, closed (the start of the alert that the reading ends) and last
    (whether it is the station's latest).  Readings without station, time or counts don't count,
    nor do those not later than the station's latest one.

    A station's readings of one batch pass through one task, so the trigger's size bounds them.
    """
    staged = flatten.stage_bike(snapshots, keep=("captured_at",)).dropna(subset=["station_id", "api_request_at", *KINDS.values()])
    kinds = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), (F.col(count) == 0).alias("met")) for kind, count in KINDS.items())))
    new = staged.withColumn("k", kinds).select("station_id", "k.*", F.col("api_request_at").alias("at"), F.lit(None).cast("timestamp").alias("since"),
                                               "captured_at", "snapshot_id", "available_bikes", "empty_docks")
    old = state.withColumn("met", F.col("since").isNotNull())
    of_kind = Window.partitionBy("station_id", "kind")
    # State rows have no capture time, so they come first.
    arrival = of_kind.orderBy("captured_at", "snapshot_id", F.desc("available_bikes"), "empty_docks")
    latest = F.max("at").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    rows = old.unionByName(new, allowMissingColumns=True).withColumn("latest", latest).where("latest is null or at > latest")

    in_time = of_kind.orderBy("at")
    opened = F.when(F.col("met") & ~F.coalesce(F.col("met_before"), F.lit(False)), F.coalesce("since", "at"))
    return (rows.withColumn("met_before", F.lag("met").over(in_time))
            .withColumn("begun", F.last(opened, ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
            .select("station_id", "kind", "at", F.when(F.col("met"), F.col("begun")).alias("since"),
                    F.when(~F.col("met") & F.col("met_before"), F.col("begun")).alias("closed"),
                    F.lead("at").over(in_time).isNull().alias("last")))


def start_station_alerts(snapshots: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep the alerts of ``table`` up to date with a stream of bike snapshots in capture order."""
    def process(batch: DataFrame, batch_id: int) -> None:
        before = read_batch(batch.sparkSession, f"{table}/stations", STATE_DDL, BATCH, batch_id - 1)
        # Stored once, as both outputs come from it.
        write_batch(advance(before, batch), f"{table}/readings", BATCH, batch_id)
        rows = read_batch(batch.sparkSession, f"{table}/readings", f"{STATE_DDL}, closed timestamp, last boolean", BATCH, batch_id)
        write_batch(rows.where("closed is not null").select("station_id", "kind", F.col("closed").alias("started_at"), F.col("at").alias("ended_at")),
                    f"{table}/closed", BATCH, batch_id)
        write_batch(rows.where("last").select("station_id", "kind", "at", "since"), f"{table}/stations", BATCH, batch_id)
    return foreach_batch(snapshots, process, checkpoint)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """All alerts after the latest finished batch: station_id, kind, started_at and ended_at, NULL while open."""
    stations = spark.read.schema(f"{STATE_DDL}, {BATCH} long").parquet(f"{table}/stations")
    latest = stations.agg(F.max(BATCH)).first()[0]
    still = stations.where((F.col(BATCH) == latest) & F.col("since").isNotNull()).select(
        "station_id", "kind", F.col("since").alias("started_at"), F.lit(None).cast("timestamp").alias("ended_at"))
    closed = spark.read.schema(f"{ALERT_DDL}, {BATCH} long").parquet(f"{table}/closed").where(F.col(BATCH) <= latest).drop(BATCH)
    return closed.unionByName(still)

"""Analytics over the marts: what the star schema is built to answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import local_date, parse_offset_instant, to_long
from stationflow.operators import flatten
from stationflow.functions.times import LOCAL_OFFSET_HOURS
from stationflow.operators.scan import running_extreme
from stationflow.plans.inputs import Inputs


def local_hour(ts) -> F.Column:
    """Hour of day (0-23) of an instant in the feeds' local zone, independent of the session zone."""
    micros = F.unix_micros(ts) + F.lit(LOCAL_OFFSET_HOURS * 3_600_000_000)
    return F.pmod(F.floor(micros / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def station_availability_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability per station, local day and local hour.

    Readings are distinct (station_id, api_request_at) pairs, so a response
    stored twice counts once.  Columns: station_id, day, hour, readings,
    avg_available_bikes, avg_empty_docks, min_available_bikes, empty_share
    (readings with no bike) and full_share (readings with no free dock).
    """
    stg = Inputs(spark, data_dir).stg_bike.where(F.col("station_id").isNotNull() & F.col("api_request_at").isNotNull())
    # Of differing captures of one instant, the one with fewer bikes counts.
    readings = stg.groupBy("station_id", "api_request_at").agg(
        F.min(F.struct("available_bikes", "empty_docks")).alias("r")).select("station_id", "api_request_at", "r.*")
    t = F.col("api_request_at")
    return (readings.groupBy("station_id", local_date(t).alias("day"), local_hour(t).alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("available_bikes").alias("avg_available_bikes"),
                 F.avg("empty_docks").alias("avg_empty_docks"),
                 F.min("available_bikes").alias("min_available_bikes"),
                 F.avg(F.when(F.col("available_bikes") == 0, 1.0).otherwise(0.0)).alias("empty_share"),
                 F.avg(F.when(F.col("empty_docks") == 0, 1.0).otherwise(0.0)).alias("full_share")))


def weather_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How old each accepted weather version is when captured, per feed and local capture day.

    The version is the feed's publication time; its age is polled_at minus
    that time, in seconds.  Versions that are not ISO times are left out of
    the age columns but still counted.  Columns: feed, day, versions,
    timed_versions, avg_age_seconds, max_age_seconds.
    """
    acc = Inputs(spark, data_dir).accepted
    sent = parse_offset_instant(F.col("version"))
    age = (F.unix_micros(F.col("polled_at")) - F.unix_micros(sent)) / F.lit(1_000_000)
    return (acc.groupBy("feed", local_date(F.col("polled_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("versions"), F.count(sent).alias("timed_versions"),
                 F.avg(age).alias("avg_age_seconds"), F.max(age).alias("max_age_seconds")))


def station_outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a bike station reported itself inactive (is_active = 0).

    Readings are distinct (station_id, api_request_at) pairs in time order; an
    outage is a maximal run of consecutive inactive readings.  Columns:
    station_id, outage_start and outage_end (first and last inactive reading),
    readings (inactive readings in the run), last_active_at (the active reading
    before it, NULL if none) and resumed_at (the next active reading, NULL while
    the station is still out).

    Runs are found with ordered scans per station (the last active reading
    before, and the first after, each inactive one), not with a window over a
    whole station, so a station with very many readings is still spread out.
    """
    stg = Inputs(spark, data_dir).stg_bike.where(
        F.col("station_id").isNotNull() & F.col("api_request_at").isNotNull() & F.col("is_active").isNotNull())
    readings = stg.groupBy("station_id", "api_request_at").agg(F.min("is_active").alias("is_active"))
    active_time = F.when(F.col("is_active") != 0, F.col("api_request_at"))
    before = running_extreme(readings, active_time, "last_active_at", order_cols=["api_request_at"],
                             group_cols=["station_id"], agg="max", direction="before")
    both = running_extreme(before, active_time, "resumed_at", order_cols=["api_request_at"],
                           group_cols=["station_id"], agg="min", direction="after")
    out = both.where(F.col("is_active") == 0)
    return (out.groupBy("station_id", "last_active_at")
            .agg(F.min("api_request_at").alias("outage_start"), F.max("api_request_at").alias("outage_end"),
                 F.count(F.lit(1)).alias("readings"), F.min("resumed_at").alias("resumed_at"))
            .select("station_id", "outage_start", "outage_end", "readings", "last_active_at", "resumed_at"))


def station_absence_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of a feed's responses in which a bike station is missing altogether.

    A feed (and page) is observed by its responses that list at least one
    station, in (captured_at, snapshot_id) order.  After each appearance of a
    station, if the feed's next response does not list it, the station is
    absent from that response until its next appearance (``returned_at``), or
    to the feed's last response when it never returns (``returned_at`` NULL).
    Columns: feed, page, station_id, last_seen_at, absent_from, absent_to,
    returned_at (all capture times).

    Everything is computed with ordered scans (the feed's next response, the
    station's next appearance) and joins on snapshot ids; no station is paired
    with every response of its feed.
    """
    inp = Inputs(spark, data_dir)
    snaps = inp.snapshots.where(F.size(F.col("retVal")) > 0).select("snapshot_id", "feed", "page", "captured_at")
    me = F.struct(F.col("captured_at").alias("t"), F.col("snapshot_id").alias("id"))
    order = ["captured_at", "snapshot_id"]
    feed_seq = running_extreme(snaps, me, "next_snap", order_cols=order, group_cols=["feed", "page"],
                               agg="min", direction="after")
    feed_seq = running_extreme(feed_seq, me, "prev_snap", order_cols=order, group_cols=["feed", "page"],
                               agg="max", direction="before")
    last_of_feed = snaps.groupBy("feed", "page").agg(F.max("captured_at").alias("feed_last")) \
        .toDF("_last_feed", "_last_page", "feed_last")

    seen = flatten.bike_station_rows(inp.snapshots, leaves=[("sno", "sno")]) \
        .select("snapshot_id", to_long(F.col("sno")).alias("station_id")) \
        .where(F.col("station_id").isNotNull()).distinct()
    appearances = seen.join(feed_seq.select("snapshot_id", "feed", "page", "captured_at", "next_snap"), "snapshot_id")
    appearances = running_extreme(appearances, me, "next_seen", order_cols=order,
                                  group_cols=["feed", "page", "station_id"], agg="min", direction="after")
    gaps = appearances.where(F.col("next_snap").isNotNull() & (
        F.col("next_seen").isNull() | (F.col("next_snap") < F.col("next_seen"))))
    returns = feed_seq.select(F.col("snapshot_id").alias("_return_id"), F.col("prev_snap.t").alias("_before_return"))
    gaps = gaps.join(returns, F.col("next_seen.id") == F.col("_return_id"), "left") \
        .join(last_of_feed, [F.col("feed").eqNullSafe(F.col("_last_feed")),
                             F.col("page").eqNullSafe(F.col("_last_page"))], "left")
    return gaps.select(
        "feed", "page", "station_id", F.col("captured_at").alias("last_seen_at"),
        F.col("next_snap.t").alias("absent_from"),
        F.coalesce(F.col("_before_return"), F.col("feed_last")).alias("absent_to"),
        F.col("next_seen.t").alias("returned_at"))


STATION_ATTRIBUTES = ["station_name", "district", "address", "latitude", "longitude"]


def station_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of a bike station's reported attributes, in time order.

    Readings are distinct (station_id, api_request_at); where one instant
    carries two versions, the smaller one is kept.  A reading is a change when
    its name, district, address or coordinates differ from the station's
    previous reading (NULLs compare equal), or when it is the station's first.
    Columns: station_id, changed_at, the five attributes, previous_at (the
    previous reading, NULL for the first).  This is the change log from which
    a slowly changing station dimension is maintained.

    The previous reading is an ordered scan per station (the greatest
    (time, attributes) before each reading), so no window covers a whole
    station.
    """
    stg = Inputs(spark, data_dir).stg_bike.where(F.col("station_id").isNotNull() & F.col("api_request_at").isNotNull())
    attrs = F.struct(*STATION_ATTRIBUTES)
    readings = stg.groupBy("station_id", "api_request_at").agg(F.min(attrs).alias("a"))
    me = F.struct(F.col("api_request_at").alias("t"), F.col("a").alias("a"))
    prev = running_extreme(readings, me, "prev", order_cols=["api_request_at"], group_cols=["station_id"],
                           agg="max", direction="before")
    changed = prev.where(F.col("prev").isNull() | ~F.col("prev.a").eqNullSafe(F.col("a")))
    return changed.select("station_id", F.col("api_request_at").alias("changed_at"),
                          *[F.col(f"a.{c}").alias(c) for c in STATION_ATTRIBUTES],
                          F.col("prev.t").alias("previous_at"))


def station_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A slowly changing bike station dimension: one row per attribute version.

    Built from ``station_status_changes``: each change opens a version
    (``valid_from``) that lasts until the station's next change (``valid_to``,
    exclusive; NULL for the current version, flagged by ``is_current``).
    Columns: station_id, the five attributes, valid_from, valid_to, is_current.
    """
    changes = station_status_changes(spark, data_dir)
    nxt = running_extreme(changes, F.col("changed_at"), "valid_to", order_cols=["changed_at"],
                          group_cols=["station_id"], agg="min", direction="after")
    return nxt.select("station_id", *STATION_ATTRIBUTES, F.col("changed_at").alias("valid_from"), "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))

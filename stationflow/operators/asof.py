"""Forward as-of pairing: match each event with the first later capture.

For every left row at time ``t`` the result holds the right row with the
smallest (time, id) such that time >= t, or NULL when there is none within
``tolerance``.  Both sides are unioned into one time-ordered stream and a
suffix minimum over the right rows is taken with ``running_extreme``, so
no pairs are generated and no group has to fit in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.scan import running_extreme


def first_at_or_after(left: DataFrame, left_id: str, left_time: str,
                      right: DataFrame, right_id: str, right_time: str,
                      tolerance: dt.timedelta | None = None, buckets: int | None = None) -> DataFrame:
    """Left rows (all columns) plus ``match_id`` and ``match_time`` of the first right row at or after."""
    events = left.select(F.col(left_time).alias("_t"), F.lit(0).alias("_side"),
                         F.col(left_id).cast("long").alias("_id"),
                         F.lit(None).cast("struct<t: timestamp, id: long>").alias("_v"))
    captures = right.where(F.col(right_time).isNotNull()).select(
        F.col(right_time).alias("_t"), F.lit(1).alias("_side"), F.col(right_id).cast("long").alias("_id"),
        F.struct(F.col(right_time).alias("t"), F.col(right_id).cast("long").alias("id")).alias("_v"))
    # At equal times, events sort before captures, so "after" includes equal instants.
    merged = events.unionByName(captures)
    scanned = running_extreme(merged, "_v", "_next", order_cols=["_t", "_side", "_id"],
                              agg="min", direction="after", buckets=buckets)
    found = scanned.where(F.col("_side") == 0).select(F.col("_id").alias("_lid"), F.col("_next"))
    within = F.col("_next").isNotNull() & F.col(left_time).isNotNull()
    if tolerance is not None:
        limit = F.col(left_time) + F.make_dt_interval(secs=F.lit(tolerance.total_seconds()))
        within = within & (F.col("_next.t") <= limit)
    joined = left.join(found, F.col(left_id) == F.col("_lid"), "left")
    return joined.select(*left.columns,
                         F.when(within, F.col("_next.id")).alias("match_id"),
                         F.when(within, F.col("_next.t")).alias("match_time"))


def latest_at_or_before(asked: DataFrame, known: DataFrame, key: str, time: str) -> DataFrame:
    """For every distinct (key, time) of ``asked``, the latest row of ``known`` with that key at or before the time.

    ``known`` has one row per key and time.  Returns key, time and ``latest``, a struct of
    ``known``'s time and other columns, NULL where there is none.  Rows without key or time are
    left out.  Keys of any size are spread over many tasks.
    """
    timed = lambda df: df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    values = F.struct(time, *(c for c in known.columns if c not in (key, time)))
    rows = timed(known).select(key, time, F.lit(0).alias("_asks"), values.alias("_row"))
    questions = timed(asked).select(key, time).distinct().select(key, time, F.lit(1).alias("_asks"), F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"))
    # At equal times known rows sort first, so "before" includes equal instants.
    found = running_extreme(rows.unionByName(questions), "_row", "latest", order_cols=[time, "_asks"], group_cols=[key], agg="max", direction="before")
    return found.where("_asks = 1").select(key, time, "latest")

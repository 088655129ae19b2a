"""Ordered running aggregates without one task per key.

``running_extreme`` gives every row the maximum (or minimum) of a value over
all earlier (or later) rows of its group in a total order.  A plain window
``partitionBy(group).orderBy(order)`` sends a whole group to one task, and
the groups here are few and skewed (a handful of feeds, or no grouping at
all).  Instead the rows are range-partitioned on (group, order) into
balanced, contiguous buckets:

1. within a bucket, a window gives the extreme over earlier rows of the
   same bucket;
2. one summary row per (bucket, group) holds the bucket's extreme, and a
   window over the summary (one row per bucket, so small) gives the extreme
   of all earlier buckets;
3. the two are joined back and combined.

Every shuffle is of balanced buckets, so a group holding a third of all rows
is spread over many tasks.  Callers pass narrow rows (keys, order and value
columns); the bucketed rows are checkpointed once, so the call runs a job.  The summary has one row per bucket and group
present in it, which is bounded by the bucket count and the number of group
boundaries, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.session import ensure_checkpoint_dir

_BUCKET = "_scan_bucket"
_INNER = "_scan_inner"
_OUTER = "_scan_outer"
_SUMMARY = "_scan_summary"


def _ordered(cols: Sequence[str], direction: str) -> list[Column]:
    """The order in which the wanted rows come first.

    Looking at later rows reverses the order instead of the frame: Spark keeps
    a running result for frames that start at the first row, but computes ones
    that end at the last row anew for each row.
    """
    if direction == "before":
        return [F.col(c).asc_nulls_first() for c in cols]
    if direction == "after":
        return [F.col(c).desc_nulls_last() for c in cols]
    raise ValueError(f"direction must be 'before' or 'after', not {direction!r}")


def running_extreme(df: DataFrame, value: Column | str, out: str, order_cols: Sequence[str],
                    group_cols: Sequence[str] = (), agg: str = "max", direction: str = "before",
                    buckets: int | None = None) -> DataFrame:
    """Add ``out``: the ``agg`` ('max' or 'min') of ``value`` over the rows strictly before
    (or after) each row within its group, ordered by ``order_cols`` (which must be a total
    order within a group).  NULL values are ignored; no qualifying row gives NULL.
    """
    if agg not in ("max", "min"):
        raise ValueError("agg must be 'max' or 'min'")
    fn = F.max if agg == "max" else F.min
    combine = F.greatest if agg == "max" else F.least
    value_col = F.col(value) if isinstance(value, str) else value
    spark = df.sparkSession
    n = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    earlier = (Window.unboundedPreceding, -1)
    groups = list(group_cols)
    order = list(order_cols)

    # Bucket ids come from sampled range bounds.  Both uses below must see the
    # same ids, so the bucketed (narrow) rows are materialised once with a
    # reliable checkpoint instead of being planned, and sampled, twice.
    ensure_checkpoint_dir(spark)
    ranged = (df.withColumn("_scan_value", value_col)
              .repartitionByRange(n, *groups, *order)
              .withColumn(_BUCKET, F.spark_partition_id())
              .checkpoint(eager=True))

    inner_w = Window.partitionBy(_BUCKET, *groups).orderBy(*_ordered(order, direction)).rowsBetween(*earlier)
    with_inner = ranged.withColumn(_INNER, fn("_scan_value").over(inner_w))

    summary_groups = [f"_scan_group{i}" for i in range(len(groups))]
    summary = (with_inner.groupBy(_BUCKET, *groups).agg(fn("_scan_value").alias(_SUMMARY))
               .toDF("_scan_sbucket", *summary_groups, _SUMMARY))
    outer_base = Window.partitionBy(*summary_groups) if groups else Window
    outer_w = outer_base.orderBy(*_ordered(["_scan_sbucket"], direction)).rowsBetween(*earlier)
    summary = summary.select("_scan_sbucket", *summary_groups, fn(_SUMMARY).over(outer_w).alias(_OUTER))

    cond = [F.col(_BUCKET) == F.col("_scan_sbucket")] + \
        [F.col(g).eqNullSafe(F.col(s)) for g, s in zip(groups, summary_groups)]
    joined = with_inner.join(summary, on=cond, how="left")
    result = joined.select(*df.columns, combine(F.col(_INNER), F.col(_OUTER)).alias(out))
    return result

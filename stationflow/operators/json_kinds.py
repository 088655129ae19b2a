"""Which JSON value kinds each field of a set of JSON records carries.

Records are parsed into Spark variants and walked one nesting level per
step by exploding each object's fields and each array's elements: objects yield their fields ('a.b'), arrays
their elements ('a[]').  Scalars and nulls are emitted with their kind.  The
walk stops when no object or array is left, so any depth is handled; each
level is a plain distributed explode, and every record is walked whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import variant_kind
from stationflow.session import ensure_checkpoint_dir

_LEAF_KINDS = ("boolean", "null", "number", "string")


def leaf_kinds(records: DataFrame, record_col: str, keys: Sequence[str]) -> DataFrame:
    """(keys..., field_path, kinds): distinct sorted kinds seen at each scalar leaf path.

    Keys group the report (for example a capture date).  Absent keys add
    nothing; objects and arrays get no row of their own.
    """
    keys = list(keys)
    frontier = records.select(*keys, F.lit("").alias("path"),
                              F.parse_json(F.col(record_col)).alias("v"))
    leaves: DataFrame | None = None
    persisted: list[DataFrame] = []
    while True:
        level = frontier.withColumn("kind", variant_kind(F.col("v"))).persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(level)
        found = level.where(F.col("kind").isin(*_LEAF_KINDS)) \
            .select(*keys, F.col("path").alias("field_path"), "kind").distinct()
        leaves = found if leaves is None else leaves.unionByName(found)
        nested = level.where(F.col("kind").isin("object", "array"))
        if nested.isEmpty():
            break
        entries = F.when(
            F.col("kind") == "object",
            F.transform(F.map_entries(F.try_variant_get(F.col("v"), "$", "map<string, variant>")),
                        lambda e: F.struct(e["key"].alias("key"), e["value"].alias("child"))),
        ).otherwise(
            F.transform(F.try_variant_get(F.col("v"), "$", "array<variant>"),
                        lambda x: F.struct(F.lit(None).cast("string").alias("key"), x.alias("child"))))
        exploded = nested.select(*keys, "path", "kind", F.explode(entries).alias("e"))
        child_path = F.when(F.col("kind") == "array", F.concat(F.col("path"), F.lit("[]"))) \
            .otherwise(F.when(F.col("path") == "", F.col("e.key"))
                       .otherwise(F.concat(F.col("path"), F.lit("."), F.col("e.key"))))
        frontier = exploded.select(*keys, child_path.alias("path"), F.col("e.child").alias("v"))
    report = leaves.groupBy(*keys, "field_path").agg(F.array_sort(F.collect_set("kind")).alias("kinds"))
    # The report is small (one row per key and path); store it reliably so the
    # cached levels can be released.
    ensure_checkpoint_dir(records.sparkSession)
    report = report.checkpoint(eager=True)
    for level in persisted:
        level.unpersist()
    return report

"""Latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per key (NULL keys form their own group): the row greatest in ``order``.

    ``max_by`` over a struct aggregates partially in each task, so a key
    holding most rows never lands whole in one task.
    """
    best = F.max_by(F.struct(*keep), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep])

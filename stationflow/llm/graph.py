"""Connected components of links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.tables import stored


def _to_smallest(links: DataFrame, *, upward: bool) -> DataFrame:
    """Hang each node's neighbours on its smallest one: the larger ones (upward) or the smaller ones.

    ``links`` has rows (a, b) with a > b.  Either step keeps the components.
    """
    if upward:
        links = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    near = links.join(least, "a")
    if upward:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    else:
        moved = near.select(F.explode(F.array(
            F.struct(F.col("a").alias("a"), F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link")).select("link.*")
    return moved.where("a > b").distinct()


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """Each linked id with the smallest id of its component.

    ``links``: two long columns; direction, repeats and self-links don't matter.
    Returns (id, component); ids without a link to another id are absent.
    Alternates the two star steps until every id hangs on its smallest one,
    which takes a number of rounds logarithmic in the longest chain.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    seen = None
    while True:
        links = stored(_to_smallest(_to_smallest(links, upward=True), upward=False), name)
        # A round that changes nothing leaves the same links, so the same count and sums.
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
                links.select("b", "b").toDF("id", "component").distinct())
        seen = now

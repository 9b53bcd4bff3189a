"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.tables import stored


def _nearest_to_minimum(links: DataFrame) -> DataFrame:
    """Columns ``a, b`` and the smallest neighbour ``low`` of ``a``; aggregates before the join, so a hub costs one row per task."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Root of every linked node: ``node, root`` with the smallest node of its component as root.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links don't matter, rows with a null don't count. Each round links the
    larger neighbours of every node, then its smaller ones, to the smallest
    neighbour, so that components shrink to stars in about log(size) rounds.
    """
    a, b = links.columns[:2]
    current = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    state = None
    for _ in range(max_rounds):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_nearest_to_minimum(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).where("a > b").distinct())
        near = _nearest_to_minimum(large)
        small = near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(near.select("a", F.col("low").alias("b")))
        current = stored(small.where("a > b").distinct(), "links")
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        state = seen
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")

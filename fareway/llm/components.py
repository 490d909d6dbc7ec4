"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.frames import settled


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself: `u`, `low`."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the node's smallest neighbour."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    moved = both.join(_nearest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.where("u != v").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of them."""
    lows = _nearest(links)
    moved = links.join(lows, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    own = lows.select("u", F.col("low").alias("v"))
    return moved.union(own).where("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`node`, `root` for every node of the undirected links `u`, `v` (long, not null).

    `root` is the smallest node that can be reached; a root has its own row.
    The links shrink towards stars, in a number of steps that grows with the
    logarithm of the longest chain; each step is kept in the shared checkpoint
    folder, and only a count and a checksum come to the driver.
    """
    larger, smaller = F.greatest("u", "v"), F.least("u", "v")
    stars = settled(links.where("u != v").select(larger.alias("u"), smaller.alias("v")).distinct())
    seal = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seal:
            break
        seal = state
        stars = settled(_small_star(_large_star(stars)))
    members = stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return members.union(stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())

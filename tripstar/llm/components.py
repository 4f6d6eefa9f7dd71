"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it can reach, for every
    node that has a smaller one in its component.

    ``links`` has the columns ``a`` and ``b``. Each round first ties all larger
    neighbours of a node to its smallest neighbour, then the node and its smaller
    neighbours (large-star and small-star). Paths shorten until each component
    is a star. The steps are joins and minima, so no node's neighbours have to
    meet in one task.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges, before = stored(ordered.distinct(), "links"), None
    while (now := state(edges)) != before:
        before = now
        both = edges.union(edges.select("low", "high"))
        lowest = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("lowest"))
        larger = both.join(lowest, "high").where("low > high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        larger = larger.distinct()
        lowest = larger.groupBy("high").agg(F.min("low").alias("lowest"))
        smaller = larger.join(lowest, "high").where("low > lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        edges = stored(smaller.union(lowest).distinct(), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def state(edges: DataFrame) -> tuple:
    """A digest of a set of links that tells whether a round changed it."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

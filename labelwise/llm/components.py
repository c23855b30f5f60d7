"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.session import materialise


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node either hangs on one smaller node or has only larger ones hanging on it."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("low", F.lit(0), F.lit(1))
    )
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where("up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to over any number of steps.

    ``links`` has columns ``a`` and ``b`` of one orderable type; repeated links,
    both directions and self-links are fine.  Nodes without a link to another
    node do not appear.  Each round hangs every node's larger neighbours, then
    its smaller ones, on the smallest neighbour; long chains shrink by a
    constant factor, and a node with any number of links is never gathered in
    one task.  Rounds are written to the checkpoint folder and end as soon as every
    node hangs on the smallest one of its component.
    """
    edges = materialise(
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    while not _all_stars(edges):
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(edges.select("low", "high"))
        nearest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        larger = both.where("v > u").join(nearest, "u").select(F.col("v").alias("high"), F.col("m").alias("low"))
        larger = larger.distinct()
        lowest = larger.groupBy("high").agg(F.min("low").alias("m"))
        joined = larger.join(lowest, "high")
        smaller = joined.select(F.col("low").alias("high"), F.col("m").alias("low")).where("high != low")
        edges = materialise(smaller.union(lowest.select("high", F.col("m").alias("low"))).distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())

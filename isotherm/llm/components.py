"""Connected components of a set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.storage import stored


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one edge only, which leads to a node without such an edge."""
    ends = edges.select(F.col("node").alias("x"), F.lit(1).alias("up")).union(edges.select("component", F.lit(0)))
    return ends.groupBy("x").agg(F.sum("up").alias("up"), F.min("up").alias("least")).where("up > 1 or up > least").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node per node of ``links(a, b)``: ``node`` and ``component``, without the smallest nodes themselves.

    Alternates two steps until every node is linked with the smallest one
    alone: every node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows.  Each step needs one sum and one join per
    node, so a node with very many links is no burden to a single task.
    """
    high, low = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    edges = stored(links.where("a != b").select(high, low).distinct())
    while not _settled(edges):
        both = edges.select(F.col("node").alias("x"), F.col("component").alias("y")).union(edges.select("component", "node"))
        least = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("component"))
        edges = both.where("y > x").join(least, "x").select(F.col("y").alias("node"), "component").distinct()
        edges = stored(edges)
        least = edges.groupBy("node").agg(F.min("component").alias("least"))
        moved = edges.join(least, "node").where("component != least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        edges = stored(moved.union(least.select("node", "least")).distinct())
    return edges

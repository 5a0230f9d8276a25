"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.support import durable, spread_lookup


def _toward_least(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with the least of u and its partners as ``least``; u may have any number of partners."""
    least = links.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return spread_lookup(links, least, ["u"], F.xxhash64("v"), "inner")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node in ``edges`` (u, v: longs); the root is the least node of its component.

    Alternates two steps until nothing changes: link a node's larger partners
    to its least partner, then its smaller ones. The rounds grow with the
    logarithm of the longest chain, and each works on a durable table.
    """
    edges = durable(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _toward_least(large)
        small = small.select(F.col("v").alias("u"), F.col("least").alias("v")).union(small.select("u", F.col("least").alias("v")))
        edges = durable(small.where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
        seen = now

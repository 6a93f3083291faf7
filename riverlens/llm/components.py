"""Connected components of a graph held in DataFrames, by alternating star operations.

Each step reattaches every node to the smallest node it can see, first over its
larger neighbours and then over its smaller ones, until the edges form stars.
Only aggregates and joins are used, so a node with very many neighbours is
never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverlens.session import materialize


def _star(pairs: DataFrame, keep: str) -> DataFrame:
    """Connect each node's neighbours that ``keep`` selects, and itself, to the smallest of them."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    linked = pairs.join(smallest, "u").filter(keep).select(F.col("v").alias("a"), F.col("low").alias("b"))
    return linked, smallest.select(F.col("u").alias("a"), F.col("low").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """Columns node and root for every node of ``edges`` (longs a, b); root is the component's smallest node."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a")).filter("u != v")
    links = materialize(both.filter("u > v").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        larger, _ = _star(links.union(links.select("v", "u")), "v > u")
        down = larger.filter("a != b").distinct().select(F.col("a").alias("u"), F.col("b").alias("v"))
        smaller, own = _star(down, "true")
        links = materialize(smaller.union(own).filter("a != b").distinct().select(F.col("a").alias("u"), F.col("b").alias("v")))
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(links.select("v", "v").distinct())

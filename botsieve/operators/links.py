"""Groups of things that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.sources.staged import saved


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (columns ``a`` and ``b``): one row (``node``, ``component``) per linked node.

    ``component`` is the smallest node reachable. Alternates large-star and
    small-star steps until every node is linked to the smallest one only: each links the neighbours of a
    node to the smallest of them, which takes a number of steps that grows with
    the logarithm of the longest chain. Every step is an aggregate with map-side
    combining and a join whose hot keys adaptive execution can split, and is
    stored before the next one begins.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "lowest")
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = saved(large.where("a <> b").distinct(), "links")
        lowest = saved(large.groupBy("a").agg(F.min("b").alias("m")), "lowest")
        small = large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(small.union(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
        ends = edges.select("b").distinct()
        if edges.groupBy("a").count().where("count > 1").isEmpty() and ends.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(ends.select("b", "b"))

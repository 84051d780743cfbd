"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlog.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that links reach) for every node of ``edges`` (columns a, b).

    Each turn links the neighbours of every node to their smallest one, larger neighbours first and
    then smaller ones, until only stars around the smallest nodes are left.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                       .union(least).distinct(), "component_edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now

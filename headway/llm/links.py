"""Groups of linked items: the smallest item that each one reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.shared import checkpointed


def components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """`node` and `root`, the smallest node that it reaches, for every node of `links` but the roots.

    Each pass links every node's larger neighbours, then its smaller ones, to the smallest of them, until
    nothing changes; the number of passes grows with the logarithm of the longest path. Both steps join the
    links with one aggregated row per node, so that a node with many links is never gathered in one place.
    Links to null or to itself are ignored. Each pass is checkpointed, to cut its lineage.
    """
    ends = F.least(first, second).alias("low"), F.greatest(first, second).alias("high")
    edges = checkpointed(links.where(F.col(first) != F.col(second)).select(*ends).distinct())
    while True:
        both = edges.union(edges.select("high", "low")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("least"))
        smallest = smallest.select("node", F.least("node", "least").alias("least"))
        outward = both.where("other > node").join(smallest, "node").select(F.col("least").alias("low"), F.col("other").alias("high")).distinct()
        least = outward.groupBy("high").agg(F.min("low").alias("least"))
        inward = outward.join(least, "high").select("least", F.explode(F.array_distinct(F.array("low", "high"))).alias("high"))
        new = checkpointed(inward.where("least != high").distinct().toDF("low", "high"))
        if new.exceptAll(edges).isEmpty() and edges.exceptAll(new).isEmpty():
            return new.select(F.col("high").alias("node"), F.col("low").alias("root"))
        edges = new

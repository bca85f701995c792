"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigscope.llm.batches import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (a, b).

    Each pass points nodes at the smallest neighbour seen, first across larger, then
    across smaller neighbours, until every component is a star around its smallest
    node.  Only minima are aggregated, so a node with very many links never gathers
    them; passes are written to shared storage and grow with the logarithm of the
    longest chain.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-links")
    before = state(edges)
    while before[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(lowest, "a")
        smaller = joined.select("a", F.col("low").alias("b")).unionAll(joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = written(smaller.distinct(), "component-links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def state(edges: DataFrame) -> tuple:
    """Count and order-free checksum that tell whether a pass changed anything."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

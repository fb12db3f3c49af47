"""Connected components of a graph of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborstats.llm.common import checkpointed


def _star(links: DataFrame) -> DataFrame:
    """Each neighbour ``b`` of ``a``, with the smallest node ``low`` around ``a``.

    The smallest nodes are dealt out anew before the join: only then can Spark
    split the links of a node that has very many.
    """
    low = (links.groupBy("a").agg(F.min("b").alias("low"))
           .select(F.col("a").alias("_a"), F.least("a", "low").alias("low"))
           .repartition(F.xxhash64("_a")))
    return links.join(low, links["a"] == low["_a"]).select("a", "b", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (``a``, ``b``), its ``component``: the smallest node it reaches.

    Larger neighbours, then smaller ones, are linked to the smallest node
    around each node, until the links no longer change and every node points
    to the root of a star.  Components that are one node and no link do not appear.
    """
    links = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_star(both).where("b > a AND b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        small = _star(large)
        links = checkpointed(
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(small.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now

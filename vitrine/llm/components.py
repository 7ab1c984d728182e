"""Connected components of links between documents, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the links (a, b).

    Rounds of two steps hang each node's larger neighbours, then its smaller
    ones, on the smallest it knows, until every component is a star around its
    smallest node. A node's links are only reduced to their minimum, never
    collected, so large components need no large task.
    """
    def reduced(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("least"))

    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = (both.join(reduced(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct())
        least = reduced(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
        links = stored(small.union(least.select("a", "least")).distinct(), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct())

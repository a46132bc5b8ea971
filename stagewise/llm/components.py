"""Connected components of a graph that lives in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.shared import checkpointed


def _linked_to_lowest(links: DataFrame, keep) -> DataFrame:
    """Move links ``(a, b)`` of each ``a`` to the lowest node around it; ``keep`` says which links move.

    The lowest node comes from an aggregation that is combined before the shuffle, and reaches the links by a
    join, so a node with very many links is never gathered in one place.
    """
    lowest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return links.where(keep).join(lowest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Map nodes of ``links(a, b)`` to the smallest node they are connected with: ``(node, component)``.

    Nodes are longs. Only nodes other than the smallest of their component are returned. Links may repeat, go
    either way or join a node to itself; links with a null end are ignored. Each round hangs the larger
    neighbours of every node, then the smaller ones, below the lowest neighbour, until nothing changes; the
    number of rounds grows with the logarithm of the longest chain.
    """
    links = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        both = links.union(links.select("b", "a"))
        large = _linked_to_lowest(both, F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        moved = _linked_to_lowest(large, F.lit(True))
        links = checkpointed(
            moved.select("a", F.col("low").alias("b")).union(moved.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .where("a <> b").distinct())

"""Connected components of an undirected graph, as joins over its edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.llm.storage import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each ``high`` with the smallest ``low`` it is linked to.

    Aggregated before the join, so a node with very many links is never gathered in one task.
    """
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; the root is the smallest node reachable.

    Alternates two steps until the edges no longer change: each node links its larger
    neighbours to its smallest one, then its smaller neighbours to the smallest of them.
    Every step keeps components whole, and they end as stars around their smallest node.
    The number of rounds grows with the logarithm of the longest chain.  Self-links and
    null ends are ignored; an empty table gives no rows.
    """
    current = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links"
    )
    state = _digest(current)
    while state[0]:
        both = current.union(current.select(F.col("low").alias("high"), F.col("high").alias("low")))
        larger = (
            both.join(_to_smallest(both), "high")
            .where("low > high")
            .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
            .distinct()
        )
        smallest = _to_smallest(larger)
        current = stored(
            larger.join(smallest, "high")
            .where("low <> least")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(smallest.select("high", F.col("least").alias("low")))
            .distinct(),
            "links",
        )
        before, state = state, _digest(current)
        if state == before:
            break
    roots = current.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.union(current.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum of an edge table."""
    h = F.xxhash64("high", "low")
    row = edges.agg(F.count("*"), F.sum(F.shiftright(h, 20)), F.bit_xor(h)).first()
    return tuple(row)

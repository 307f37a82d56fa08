"""Connected components of a large undirected graph, as joins and aggregations.

Every round rewires the edges twice: first each node hands its larger
neighbours to the smallest node it knows, then each node hands its smaller
neighbours to the smallest of them. Both steps keep the components as they are
and pull each one towards a star around its smallest node, so the number of
rounds grows with the logarithm of the graph's size, also on long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.sources.storage import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hand_larger_on(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node among the node and its neighbours."""
    pairs = _both_ways(edges)
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return (
        pairs.join(least, "a")
        .where("b > a")
        .select(F.col("least").alias("a"), "b")
        .where("a < b")
        .distinct()
    )


def _hand_smaller_on(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these neighbours."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    moved = edges.join(least, "b").select(F.col("least").alias("a"), F.col("a").alias("b")).where("a < b")
    return moved.union(least.select(F.col("least").alias("a"), "b")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``).

    ``component`` is the smallest node that can be reached, so the result does
    not depend on the order or partitioning of the edges. Loops (a = b) and
    repeated edges change nothing; an edge with a null end is ignored. An empty
    table gives an empty result. Each round is stored in the checkpoint folder,
    so a lost executor costs at most one round.
    """
    known = edges.where("a is not null and b is not null")
    ordered = cut_lineage(known.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    loops = ordered.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    stars = ordered.where("a < b")
    seen = None
    for _ in range(max_rounds):
        state = stars.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")), F.bit_xor(F.xxhash64("b", "a"))
        ).first()
        if state == seen or not state[0]:
            break
        seen = state
        stars = cut_lineage(_hand_smaller_on(_hand_larger_on(stars)))
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    members = stars.select(F.col("b").alias("node"), F.col("a").alias("component"))
    roots = stars.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return (
        members.union(roots)
        .union(loops)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )

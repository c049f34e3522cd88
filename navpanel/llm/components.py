"""Connected components of a large graph by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpanel.llm.shared import stored


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours of each node to the least node around it.

    ``larger_only`` moves the neighbours above a node; otherwise the node itself
    and the neighbours below it move.  The least neighbour is an aggregate that
    combines before the shuffle, and the join back can be split where a node has
    very many neighbours.
    """
    if larger_only:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    moved = around.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select("a", F.col("least").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)
    return moved.where("a > b").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) of every linked node.

    Links count in both directions; links of a node to itself and nulls are
    ignored.  The alternating star method halves the paths in each step, so the
    number of steps grows with the logarithm of the longest path.  Nodes without
    links are not returned.
    """
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = stored(edges.where("a > b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = stored(_towards_least(_towards_least(edges, True), False), "edges")
    parents = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return parents.unionByName(roots)

"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendfeed.session import reliable_checkpoint


def _pointed_at_least(edges: DataFrame, down_only: bool) -> DataFrame:
    """One star step. Every node looks at its neighbours (with ``down_only``, the smaller
    ones) and points them at the least of them and itself.

    The least neighbour is an aggregate, so a node with very many edges costs one partial
    row per task. Read from its own table, the join that follows can be split by adaptive
    execution, or needs no shuffle while the graph is small.
    """
    if down_only:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    else:
        sides = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = reliable_checkpoint(sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")))
    moved = sides.join(least, "a").where((F.col("b") > F.col("a")) | F.lit(down_only)).select(F.col("b").alias("a"), F.col("least").alias("b"))
    if down_only:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the least node of its component (``root``), for every node that has an
    edge to another in ``edges`` (a, b).

    Alternates large-star and small-star steps until every node points at its root, which
    takes a number of rounds that grows with the logarithm of the largest component.
    """
    edges = reliable_checkpoint(edges.select("a", "b").where("a <> b"))
    state = None
    while True:
        edges = reliable_checkpoint(_pointed_at_least(_pointed_at_least(edges, False), True))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        state = now

"""Connected components of an edge list, in a few joins however long the chains are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parityflow.session import ensure_checkpoint_dir


def _hang_on_least(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link the larger (or, not ``upwards``, the smaller) neighbours of every node with the least one it knows."""
    if upwards:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = edges.join(least, "a").filter("b > a" if upwards else "b <= a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return moved.unionByName(own).filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b), the smallest node that it can reach: ``node, root``.

    Nodes have any type with an order; a node linked only with itself is left out. Every round hangs neighbours on the least
    node near them until nothing moves, so a chain of n links takes about log n rounds. A node with very
    many links is reduced to a minimum before the shuffle, and its links to a join that can split.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().checkpoint()
    state = None
    while True:
        edges = _hang_on_least(_hang_on_least(edges, upwards=True), upwards=False).checkpoint()
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)

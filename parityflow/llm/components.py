"""Connected components of an edge list, by star contraction in a few joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parityflow.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (a, b: long) to the smallest node it is linked to.

    Returns ``node, root`` for every node that has an edge. Each pass hangs the larger
    neighbours of every node on its smallest one, then the smaller ones, until
    all edges end in a root. Neighbourhoods are only reduced to their minimum, so a node
    with very many links costs one partial aggregate and a join that can split.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = (
            smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where("a != b")
            .unionByName(least.select("a", F.col("m").alias("b")))
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now

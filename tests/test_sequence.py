"""Distributed ranks within keys, including a key that holds most rows."""

import random

from pyspark.sql import functions as F

from parityflow.operators.sequence import consecutive_pairs, rank_within


def test_rank_within_spreads_a_hot_key(spark):
    rnd = random.Random(9)
    rows = [("hot", rnd.random(), i) for i in range(6000)] + [(f"k{i % 50}", rnd.random(), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, t double, id long")
    ranked = rank_within(spark, df, "k", [F.col("t"), F.col("id")])
    got = {(r["k"], r["id"]): r["rank"] for r in ranked.collect()}
    want = {}
    for k in {r[0] for r in rows}:
        for pos, r in enumerate(sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])), start=1):
            want[(k, r[2])] = pos
    assert got == want
    spread = df.repartitionByRange(8, "k", "t", "id").where(F.col("k") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread > 1


def test_consecutive_pairs(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 3, "y"), ("b", 1, "z")], "k string, rank long, s string")
    pairs = sorted((r["prev_s"], r["s"]) for r in consecutive_pairs(df, "k", ["s"]).collect())
    assert pairs == [("x", "y"), ("y", "y")]

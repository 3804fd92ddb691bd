"""Positions within a key without gathering the key in one task.

A window ordered within a key sorts all of that key's rows in one task. Here
the rows are range-partitioned on (key, order) instead, so a key holding a
large share of the rows spreads over many partitions; each row's position is
its partition's offset for the key plus its place inside the partition. The
offsets come from a small table of (key, partition) counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parityflow.session import ensure_checkpoint_dir


def rank_within(spark: SparkSession, df: DataFrame, key: str, order: list[Column], out: str = "rank") -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key, in ``order``.

    ``order`` must be a total order within a key for the positions to be
    repeatable. The tagged rows are checkpointed once so that ids and counts
    come from the same partitioning.
    """
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, F.col(key), *order).sortWithinPartitions(F.col(key), *order)
    tagged = ordered.withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id()).checkpoint()
    stats = tagged.groupBy(key, "__pid").agg(F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(key, "__pid", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    ranked = tagged.join(offsets, [key, "__pid"], "inner")
    return ranked.withColumn(out, F.col("__off") + F.col("__mid") - F.col("__first") + 1).drop("__pid", "__mid", "__first", "__off")


def consecutive_pairs(ranked: DataFrame, key: str, cols: list[str], rank: str = "rank") -> DataFrame:
    """Join each row to the one before it in its key: ``prev_<c>`` next to ``<c>``."""
    prev = ranked.select(F.col(key), (F.col(rank) + 1).alias(rank), *[F.col(c).alias(f"prev_{c}") for c in cols])
    return ranked.join(prev, [key, rank], "inner")

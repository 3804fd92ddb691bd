"""A run store laid out for lookups: versions lie in a fixed number of folders by a hash of their run id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.sources.tables import SCHEMAS

#: Folders of a store. Chosen once for a store, since it decides where a run's versions lie.
BUCKETS = 256


def bucket_of(run_id: str = "run_id", buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(run_id), F.lit(buckets)).cast("int")


def append_versions(versions: DataFrame, path: str) -> None:
    """Add run versions to the store; a folder gets one file unless it takes a large share."""
    placed = versions.withColumn("bucket", bucket_of()).hint("rebalance", "bucket")
    placed.write.mode("append").partitionBy("bucket").parquet(path)


def versions_named_in(spark: SparkSession, path: str, requests: DataFrame, run_id: str = "run_id") -> DataFrame:
    """The store's versions in the folders where the requested runs lie; the other folders aren't read.

    Other runs of those folders are still among the rows. The folder numbers come to the driver: ``BUCKETS`` at most.
    """
    wanted = requests.filter(F.col(run_id).isNotNull()).select(bucket_of(run_id).alias("bucket")).distinct()
    numbers = sorted(r.bucket for r in wanted.collect())
    store = spark.read.schema(SCHEMAS["job_runs"] + ", bucket int").parquet(path)
    return store.filter(F.col("bucket").isin(numbers)).drop("bucket")

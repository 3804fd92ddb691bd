"""JDBC scans and loads.

A scan is split into ``num_partitions`` range queries on a numeric column, so each
executor pulls its own slice with a bounded fetch size. Loads insert in batches
and can empty the target first while keeping its definition (TRUNCATE, not DROP).
Driver properties such as Kerberos settings pass through ``properties``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str] | None = None,
    fetch_size: int = 2000,
    partition: tuple[str, int, int, int] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Projected scan of ``table``; ``partition`` is (column, lower, upper, partitions)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size)).option("preferTimestampNTZ", "true")
    if partition is not None:
        col, lower, upper, parts = partition
        reader = (
            reader.option("partitionColumn", col)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(parts))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.select(*columns) if columns else df


def jdbc_load(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 5000,
    truncate_first: bool = True,
    properties: dict[str, str] | None = None,
) -> None:
    """Insert ``df`` into ``table`` in batches; optionally empty it first, keeping its definition."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    if truncate_first:
        writer.mode("overwrite").option("truncate", "true").save()
    else:
        writer.mode("append").save()

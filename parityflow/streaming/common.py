"""Landing-folder sources and run helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parityflow.session import tune
from parityflow.sources.tables import SCHEMAS

# Late-data limit: rows arriving more than this after their event time are dropped.
LATE_LIMIT_US = 3_600_000_000
# Watermarks follow arrival times; rows may be read out of arrival order by this much.
ARRIVAL_SLACK = "1 minute"


def read_landing(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``landing_dir`` with the table's declared schema.

    A micro-batch takes all new files, or ``files_per_batch`` of them. With a limit, files must
    land in order of arrival times, or event-time jobs drop rows as too late.
    """
    tune(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def on_time(rows: DataFrame, event_time: str) -> DataFrame:
    """Rows with an event time that arrived within the late-data limit, with their time of arrival.

    A row without ``received_at`` arrives at its event time. An event time ahead of the arrival is
    kept, and cannot settle others early: event time t is settled when arrivals have passed t plus the limit.
    """
    arrival = F.coalesce("received_at", event_time)
    lateness = F.unix_micros(arrival) - F.unix_micros(event_time)
    return rows.withColumn("arrival", arrival).filter(lateness <= LATE_LIMIT_US)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything that has landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def idempotent_batch_write(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to its own folder; a replayed batch overwrites itself."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path}/batch_id={batch_id}")


def last_fold(spark: SparkSession, path: str) -> int:
    """The last batch that a finished snapshot of the log at ``path`` holds; -1 if there is none."""
    try:
        folds = spark.read.schema("batch long").parquet(f"{path}/folds")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1
    return folds.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]


def logged_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the last snapshot and of the batches after it."""
    folded, reader = last_fold(spark, path), spark.read.schema(schema)
    later = reader.parquet(f"{path}/log").where(F.col("batch_id") > folded).drop("batch_id")
    return later.unionByName(reader.parquet(f"{path}/snapshots/{folded}")) if folded >= 0 else later


def fold_log(contents: DataFrame, path: str, batch_id: int) -> None:
    """Write what all batches up to ``batch_id`` come to as a snapshot, then record that it is finished.

    Log folders up to that batch are no longer read, and can be removed by the storage's own clean-up.
    """
    spark = contents.sparkSession
    if last_fold(spark, path) < batch_id:
        contents.write.mode("overwrite").parquet(f"{path}/snapshots/{batch_id}")
        spark.range(batch_id, batch_id + 1).toDF("batch").write.mode("append").parquet(f"{path}/folds")

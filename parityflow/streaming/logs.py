"""Continuous log ingest and the filtered live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.operators.logs import RAW_COLUMNS, parse_logs
from parityflow.streaming.common import read_landing, run_to_end

INGEST_SCHEMA = (
    "log_group string, log_stream string, ingest_time timestamp, type string, level string, "
    "timestamp timestamp, request_id string, message string, duration_ms double, log_date date"
)
TAIL_SCHEMA = "ingest_time timestamp, log_group string, line string, type string, level string"
INGEST_COLUMNS = [
    "log_group", "log_stream", "ingest_time", "type", "level", "timestamp",
    "request_id", "message", "duration_ms", "log_date",
]


def start_log_ingest(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str, dedupe_window: str = "1 hour"):
    """Parse landing log lines into a date-partitioned table, dropping redelivered lines.

    A redelivered line equals the original in all four columns, ingest time
    included, so the de-duplication state is keyed on the group, stream, ingest
    time and a digest of the line, and evicted once the ingest-time watermark
    passes it. The file sink commits each batch
    exactly once through the checkpoint.
    """
    lines = read_landing(spark, landing_dir, "app_log_lines")
    # State holds a 96-bit digest of each line rather than its text, which can run to kilobytes.
    keyed = lines.withColumn("__h1", F.xxhash64("line")).withColumn("__h2", F.hash("line"))
    unique = keyed.withWatermark("ingest_time", dedupe_window).dropDuplicates(
        ["log_group", "log_stream", "ingest_time", "__h1", "__h2"]
    )
    parsed = parse_logs(unique.select(*RAW_COLUMNS)).withColumn("log_date", F.to_date("ingest_time")).select(*INGEST_COLUMNS)
    return (
        parsed.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("log_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def log_ingest_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str) -> DataFrame:
    run_to_end(start_log_ingest(spark, landing_dir, table_path, checkpoint))
    return spark.read.schema(INGEST_SCHEMA).parquet(table_path).select(*INGEST_COLUMNS)


def start_tail_logs(spark: SparkSession, landing_dir: str, sink_path: str, checkpoint: str, since: str, pattern: str):
    """Lines at or after ``since`` matching ``pattern``, with their parsed type and level."""
    lines = read_landing(spark, landing_dir, "app_log_lines")
    hits = lines.filter((F.col("ingest_time") >= F.to_timestamp(F.lit(since))) & F.col("line").rlike(pattern))
    out = parse_logs(hits).select("ingest_time", "log_group", "line", "type", "level")
    return (
        out.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def tail_logs_stream(spark: SparkSession, landing_dir: str, sink_path: str, checkpoint: str, since: str, pattern: str) -> DataFrame:
    run_to_end(start_tail_logs(spark, landing_dir, sink_path, checkpoint, since, pattern))
    return spark.read.schema(TAIL_SCHEMA).parquet(sink_path)

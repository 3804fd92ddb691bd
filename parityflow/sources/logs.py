"""Raw function log files as rows of (log_group, log_stream, ingest_time, line).

Exported log files are laid out as ``<root>/<log group path>/<log stream>``,
one line per record. The group is the folder path below ``root`` (written with a
leading '/'), the stream is the file name, and the ingest time is the file's
modification time, all taken from Spark's hidden ``_metadata`` column, so no
file is opened outside the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _columns(df: DataFrame, root: str) -> DataFrame:
    root = root.rstrip("/")
    # The path below the root, e.g. '/fn/prod/check-status/2026-02-01-a'.
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^file:(//)?", "")
    rel = F.substr(path, F.lit(len(root) + 1))
    return df.select(
        F.regexp_replace(rel, r"/[^/]*$", "").alias("log_group"),
        F.regexp_extract(rel, r"([^/]*)$", 1).alias("log_stream"),
        F.col("_metadata.file_modification_time").alias("ingest_time"),
        F.col("value").alias("line"),
    )


def read_log_text(spark: SparkSession, root: str) -> DataFrame:
    """All log files under ``root`` (recursively) as log rows."""
    return _columns(spark.read.option("recursiveFileLookup", "true").text(root), root)


def stream_log_text(spark: SparkSession, root: str, files_per_batch: int = 1) -> DataFrame:
    """Log files as they land under ``root``, as a stream of log rows."""
    df = spark.readStream.option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_batch).text(root)
    return _columns(df, root)

"""The stage audit log: append, compact, expire and analyse."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.functions.time import iso_instant, seconds_between
from parityflow.operators.versions import latest_state

log = logging.getLogger(__name__)

AUDIT_COLUMNS = ["run_id", "time", "job_id", "stage", "status", "delete_at"]
# The date-partitioned audit table, partition column included.
AUDIT_TABLE_SCHEMA = "run_id string, time string, job_id string, stage string, status string, delete_at bigint, log_date date"


def read_audit_table(spark: SparkSession, path: str) -> DataFrame:
    """The date-partitioned audit table; an empty table reads as no rows."""
    return spark.read.schema(AUDIT_TABLE_SCHEMA).parquet(path)


def with_log_date(df: DataFrame) -> DataFrame:
    return df.withColumn("log_date", F.to_date(iso_instant("time")))


def append_audit(df: DataFrame, path: str) -> bool:
    """Append audit rows partitioned by date. A failed write warns and never fails the job."""
    try:
        with_log_date(df.select(*AUDIT_COLUMNS)).write.mode("append").partitionBy("log_date").parquet(path)
        return True
    except Exception as exc:
        log.warning("audit write to %s failed: %s", path, exc)
        return False


def compact(df: DataFrame) -> DataFrame:
    """Distinct audit rows with their UTC ``log_date``."""
    return with_log_date(df.select(*AUDIT_COLUMNS).distinct())


def write_partitions(df: DataFrame, path: str) -> None:
    """Replace exactly the date partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date")
        .parquet(path)
    )


def expire_partitions(spark: SparkSession, path: str, now_epoch: int) -> list:
    """Drop rows past ``delete_at`` (0 never expires), rewriting only partitions that lose rows.

    Partitions that keep some rows are replaced with their remaining rows;
    partitions left with no rows are overwritten empty. Returns the dates touched.
    """
    table = read_audit_table(spark, path)
    expired = (F.col("delete_at") != 0) & (F.col("delete_at") <= F.lit(now_epoch))
    touched = [r["log_date"] for r in table.filter(expired).select("log_date").distinct().collect()]
    if not touched:
        return []
    keep = table.filter(F.col("log_date").isin(touched) & ~expired).checkpoint()
    if not keep.isEmpty():
        write_partitions(keep, path)
    survivors = {r["log_date"] for r in keep.select("log_date").distinct().collect()}
    empty = spark.createDataFrame([], keep.drop("log_date").schema)
    emptied = [day for day in touched if day not in survivors]

    def clear(day) -> None:
        empty.write.mode("overwrite").parquet(f"{path}/log_date={day.isoformat()}")

    # One small job per emptied day; they are independent, so they run concurrently.
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(clear, emptied))
    return touched


def stage_latency(audit: DataFrame) -> DataFrame:
    """Per stage: runs with both the stage and a config fetch, and mean seconds from the fetch."""
    a = audit.filter(F.col("run_id") != "<missing>").select(*AUDIT_COLUMNS).distinct()
    first = a.groupBy("run_id", "stage").agg(F.min(iso_instant("time")).alias("t"))
    origin = first.filter(F.col("stage") == "GetConfig").select("run_id", F.col("t").alias("origin"))
    j = first.join(origin, "run_id", "inner")
    return j.groupBy("stage").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(seconds_between("origin", "t")).alias("avg_seconds"),
    )


def run_consistency(audit: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs whose last UpdateJobStatus audit outcome disagrees with their current state."""
    upd = audit.filter(F.col("stage") == "UpdateJobStatus")
    last = upd.groupBy("run_id").agg(
        F.max(F.struct(iso_instant("time").alias("t"), (F.col("status") == "FAILED").alias("f"), F.col("status").alias("s"))).alias("__k")
    ).select("run_id", F.col("__k.s").alias("audit_status"))
    ids = last.select("run_id")
    state = latest_state(runs.join(ids, "run_id", "left_semi")).select("run_id", F.col("status").alias("run_status"))
    j = last.join(state, "run_id", "left")
    bad = ((F.col("audit_status") == "SUCCESS") & ~F.col("run_status").eqNullSafe("COMPLETED")) | (
        (F.col("audit_status") == "FAILED") & ~F.col("run_status").eqNullSafe("FAILED")
    )
    return j.filter(bad).select("run_id", "audit_status", "run_status")

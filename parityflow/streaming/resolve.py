"""The event-driven entry point: resolve run requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.operators.audit import AUDIT_COLUMNS, with_log_date
from parityflow.operators.resolve import audit_rows, resolve_requests
from parityflow.session import ensure_checkpoint_dir
from parityflow.sources.buckets import versions_named_in
from parityflow.streaming.common import idempotent_batch_write, read_landing, run_to_end

RESOLVE_COLUMNS = ["request_id", "run_id", "last_updated_time", "job_id", "job_type", "status", "error"]


def start_resolve_stream(spark: SparkSession, landing_dir: str, run_store: str, configs: DataFrame, out_root: str, checkpoint: str, now: str):
    """Resolve each micro-batch of requests against the run store and configs as they stand.

    ``run_store`` is the folder of a store laid out by run id (``sources.buckets``), so a
    micro-batch reads only the parts where its runs lie.

    Resolved and rejected requests go to separate sinks and every request gets
    an audit row. Each batch writes under its own batch id, so a replayed batch
    replaces its own output and a restart resolves no request twice.
    """
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        runs = versions_named_in(batch.sparkSession, run_store, batch)
        r = resolve_requests(batch, runs, configs).checkpoint()
        idempotent_batch_write(r.filter(F.col("error").isNull()), f"{out_root}/resolved", batch_id)
        idempotent_batch_write(r.filter(F.col("error").isNotNull()).drop("job_config"), f"{out_root}/rejected", batch_id)
        idempotent_batch_write(with_log_date(audit_rows(r, now, "GetConfig")).select(*AUDIT_COLUMNS, "log_date"), f"{out_root}/audit", batch_id)

    stream = read_landing(spark, landing_dir, "run_requests")
    return stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def resolved_so_far(spark: SparkSession, out_root: str) -> DataFrame:
    ok = spark.read.parquet(f"{out_root}/resolved").select(*RESOLVE_COLUMNS)
    bad = spark.read.parquet(f"{out_root}/rejected").select(*RESOLVE_COLUMNS)
    return ok.unionByName(bad)


def resolve_requests_stream(spark, landing_dir, run_store, configs, out_root, checkpoint, now) -> DataFrame:
    run_to_end(start_resolve_stream(spark, landing_dir, run_store, configs, out_root, checkpoint, now))
    return resolved_so_far(spark, out_root)

"""The config-fetch entry point and its pre-steps, payload store and audit trail.

``resolve_run_requests`` validates each request against the run store and the
job configs. ``dispatch_run_requests`` carries resolved requests through the
pre-steps (high-water mark, side-config pulls), picks the runner, stores each
run's payload and audits every stage.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.functions.time import iso_instant
from parityflow.operators import audit as A
from parityflow.operators import logs as L
from parityflow.operators import payloads as P
from parityflow.operators import presteps as S
from parityflow.operators import versions as V
from parityflow.operators.migrate import decode_typed_items as decode_items
from parityflow.operators.resolve import audit_rows, resolve_requests
from parityflow.plans.common import table
from parityflow.session import ensure_checkpoint_dir, work_path
from parityflow.sources.appended import AppendedTable
from parityflow.sources.tables import read_table, table_exists

log = logging.getLogger(__name__)

RESOLVE_COLUMNS = ["request_id", "run_id", "last_updated_time", "job_id", "job_type", "status", "error"]
# Run time of the config-fetch and dispatch jobs.
RUN_NOW = "2026-03-30T12:00:00Z"
RUN_NOW_EPOCH = 1_774_872_000


def _resolved(spark, data_dir) -> DataFrame:
    return resolve_requests(
        table(spark, data_dir, "run_requests"), table(spark, data_dir, "job_runs"), table(spark, data_dir, "job_configs")
    )


def write_resolution(resolved: DataFrame, root: str, now: str = RUN_NOW) -> DataFrame:
    """Append rejects with their reason, resolved runs with their config nested, and audit rows.

    Returns the rows of this run, whatever earlier runs left in the same folder.
    """
    resolved = resolved.checkpoint()
    resolved.filter(F.col("error").isNotNull()).select(*RESOLVE_COLUMNS, "requested_at").write.mode("append").parquet(root + "/rejected")
    resolved.filter(F.col("error").isNull()).write.mode("append").parquet(root + "/resolved")
    A.append_audit(audit_rows(resolved, now, "GetConfig"), root + "/audit")
    return resolved


def resolve_run_requests(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate every run request; one row per request with its error code or NULL."""
    ensure_checkpoint_dir(spark)
    root = out_root or work_path(spark, "resolve_run_requests")
    return write_resolution(_resolved(spark, data_dir), root).select(*RESOLVE_COLUMNS)


def audit_resolve_outcomes(spark: SparkSession, data_dir: str, audit_path: str | None = None) -> DataFrame:
    """The GetConfig audit rows of this resolve run, appended to a date-partitioned audit log."""
    ensure_checkpoint_dir(spark)
    path = audit_path or work_path(spark, "audit_log")
    rows = audit_rows(_resolved(spark, data_dir), RUN_NOW, "GetConfig").checkpoint()
    A.append_audit(rows, path)
    return rows.select(*A.AUDIT_COLUMNS)


def request_outcome_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily request volume by resolution outcome."""
    r = _resolved(spark, data_dir)
    outcome = F.coalesce(F.col("error"), F.lit("RESOLVED"))
    return r.groupBy(F.to_date("requested_at").alias("day"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def _steps(spark, data_dir) -> DataFrame:
    return S.normalize_pre_steps(table(spark, data_dir, "job_configs"))


def normalize_pre_steps(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """One classified row per pre-step entry; configs whose text is not a list are reported."""
    configs = table(spark, data_dir, "job_configs")
    bad = S.pre_steps_not_list(configs)
    path = report_path or work_path(spark, "pre_steps_not_list")
    bad.write.mode("overwrite").parquet(path)
    return S.normalize_pre_steps(configs).drop("step")


#: Tables that a config may pull rows from. Any other name in a config, also one of an existing
#: table of the platform or a path pattern, counts as not found.
SIDE_TABLES = ("service_config",)


def side_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """The named side tables that exist; a missing one is warned about and skipped."""
    found = {}
    for name in names:
        if name in SIDE_TABLES and table_exists(spark, data_dir, name):
            found[name] = read_table(spark, data_dir, name)
        else:
            log.warning("side config table %s does not exist; its rows count as not found", name)
    return found


def _pulled(spark, data_dir, steps: DataFrame) -> DataFrame:
    # Table names are configuration metadata: a handful of distinct values.
    names = [r["table_name"] for r in S.pull_requests(steps).select("table_name").distinct().collect()]
    return S.pull_side_configs(steps, side_tables(spark, data_dir, sorted(names)))


def pull_side_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per config and table named by its config-pull step: the side row, or not found."""
    return _pulled(spark, data_dir, _steps(spark, data_dir))


def _enriched(spark, data_dir, runs: DataFrame) -> DataFrame:
    configs = table(spark, data_dir, "job_configs")
    steps = _steps(spark, data_dir)
    marks = V.last_successful_start(configs, table(spark, data_dir, "job_runs"))
    return S.enrich(runs, configs, steps, marks, _pulled(spark, data_dir, steps))


def enrich_runs_with_pre_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-step results attached to each configured run's latest state."""
    latest = V.latest_state(table(spark, data_dir, "job_runs"))
    e = _enriched(spark, data_dir, latest)
    return e.select("run_id", "job_id", "job_type", "last_successful_start_time", "pulled_tables", "job_param")


def _route(runner: F.Column) -> F.Column:
    return (
        F.when(runner == "ECS_Fargate", F.lit("ECS"))
        .when(runner == "Databricks", F.lit("DATABRICKS"))
        .otherwise(F.lit("UNKNOWN_RUNNER"))
    )


def _dispatch(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    ensure_checkpoint_dir(spark)
    resolved = _resolved(spark, data_dir).checkpoint()
    ok = resolved.filter(F.col("error").isNull()).select(
        "request_id", "run_id", "job_id", "job_type", "requested_at", F.col("job_config.job_runner.type").alias("runner_type")
    )
    e = _enriched(spark, data_dir, ok)
    out = e.select(
        "request_id", "run_id", "job_id", "job_type", "runner_type", _route(F.col("runner_type")).alias("route"),
        "last_successful_start_time", "pulled_tables", "job_param", "requested_at",
    )
    return resolved, out


DISPATCH_COLUMNS = [
    "request_id", "run_id", "job_id", "job_type", "runner_type", "route",
    "last_successful_start_time", "pulled_tables", "job_param",
]


def dispatch_run_requests(spark: SparkSession, data_dir: str, out_root: str | None = None, now: int = RUN_NOW_EPOCH) -> DataFrame:
    """Resolve, run pre-steps, route, store payloads and audit; returns the dispatched requests.

    Rejects, launches and dispatched requests go to folders of this run, named by its time: another run
    leaves them alone, and repeating a run replaces just its own.
    """
    root = out_root or work_path(spark, "dispatch")
    own = lambda name: f"{root}/{name}/run_at={now}"
    resolved, out = _dispatch(spark, data_dir)
    out = out.checkpoint()
    resolved.filter(F.col("error").isNotNull()).select(*RESOLVE_COLUMNS).write.mode("overwrite").parquet(own("rejected"))
    stamp = datetime.fromtimestamp(now, timezone.utc).isoformat()
    A.append_audit(audit_rows(resolved, stamp, "GetConfig"), root + "/audit")
    A.append_audit(audit_rows(out.withColumn("error", F.lit(None).cast("string")), stamp, "PreStepsProcessor"), root + "/audit")
    put_payloads(spark, data_dir, out, root + "/payload_store", now)
    # Launch records follow the payload store, so every recorded launch finds its payload.
    launches = out.filter(F.col("route") != "UNKNOWN_RUNNER").select(
        "request_id", "run_id", "route", F.timestamp_seconds(F.lit(now)).alias("launched_at")
    )
    launches.write.mode("overwrite").parquet(own("launches"))
    out.select(*DISPATCH_COLUMNS).write.mode("overwrite").parquet(own("dispatched"))
    return spark.read.parquet(own("dispatched"))


def put_payloads(spark: SparkSession, data_dir: str, dispatched: DataFrame, path: str, now: int) -> DataFrame:
    """Put the payloads of dispatched runs into the store at ``path`` and return its current contents.

    A new store first takes over the exported items. After that a run only adds its own payloads, once; nothing
    stored before is written again until the store's upkeep folds it by ``newest_payloads``.
    """
    store = AppendedTable(spark, path, P.STORED)
    if not store.entries():
        store.append(P.stored_items(_items(spark, data_dir)), "export")
    puts = dispatched.select("run_id", F.col("job_param").alias("payload"), "requested_at", "request_id")
    store.append(P.payload_puts(puts, now), f"run_at={now}")
    return P.newest_payloads(store.read()).drop("put_at")


def store_payloads(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Upsert each dispatched run's payload into the payload store with a 7-day expiry."""
    _, out = _dispatch(spark, data_dir)
    result = put_payloads(spark, data_dir, out, store_path or work_path(spark, "payload_store"), RUN_NOW_EPOCH)
    near = result.filter(F.col("payload_bytes") > int(P.ITEM_LIMIT_BYTES * 0.9)).count()
    if near:
        log.warning("%d payloads are near the %d-byte item limit", near, P.ITEM_LIMIT_BYTES)
    return result


def _items(spark, data_dir) -> DataFrame:
    return decode_items(table(spark, data_dir, "param_items"))


def resolve_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored payload of each running run; dangling references flagged."""
    runs = table(spark, data_dir, "job_runs")
    refs = V.latest_state(runs).filter(F.col("status") == "RUNNING")
    return P.resolve_payloads(refs, _items(spark, data_dir))


def orphan_payload_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload items whose run is not in the run store."""
    runs = table(spark, data_dir, "job_runs").select("run_id")
    return _items(spark, data_dir).join(runs, "run_id", "left_anti").select("run_id", "ttl")


# Retention cut-off for payload items and audit rows, in epoch seconds.
EXPIRE_NOW = 1_773_532_800


def expire_payload_items(spark: SparkSession, data_dir: str, store_path: str | None = None, now: int = EXPIRE_NOW) -> DataFrame:
    """Keep items whose ttl has not passed, written as a new store snapshot."""
    kept = P.expire(_items(spark, data_dir), "ttl", now)
    path = store_path or work_path(spark, "payload_store_retained")
    kept.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def payload_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload sizes per job with counts above the 8 KB inline limit."""
    items = _items(spark, data_dir)
    runs = V.latest_state(V.runs_named_in(table(spark, data_dir, "job_runs"), items))
    return P.size_report(items, runs)


def config_validation(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Problems of each job config; configs with problems go to quarantine, the rest pass on."""
    configs = table(spark, data_dir, "job_configs")
    problems = S.config_problems(configs, S.normalize_pre_steps(configs))
    root = out_root or work_path(spark, "config_validation")
    problems.write.mode("overwrite").parquet(root + "/problems")
    bad = spark.read.parquet(root + "/problems").select("job_id", "job_type").distinct()
    configs.join(bad, ["job_id", "job_type"], "left_semi").write.mode("overwrite").parquet(root + "/quarantine")
    configs.join(bad, ["job_id", "job_type"], "left_anti").write.mode("overwrite").parquet(root + "/accepted")
    return spark.read.parquet(root + "/problems")


def expire_audit_log(spark: SparkSession, data_dir: str, audit_path: str | None = None, now: int = EXPIRE_NOW) -> DataFrame:
    """Drop audit rows past their delete time, rewriting only the date partitions that lose rows."""
    ensure_checkpoint_dir(spark)
    path = audit_path or work_path(spark, "audit_log")
    A.with_log_date(table(spark, data_dir, "job_audit_log")).write.mode("overwrite").partitionBy("log_date").parquet(path)
    A.expire_partitions(spark, path, now)
    return A.read_audit_table(spark, path).select(*A.AUDIT_COLUMNS)


def compact_audit_log(spark: SparkSession, data_dir: str, audit_path: str | None = None) -> DataFrame:
    """Write the audit log as a date-partitioned table with repeated writes removed."""
    path = audit_path or work_path(spark, "audit_compact")
    A.write_partitions(A.compact(table(spark, data_dir, "job_audit_log")), path)
    return A.read_audit_table(spark, path).select(*A.AUDIT_COLUMNS, "log_date")


def audit_stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean seconds from a run's config fetch to each later stage."""
    return A.stage_latency(table(spark, data_dir, "job_audit_log"))


def audit_run_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose final audit outcome disagrees with their current state."""
    return A.run_consistency(table(spark, data_dir, "job_audit_log"), table(spark, data_dir, "job_runs"))


def failed_run_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence for every failed run: first error line, first failed stage, error log lines."""
    failed = V.latest_state(table(spark, data_dir, "job_runs")).filter(F.col("status") == "FAILED")
    err = F.col("error")
    first_line = F.when(err.isNull() | (err == ""), F.lit(None)).otherwise(F.substring_index(err, "\n", 1))
    audit = table(spark, data_dir, "job_audit_log").filter(F.col("status") == "FAILED")
    stage = audit.groupBy("run_id").agg(F.min(F.struct(iso_instant("time").alias("t"), F.col("stage").alias("s"))).alias("__k"))
    stage = stage.select("run_id", F.col("__k.s").alias("first_failed_stage"))
    lines = L.distinct_lines(table(spark, data_dir, "app_log_lines"))
    steps = L.parse_step_logs(L.parse_logs(lines)).filter(F.col("level") == "ERROR")
    named = steps.select(F.col("fields")["run_id"].alias("run_id")).filter(F.col("run_id").isNotNull())
    counts = named.groupBy("run_id").agg(F.count(F.lit(1)).alias("error_lines"))
    out = failed.select("run_id", "job_id", first_line.alias("error_first_line")).join(stage, "run_id", "left").join(counts, "run_id", "left")
    return out.select(
        "run_id", "job_id", "error_first_line", "first_failed_stage", F.coalesce("error_lines", F.lit(0)).cast("bigint").alias("error_lines")
    )


def payload_dangling_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, running runs and how many of them have no stored payload (launches without parameters)."""
    runs = table(spark, data_dir, "job_runs")
    refs = V.latest_state(runs).filter(F.col("status") == "RUNNING").select("run_id", "job_id")
    resolved = P.resolve_payloads(refs, _items(spark, data_dir)).select("run_id", "dangling")
    j = refs.join(resolved, "run_id", "inner")
    return j.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("running_runs"),
        F.sum(F.when(F.col("dangling"), 1).otherwise(0)).cast("bigint").alias("dangling"),
    )

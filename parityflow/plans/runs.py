"""Jobs over the append-only run store, its configs and the runner observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.functions.time import iso_instant
from parityflow.operators import closing as C
from parityflow.operators import load
from parityflow.operators import runs as R
from parityflow.operators import versions as V
from parityflow.operators.audit import append_audit
from parityflow.plans.common import table
from parityflow.session import ensure_checkpoint_dir, work_path
from parityflow.sources.appended import AppendedTable
from parityflow.sources.tables import RUN_COLUMNS, SCHEMAS


def _runs(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "job_runs")


def _latest(spark, data_dir) -> DataFrame:
    return V.latest_state(_runs(spark, data_dir))


def latest_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every run: its newest version, all columns kept."""
    return _latest(spark, data_dir)


def run_state_at_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the exact run version asked for, or the latest when none is given."""
    return V.state_at(table(spark, data_dir, "run_requests"), _runs(spark, data_dir))


def run_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the runs named in the requests, numbered in time order."""
    return V.run_history(table(spark, data_dir, "run_requests"), _runs(spark, data_dir))


def last_successful_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-water mark per configured job: start of its last COMPLETED version."""
    return V.last_successful_start(table(spark, data_dir, "job_configs"), _runs(spark, data_dir))


def run_versions_since_last_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is new for each job: run versions written since its last successful start.

    A job without a successful run gives all its versions. Repeated rows count once.
    """
    runs = _runs(spark, data_dir)
    marks = V.last_successful_start(runs, runs).withColumn("mark", iso_instant("last_successful_start_time"))
    source = runs.withColumn("written", iso_instant("last_updated_time"))
    new = V.changed_since(source, marks, ["job_id", "job_type"], "written")
    return new.select("run_id", "job_id", "job_type", "status", "last_updated_time").distinct()


# Time at which heartbeats are recorded.
HEARTBEAT_NOW = "2026-03-30T00:00:00Z"


def append_heartbeats(spark: SparkSession, data_dir: str, store_path: str | None = None, now: str = HEARTBEAT_NOW) -> DataFrame:
    """Append a heartbeat version for every live run to the run store; returns the new rows.

    ``store_path`` is the run store's folder; new files are added beside the
    existing ones, which are never rewritten. Without it, the rows go to a
    fresh folder under the shared work root.
    """
    ensure_checkpoint_dir(spark)
    rows = V.heartbeat_rows(_latest(spark, data_dir), now).checkpoint()
    rows.write.mode("append").parquet(store_path or work_path(spark, "job_runs_heartbeats"))
    return rows


AUDIT_RETENTION_SECONDS = 30 * 86_400


def close_polled_runs(store: AppendedTable, observations: DataFrame, configs: DataFrame, out_root: str) -> DataFrame:
    """Write the final status of polled runs to the run store and queue the jobs that follow a success.

    Adds one entry to ``store``, with both, so that no reader sees a success without its followers; old rows stay as
    they are. What the store has already isn't added again, so a repeated call adds nothing. Also writes
    one audit row for each closed run, and the runs whose polls ended in an error. Returns the added
    versions: each closed run, and each queued run with the position in its cause's list of next jobs.
    """
    ensure_checkpoint_dir(store.spark)
    runs = store.read()
    polls = C.final_polls(observations).checkpoint()
    errors = polls.filter(F.col("outcome") == "ERROR").join(runs.select("run_id").distinct(), "run_id", "left_semi")
    errors.select("run_id", "observed_at").write.mode("overwrite").parquet(f"{out_root}/poll_errors")
    closed = C.closing_versions(runs, polls).checkpoint()
    versions = closed.unionByName(C.queued_runs(closed, configs))
    known = runs.select("run_id", iso_instant("last_updated_time").alias("at"))
    new = versions.withColumn("at", iso_instant("last_updated_time")).join(known, ["run_id", "at"], "left_anti").drop("at").checkpoint()
    if not new.isEmpty():
        ended = new.filter(F.col("status") != "WAITING")
        append_audit(
            ended.select(
                "run_id", F.col("last_updated_time").alias("time"), F.coalesce("job_id", F.lit("<unknown>")).alias("job_id"),
                F.lit("UpdateJobStatus").alias("stage"),
                F.when(F.col("status") == "COMPLETED", "SUCCESS").otherwise("FAILED").alias("status"),
                (F.unix_seconds(iso_instant("last_updated_time")) + AUDIT_RETENTION_SECONDS).alias("delete_at"),
            ),
            f"{out_root}/audit",
        )
        store.append(new)
    queued = F.col("status") == "WAITING"
    attribute = lambda name: F.when(queued, F.col("custom_attributes")[name])
    return new.select(
        F.coalesce(attribute(C.CAUSE), "run_id").alias("source_run_id"), attribute(C.PLACE).cast("int").alias("position"),
        "job_id", "job_type", "status",
    )


# Versions before this instant form the snapshot; the rest is the merged batch.
MERGE_CUTOFF = "2026-03-01T00:00:00Z"


def run_state_merge(spark: SparkSession, data_dir: str, state_path: str | None = None, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Keep a current-state table up to date by merging a batch of new versions into it.

    The table is partitioned by a folder-safe form of job_type; each merge rewrites only the
    partitions the batch touches, so a repeated merge is a no-op.
    """
    runs = _runs(spark, data_dir)
    before = iso_instant("last_updated_time") < F.to_timestamp(F.lit(cutoff))
    ensure_checkpoint_dir(spark)
    path = state_path or work_path(spark, "run_state")
    snapshot = V.latest_state(runs.filter(before))
    with_part(snapshot).write.mode("overwrite").partitionBy("part").parquet(path)
    batch = runs.filter(~F.coalesce(before, F.lit(False)))
    merge_into_state(spark, batch, path)
    return spark.read.schema(SCHEMAS["job_runs"]).parquet(path).select(*RUN_COLUMNS)


def with_part(rows: DataFrame) -> DataFrame:
    """Add the partition of each row's job_type, as hex so that blank and NULL types stay apart."""
    return rows.withColumn("part", F.concat(F.lit("t"), F.coalesce(F.hex(F.encode("job_type", "UTF-8")), F.lit("-null"))))


def merge_into_state(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge ``batch`` into the current-state table at ``path`` (partitioned by ``part``).

    Only the partitions holding an affected run, before or after the merge, are
    rewritten; the new rows are checkpointed first so the table can be read and
    overwritten by the same job. A partition whose runs all moved to other job types
    is overwritten empty.
    """
    current = spark.read.schema(SCHEMAS["job_runs"]).parquet(path).select(*RUN_COLUMNS)
    ids = batch.select("run_id").distinct()
    held = current.join(ids, "run_id", "left_semi")
    merged = V.merge_latest(held, batch)
    parts = merged.select("job_type").unionByName(held.select("job_type")).distinct()
    rest = current.join(parts, current["job_type"].eqNullSafe(parts["job_type"]), "left_semi").join(ids, "run_id", "left_anti")
    result = with_part(merged.unionByName(rest)).checkpoint()
    # Job types are configuration: a few values.
    before, after = ({r.part for r in rows.select("part").distinct().collect()} for rows in (with_part(held), result))
    result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
    for part in before - after:
        spark.createDataFrame([], current.schema).write.mode("overwrite").parquet(f"{path}/part={part}")


# Retention cut-off for run versions, in epoch seconds.
EXPIRE_NOW = 1_773_532_800


def expire_run_versions(spark: SparkSession, data_dir: str, store_path: str | None = None, now: int = EXPIRE_NOW) -> DataFrame:
    """Drop versions whose delete time has passed, writing the kept rows as a new store snapshot."""
    runs = _runs(spark, data_dir)
    d = F.col("delete_at")
    kept = runs.filter(d.isNull() | (d <= 0) | (d > F.lit(now)))
    path = store_path or work_path(spark, "job_runs_retained")
    kept.write.mode("overwrite").parquet(path)
    return spark.read.schema(runs.schema).parquet(path)


def heartbeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest silence between consecutive RUNNING versions of each run."""
    return R.heartbeat_gaps(_runs(spark, data_dir))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each consecutive status pair over every run's versions."""
    return R.status_transitions(_runs(spark, data_dir))


def custom_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and distinct values per free-form run attribute."""
    return R.attribute_profile(_latest(spark, data_dir))


def classify_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every poll observation by the workflow's rules."""
    return R.classify_outcomes(table(spark, data_dir, "runner_observations"))


def run_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each outcome at every run's last observation, by runner."""
    last = R.last_outcomes(classify_observations(spark, data_dir))
    return last.groupBy("runner_type", "outcome", "job_status_norm").agg(F.count(F.lit(1)).alias("runs"))


def idle_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled jobs that may be triggered now."""
    return R.idle_jobs(table(spark, data_dir, "job_configs"), _latest(spark, data_dir))


# Evaluation time and limits of the stall report.
STALL_NOW = "2026-03-29T12:00:00Z"


def stalled_runs(spark: SparkSession, data_dir: str, now: str = STALL_NOW) -> DataFrame:
    """Live runs that went silent for 2 hours or outlived 24 hours."""
    return R.stalled_runs(_latest(spark, data_dir), now)


def expand_next_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-on jobs of successful runs, one hop."""
    return R.expand_next_jobs(_latest(spark, data_dir), table(spark, data_dir, "job_configs"))


def next_job_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """All configs reachable downstream of each config, with the fewest hops."""
    return R.reachability(spark, R.config_edges(table(spark, data_dir, "job_configs")))


def correlate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status row per correlation id."""
    return R.correlate_status(table(spark, data_dir, "status_events"))


def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: finished runs, successes, failures and their durations."""
    return R.duration_stats(_latest(spark, data_dir))


def run_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of run duration per job type."""
    return R.duration_percentiles(_latest(spark, data_dir))


def daily_job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily succeeded and failed runs per job type, by end day."""
    return R.daily_outcomes(_latest(spark, data_dir))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of non-concurrent jobs that overlap another run of the same job."""
    return R.overlapping_runs(_latest(spark, data_dir), table(spark, data_dir, "job_configs"))


def late_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status events that arrived more than an hour after their event time."""
    e = table(spark, data_dir, "status_events")
    lateness = F.unix_micros("received_at") - F.unix_micros("ts")
    late = e.filter(F.col("ts").isNotNull() & F.col("received_at").isNotNull() & (lateness > 3_600_000_000))
    return late.select(
        "correlation_id", "ts", "status", "received_at", (lateness / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds")
    )


def cluster_load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compute cluster and day: the most runs at one time, and the hours that runs took together."""
    return load.daily_load(load.run_intervals(_latest(spark, data_dir), table(spark, data_dir, "job_configs")))

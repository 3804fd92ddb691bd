"""Run-history analytics: outcomes, liveness, follow-on jobs, durations and overlaps.

These are reports over the rows the workflow leaves behind; none of them
launches, waits for or retries anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.functions.time import iso_instant, seconds_between, whole_seconds_between
from parityflow.operators.intervals import count_overlaps
from parityflow.operators.sequence import consecutive_pairs, rank_within
from parityflow.session import ensure_checkpoint_dir

# Poll cap of the status loop (120 polls, one a minute).
POLL_CAP = 120
SUCCESS_STATUSES = ("COMPLETED", "SUCCESS")
FINISHED_STATUSES = ("COMPLETED", "SUCCESS", "FAILED")


def normalized_job_status(df: DataFrame) -> F.Column:
    """One status vocabulary for both runners; the Databricks lifecycle pair is folded in."""
    lc, rs = F.col("life_cycle_state"), F.col("result_state")
    databricks = (
        F.when(lc.isin("PENDING", "RUNNING"), F.lit("RUNNING"))
        .when((lc == "TERMINATED") & (rs == "SUCCESS"), F.lit("SUCCESS"))
        .when((lc == "TERMINATED") | (lc == "INTERNAL_ERROR"), F.lit("FAILED"))
    )
    return F.when(F.col("runner_type") == "Databricks", databricks).otherwise(F.col("job_status"))


def classify_outcomes(observations: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Outcome of every distinct observation by the workflow's rules, first match wins.

    Unknown runner -> ERROR; trigger failure -> FINAL; poll cap reached -> ERROR
    (tested before the status, so a late success is an error); running -> LIVE;
    anything else -> FINAL. ``carry`` names more columns to keep.
    """
    obs = observations.distinct().withColumn("job_status_norm", normalized_job_status(observations))
    outcome = (
        F.when(~F.coalesce(F.col("runner_type").isin("ECS_Fargate", "Databricks"), F.lit(False)), F.lit("ERROR"))
        .when(F.col("trigger_status") == "TRIGGER_FAILED", F.lit("FINAL"))
        .when(F.col("poll_count") >= POLL_CAP, F.lit("ERROR"))
        .when(F.col("job_status_norm") == "RUNNING", F.lit("LIVE"))
        .otherwise(F.lit("FINAL"))
    )
    return obs.select("run_id", "observed_at", "poll_count", "runner_type", "job_status_norm", outcome.alias("outcome"), *carry)


def last_outcomes(classified: DataFrame) -> DataFrame:
    """Each run's last observation: greatest poll count, ties to the latest time."""
    k = F.struct("poll_count", "observed_at", "runner_type", "outcome", "job_status_norm")
    return classified.groupBy("run_id").agg(F.max(k).alias("__k")).select("run_id", "__k.*")


def idle_jobs(configs: DataFrame, latest: DataFrame) -> DataFrame:
    """Enabled configs with no running run, or that allow concurrent runs."""
    running = latest.filter(F.col("status") == "RUNNING").groupBy("job_id", "job_type").agg(
        F.count(F.lit(1)).alias("running_runs")
    )
    j = configs.join(running, ["job_id", "job_type"], "left").withColumn(
        "running_runs", F.coalesce("running_runs", F.lit(0)).cast("bigint")
    )
    keep = F.coalesce(F.col("enabled"), F.lit(False)) & (
        (F.col("running_runs") == 0) | F.coalesce(F.col("concurrent_runs_enabled"), F.lit(False))
    )
    return j.filter(keep).select("job_id", "job_type", "concurrent_runs_enabled", "running_runs")


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "")


def stalled_runs(latest: DataFrame, now_text: str, max_silence_s: int = 7200, max_age_s: int = 86400) -> DataFrame:
    """Live runs past the overall time limit (EXPIRED) or silent too long (SILENT)."""
    now = F.to_timestamp(F.lit(now_text))
    start = F.when(_blank("start_time"), iso_instant("last_updated_time")).otherwise(iso_instant("start_time"))
    x = latest.filter(F.col("status") == "RUNNING").withColumn("__start", start)
    x = x.withColumn(
        "__seen", F.when(_blank("last_heartbeat_time"), F.col("__start")).otherwise(iso_instant("last_heartbeat_time"))
    )
    reason = (
        F.when(seconds_between("__start", now) >= max_age_s, F.lit("EXPIRED"))
        .when(seconds_between("__seen", now) >= max_silence_s, F.lit("SILENT"))
    )
    x = x.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return x.select(
        "run_id", "job_id", "job_type", "start_time", "last_heartbeat_time",
        whole_seconds_between("__seen", now).alias("silent_seconds"), "reason",
    )


def expand_next_jobs(latest: DataFrame, configs: DataFrame) -> DataFrame:
    """One child row per next_jobs entry of each successful run's config (one hop)."""
    keys = ["job_id", "job_type"]
    cfg = configs.dropDuplicates(keys)
    parents = latest.filter(F.col("status").isin(*SUCCESS_STATUSES)).select("run_id", *keys)
    kids = parents.join(cfg.select(*keys, "next_jobs"), keys, "inner").select(
        F.col("run_id").alias("parent_run_id"), F.posexplode("next_jobs").alias("position", "child")
    )
    known = cfg.select(F.col("job_id").alias("__cid"), F.col("job_type").alias("__ctype"), F.lit(True).alias("__found"))
    j = kids.join(
        known, (F.col("child.id") == F.col("__cid")) & (F.col("child.type") == F.col("__ctype")), "left"
    )
    return j.select(
        "parent_run_id",
        F.col("position").cast("int"),
        F.col("child.id").alias("child_job_id"),
        F.col("child.type").alias("child_job_type"),
        F.coalesce("__found", F.lit(False)).alias("child_config_found"),
    )


def config_edges(configs: DataFrame) -> DataFrame:
    """Distinct edges config -> config through next_jobs links that name an existing config."""
    keys = ["job_id", "job_type"]
    cfg = configs.select(*keys, "next_jobs").dropDuplicates(keys)
    e = cfg.select(*keys, F.explode("next_jobs").alias("n")).select(
        *keys, F.col("n.id").alias("dst_id"), F.col("n.type").alias("dst_type")
    )
    nodes = cfg.select(F.col("job_id").alias("dst_id"), F.col("job_type").alias("dst_type"))
    return e.join(nodes, ["dst_id", "dst_type"], "inner").distinct()


def reachability(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """All (source, reached) pairs with the fewest hops, by breadth-first rounds of joins.

    Each round joins the newest frontier with the edge list and keeps only pairs
    not reached before, so it ends when a round adds nothing. Each round's pairs are
    checkpointed once and never written again.
    """
    ensure_checkpoint_dir(spark)
    src = ["job_id", "job_type"]
    reached = edges.select(*src, F.col("dst_id").alias("reach_job_id"), F.col("dst_type").alias("reach_job_type"), F.lit(1).alias("depth")).checkpoint()
    frontier, rounds = reached, [reached]
    step = edges.select(F.col("job_id").alias("reach_job_id"), F.col("job_type").alias("reach_job_type"), "dst_id", "dst_type")
    depth = 1
    while True:
        depth += 1
        nxt = (
            frontier.join(step, ["reach_job_id", "reach_job_type"], "inner")
            .select(*src, F.col("dst_id").alias("reach_job_id"), F.col("dst_type").alias("reach_job_type"))
            .distinct()
            .join(reached.select(*src, "reach_job_id", "reach_job_type"), src + ["reach_job_id", "reach_job_type"], "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        rounds.append(nxt)
        reached = reduce(DataFrame.unionByName, rounds)
        frontier = nxt
    return reached.select(*src, "reach_job_id", "reach_job_type", F.col("depth").cast("int"))


def correlate_status(events: DataFrame) -> DataFrame:
    """Fold STARTED and COMPLETED/FAILED events into one row per correlation id.

    The final event is the latest COMPLETED or FAILED by ts, ties to FAILED; the
    status is STARTED when there is none. start_ts is the earliest STARTED ts.
    """
    e = events.filter(F.col("ts").isNotNull() & F.col("status").isin("STARTED", "COMPLETED", "FAILED"))
    e = e.select("correlation_id", "ts", "status").distinct()
    final = F.when(
        F.col("status") != "STARTED",
        F.struct(F.col("ts"), (F.col("status") == "FAILED").alias("f"), F.col("status").alias("s")),
    )
    g = e.groupBy("correlation_id").agg(
        F.min(F.when(F.col("status") == "STARTED", F.col("ts"))).alias("start_ts"),
        F.max(final).alias("__fin"),
    )
    return g.select(
        "correlation_id",
        F.coalesce(F.col("__fin.s"), F.lit("STARTED")).alias("status"),
        "start_ts",
        F.col("__fin.ts").alias("end_ts"),
    )


def finished_runs(latest: DataFrame) -> DataFrame:
    """Finished latest states with both times set, and their duration in seconds."""
    f = latest.filter(
        F.col("status").isin(*FINISHED_STATUSES) & (F.col("start_time") != "") & (F.col("end_time") != "")
    )
    return f.withColumn("duration", seconds_between(iso_instant("start_time"), iso_instant("end_time")))


def duration_stats(latest: DataFrame) -> DataFrame:
    f = finished_runs(latest)
    ok = F.col("status").isin(*SUCCESS_STATUSES)
    return f.groupBy("job_id", "job_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("succeeded"),
        F.sum(F.when(F.col("status") == "FAILED", 1).otherwise(0)).cast("bigint").alias("failed"),
        F.avg("duration").alias("avg_seconds"),
        F.max("duration").alias("max_seconds"),
    )


def duration_percentiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per job type: exact run count, approximate median and 95th percentile (rank error 1/accuracy)."""
    f = finished_runs(latest)
    q = F.percentile_approx("duration", [0.5, 0.95], accuracy)
    return f.groupBy("job_type").agg(F.count(F.lit(1)).alias("runs"), q.alias("__q")).select(
        "job_type", "runs", F.col("__q")[0].alias("p50_seconds"), F.col("__q")[1].alias("p95_seconds")
    )


def daily_outcomes(latest: DataFrame) -> DataFrame:
    f = latest.filter(F.col("status").isin(*FINISHED_STATUSES) & (F.col("end_time") != ""))
    f = f.withColumn("end_date", F.to_date(iso_instant("end_time")))
    return f.groupBy("end_date", "job_type").agg(
        F.sum(F.when(F.col("status").isin(*SUCCESS_STATUSES), 1).otherwise(0)).cast("bigint").alias("succeeded"),
        F.sum(F.when(F.col("status") == "FAILED", 1).otherwise(0)).cast("bigint").alias("failed"),
    )


def _blocks_of(df: DataFrame, moment: str, levels: int) -> DataFrame:
    """The block of each size that holds a moment; blocks are 1, 2, 4, ... microseconds long."""
    return df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels)))).withColumn(
        "block", F.expr(f"shiftright({moment}, level)")
    )


def _blocks_within(df: DataFrame, start: str, end: str, levels: int) -> DataFrame:
    """The blocks that make up [start, end): disjoint, and at most one of each size at either side."""
    first, last = f"-shiftright(-({start}), level)", f"shiftright({end}, level)"
    return (
        df.withColumn("__side", F.explode(F.sequence(F.lit(0), F.lit(2 * levels + 1))))
        .withColumn("level", F.expr("shiftright(__side, 1)"))
        .withColumn("__first", F.expr(first))
        .withColumn("__last", F.expr(last))
        .where("__first < __last AND if(__side % 2 = 0, __first, __last) % 2 != 0")
        .withColumn("block", F.expr("if(__side % 2 = 0, __first, __last - 1)"))
        .drop("__side", "__first", "__last")
    )


def _held_backward(proper: DataFrame, backward: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs of a run that ends before it starts and one that holds both of its times, listed for either run."""
    proper = proper.join(backward.select(*keys).distinct(), keys, "left_semi")
    levels = (proper.agg(F.max(F.col("e") - F.col("s"))).first()[0] or 0).bit_length()
    held = _blocks_within(proper, "s + 1", "e", levels).select(*keys, "level", "block", "run_id", "e").join(
        _blocks_of(backward, "e", levels).select(*keys, "level", "block", F.col("run_id").alias("other"), F.col("s").alias("late")),
        [*keys, "level", "block"],
    ).filter("late < e").withColumn("n", F.lit(1).cast("bigint"))
    holding = held.select(F.col("other").alias("run_id"), *keys, "n", F.col("run_id").alias("other"))
    return held.select("run_id", *keys, "n", "other").unionByName(holding)


def overlapping_runs(latest: DataFrame, configs: DataFrame) -> DataFrame:
    """Runs of non-concurrent jobs whose [start, end) overlaps another run of the same job.

    Pairs are not listed: starts and ends are gone through in order of time, two rows a run, however many others it overlaps.

    Only a run that ends before it starts is paired with the runs that hold both of its times. They
    are found by blocks of time, among the runs of jobs that have such a run.
    """
    keys = ["job_id", "job_type"]
    jobs = configs.filter(F.col("concurrent_runs_enabled") == F.lit(False)).select(*keys).dropDuplicates()
    start = iso_instant("start_time")
    end = F.when(F.col("end_time") == "", start + F.expr("INTERVAL 24 HOURS")).otherwise(iso_instant("end_time"))
    ensure_checkpoint_dir(latest.sparkSession)
    runs = (
        latest.join(jobs, keys, "left_semi")
        .filter(F.col("start_time") != "")
        .select("run_id", *keys, F.unix_micros(start).alias("s"), F.unix_micros(end).alias("e"))
        .dropna(subset=["run_id", "s", "e"])
        .checkpoint()
    )
    found = count_overlaps(runs.filter("s <= e"), "run_id", keys)
    backward = runs.filter("s > e")
    if not backward.isEmpty():
        found = found.unionByName(_held_backward(runs.filter("s < e"), backward, keys))
    found = found.groupBy("run_id", *keys).agg(F.sum("n").alias("overlaps"), F.min("other").alias("first_overlap_run_id"))
    return found.filter("overlaps > 0")


def _version_order() -> list:
    return [iso_instant("last_updated_time").asc_nulls_first(), F.col("last_updated_time").asc()]


def heartbeat_gaps(runs: DataFrame) -> DataFrame:
    """Per run with two or more RUNNING versions: their count and the longest gap between them."""
    r = runs.filter(F.col("status") == "RUNNING").dropDuplicates(["run_id", "last_updated_time"])
    r = r.select("run_id", "last_updated_time", iso_instant("last_updated_time").alias("t"))
    ranked = rank_within(runs.sparkSession, r, "run_id", _version_order())
    gaps = consecutive_pairs(ranked, "run_id", ["t"]).select("run_id", seconds_between("prev_t", "t").alias("gap"))
    counts = ranked.groupBy("run_id").agg(F.count(F.lit(1)).alias("running_versions"))
    g = counts.filter(F.col("running_versions") >= 2).join(gaps.groupBy("run_id").agg(F.max("gap").alias("max_gap_seconds")), "run_id", "left")
    return g.select("run_id", "running_versions", "max_gap_seconds")


def status_transitions(runs: DataFrame) -> DataFrame:
    """Counts of each consecutive (from_status, to_status) pair over every run's versions."""
    r = runs.dropDuplicates(["run_id", "last_updated_time"]).select("run_id", "last_updated_time", "status")
    ranked = rank_within(runs.sparkSession, r, "run_id", _version_order())
    pairs = consecutive_pairs(ranked, "run_id", ["status"])
    return pairs.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def attribute_profile(latest: DataFrame) -> DataFrame:
    """Per custom attribute name: runs holding it and its distinct non-NULL values."""
    e = latest.select("run_id", F.explode("custom_attributes").alias("attribute", "value"))
    return e.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("value").alias("distinct_values")
    )

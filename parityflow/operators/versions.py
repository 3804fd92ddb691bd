"""Versioned state over an append-only run store.

Every status change or heartbeat of a run is a new row keyed by
(run_id, last_updated_time). The version text comes in several ISO-8601 forms,
so versions are ordered by the instant they denote, ties broken by the greater
text. Current state, exact versions and histories are derived views.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parityflow.functions.time import iso_instant, iso_seconds_z
from parityflow.operators.sequence import rank_within
from parityflow.session import ensure_checkpoint_dir
from parityflow.sources.tables import RUN_COLUMNS


def _newest_first(version: str) -> list[Column]:
    return [iso_instant(version).desc_nulls_last(), F.col(version).desc_nulls_last()]


def latest_state(df: DataFrame, keys: list[str] | None = None, version: str = "last_updated_time") -> DataFrame:
    """Newest row per key, every column unchanged.

    A top-1 window per key: Spark plans it with a group limit before the sort, so
    only candidate rows of each key survive to the window.
    """
    keys = keys or ["run_id"]
    w = Window.partitionBy(*keys).orderBy(*_newest_first(version))
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def distinct_versions(df: DataFrame, keys: list[str] | None = None, version: str = "last_updated_time") -> DataFrame:
    """One row per (key, version); rows equal in those are copies."""
    return df.dropDuplicates((keys or ["run_id"]) + [version])


def number_versions(df: DataFrame, key: str = "run_id", version: str = "last_updated_time") -> DataFrame:
    """Add ``version_number``: 1 for the oldest version of a key, rising in time order.

    Positions come from a range-partitioned rank, so a run with a very long
    history is not sorted in one task.
    """
    order = [iso_instant(version).asc_nulls_first(), F.col(version).asc()]
    return rank_within(df.sparkSession, df, key, order, "version_number")


def runs_named_in(runs: DataFrame, requests: DataFrame, col: str = "run_id") -> DataFrame:
    """Only the versions of runs that the requests name (a semi join, so the store shrinks early)."""
    ids = requests.select(F.col(col).alias("run_id")).filter(F.col("run_id").isNotNull()).distinct()
    return runs.join(ids, "run_id", "left_semi")


def state_at(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Per request, the exact version asked for, or the latest when none is given.

    An exact version is matched text for text; this is not an as-of lookup.
    Requests that find no row, or name no run, are absent. Output: request_id plus the run row.
    """
    # The requested runs' versions are read once and feed both lookups.
    ensure_checkpoint_dir(requests.sparkSession)
    runs_r = runs_named_in(runs, requests).checkpoint()
    named = requests.filter(F.col("run_id") != "")
    req = named.select("request_id", F.col("run_id").alias("__rid"), F.col("last_updated_time").alias("__v"))
    given = F.col("__v").isNotNull() & (F.col("__v") != "")
    latest = latest_state(runs_r)
    exact = distinct_versions(runs_r)
    by_latest = req.filter(~given).join(latest, F.col("__rid") == F.col("run_id"), "inner")
    by_version = req.filter(given).join(
        exact, (F.col("__rid") == F.col("run_id")) & (F.col("__v") == F.col("last_updated_time")), "inner"
    )
    cols = ["request_id"] + RUN_COLUMNS
    return by_latest.select(*cols).unionByName(by_version.select(*cols))


def run_history(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Every distinct version of the runs named in the requests, numbered in time order."""
    versions = distinct_versions(runs_named_in(runs, requests))
    return number_versions(versions).select(
        "run_id", "last_updated_time", F.col("version_number").cast("int"), "status"
    )


def last_successful_start(jobs: DataFrame, runs: DataFrame, success: tuple[str, ...] = ("COMPLETED",)) -> DataFrame:
    """Per job (job_id, job_type): start_time text of its latest successful version.

    Every version counts, not only the latest state, and the status filter runs
    before the top-1. Greatest start instant wins, ties to the greater text; NULL
    when the job has no successful version. Partial aggregation runs map-side,
    so a job with a large share of runs does not overload one task.
    """
    cand = runs.filter(F.col("status").isin(*success)).select(
        "job_id", "job_type", F.struct(iso_instant("start_time").alias("t"), F.col("start_time").alias("s")).alias("__k")
    )
    best = cand.groupBy("job_id", "job_type").agg(F.max("__k").alias("__k"))
    keys = jobs.select("job_id", "job_type").dropDuplicates()
    return null_safe_left_join(keys, best, ["job_id", "job_type"]).select(
        "job_id", "job_type", F.col("__k.s").alias("last_successful_start_time")
    )


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where NULL keys match each other; the keys stay as they are on the left."""
    named = right.withColumnsRenamed({k: f"__{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return left.join(named, same, "left").drop(*[f"__{k}" for k in keys])


def heartbeat_rows(latest: DataFrame, now_text: str) -> DataFrame:
    """A new version for each live run: copied state, version and heartbeat set to ``now``."""
    stamp = iso_seconds_z(F.to_timestamp(F.lit(now_text)))
    return (
        latest.filter(F.col("status") == "RUNNING")
        .withColumn("last_updated_time", stamp)
        .withColumn("last_heartbeat_time", stamp)
        .select(*RUN_COLUMNS)
    )


def merge_latest(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge new versions into a current-state snapshot; the newest version per run wins.

    The snapshot holds one row per run, so the union stays small per key and a
    repeated merge of the same batch changes nothing.
    """
    return latest_state(snapshot.select(*RUN_COLUMNS).unionByName(batch.select(*RUN_COLUMNS)))


def attach_config(runs: DataFrame, configs: DataFrame, name: str = "job_config") -> DataFrame:
    """Keep run fields at the top level and nest the run's whole config row under ``name``.

    A left join on (job_id, job_type); runs without a config get NULL.
    """
    keys = ["job_id", "job_type"]
    cfg = configs.dropDuplicates(keys).select(
        F.col("job_id").alias("__cj"), F.col("job_type").alias("__ct"), F.struct(*[F.col(c) for c in configs.columns]).alias(name)
    )
    j = runs.join(cfg, (F.col("job_id") == F.col("__cj")) & (F.col("job_type") == F.col("__ct")), "left")
    return j.drop("__cj", "__ct")


def changed_since(source: DataFrame, marks: DataFrame, keys: list[str], change_col: str, mark_col: str = "mark") -> DataFrame:
    """Rows of ``source`` changed at or after their job's mark; all rows of a job whose mark is NULL.

    ``marks`` has one row per key with its high-water mark. For a single mark,
    filter with a literal instead so the predicate reaches the scan. NULL keys match each
    other, so a job without a type has a mark too.
    """
    j = null_safe_left_join(source, marks.select(*keys, F.col(mark_col).alias("__mark")), keys)
    return j.filter(F.col("__mark").isNull() | (F.col(change_col) >= F.col("__mark"))).drop("__mark")


def append_state(changes: DataFrame, now_text: str, version: str = "last_updated_time") -> DataFrame:
    """New version rows for status changes or heartbeats.

    A NULL or empty version becomes ``now``, written to the second as
    'YYYY-MM-DDTHH:MM:SSZ'; given versions are kept as they are.
    """
    stamp = iso_seconds_z(F.to_timestamp(F.lit(now_text)))
    v = F.col(version)
    return changes.withColumn(version, F.when(v.isNull() | (v == ""), stamp).otherwise(v))

"""The end of polled runs: their final status, and the runs that follow a success."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parityflow.functions.time import iso_instant, iso_micros_z, iso_seconds_z
from parityflow.operators.runs import classify_outcomes, expand_next_jobs
from parityflow.operators.versions import latest_state
from parityflow.sources.tables import RUN_COLUMNS

LIVE = ("WAITING", "RUNNING")
#: Attributes of a queued run that name the run it follows and its place among that run's next jobs.
CAUSE, PLACE = "source_run_id", "source_position"


def final_polls(observations: DataFrame) -> DataFrame:
    """Outcome of each run's last poll: ``run_id, observed_at, outcome, status``.

    ``status`` is what the run ends with, NULL unless the outcome is FINAL. Of several last polls the
    least favourable counts: FINAL and success need all of them to agree.
    """
    success = F.coalesce(F.col("job_status_norm") == "SUCCESS", F.lit(False))
    poll = F.struct(
        "poll_count",
        "observed_at",
        (F.col("outcome") != "FINAL").alias("open"),
        F.col("trigger_status").eqNullSafe("TRIGGER_FAILED").alias("not_started"),
        (~success).alias("unsuccessful"),
        "outcome",
    )
    last = classify_outcomes(observations, carry=("trigger_status",)).groupBy("run_id").agg(F.max(poll).alias("p"))
    status = (
        F.when(F.col("p.open"), F.lit(None))
        .when(F.col("p.not_started"), F.lit("TRIGGER_FAILED"))
        .when(F.col("p.unsuccessful"), F.lit("FAILED"))
        .otherwise(F.lit("COMPLETED"))
    )
    return last.select("run_id", "p.observed_at", "p.outcome", status.alias("status"))


def closing_versions(store: DataFrame, polls: DataFrame) -> DataFrame:
    """A last version for each live run whose polls are final, in the columns of the run store.

    The version's time follows from the run's last live version and its last poll. So a store that has the
    version already gives exactly the same one again, which tells a repeated run what is done. Runs that ended in another way stay as they are.
    """
    live = latest_state(store.filter(F.col("status").isin(*LIVE)))
    ended = store.filter(~F.col("status").isin(*LIVE)).groupBy("run_id").agg(F.max(iso_instant("last_updated_time")).alias("ended"))
    after_live = iso_instant("last_updated_time") + F.expr("INTERVAL 1 MICROSECOND")
    closed = (
        live.join(polls.filter(F.col("status").isNotNull()).withColumnRenamed("status", "final"), "run_id")
        .withColumn("closed", F.greatest(F.col("observed_at"), after_live))
        .join(ended, "run_id", "left")
        .filter(F.col("ended").isNull() | (F.col("ended") == F.col("closed")) | (F.col("ended") < iso_instant("last_updated_time")))
    )
    new = {"status": F.col("final"), "last_updated_time": iso_micros_z("closed"), "end_time": iso_seconds_z("observed_at")}
    return closed.select(*[new.get(c, F.col(c)).alias(c) for c in RUN_COLUMNS])


def queued_runs(closed: DataFrame, configs: DataFrame) -> DataFrame:
    """A waiting run for each configured next job of the runs closed as COMPLETED.

    Its id is derived from the run it follows and its place in the list, so the same success can't queue it twice.
    """
    done = closed.filter(F.col("status") == "COMPLETED")
    children = expand_next_jobs(done, configs).filter("child_config_found")
    place = F.col("position").cast("string")
    digest = F.md5(F.concat_ws("/", "parent_run_id", place))
    run_id = F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    new = {
        "run_id": run_id,
        "last_updated_time": F.col("last_updated_time"),
        "job_id": F.col("child_job_id"),
        "job_type": F.col("child_job_type"),
        "trigger_type": F.lit("SCHEDULER"),
        "status": F.lit("WAITING"),
        "mark_for_delete": F.lit(False),
        "custom_attributes": F.create_map(F.lit(CAUSE), F.col("parent_run_id"), F.lit(PLACE), place),
        "delete_at": F.lit(0).cast("bigint"),
    }
    unset = F.lit("")
    since = done.select(F.col("run_id").alias("parent_run_id"), "last_updated_time")
    return children.join(since, "parent_run_id").select(
        *[new.get(c, F.lit(None).cast("string") if c == "error" else unset).alias(c) for c in RUN_COLUMNS]
    )

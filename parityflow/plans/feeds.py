"""Jobs over the records that feeds offer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.operators import feeds as R
from parityflow.operators.presteps import normalize_pre_steps
from parityflow.operators.versions import last_successful_start
from parityflow.plans.common import table
from parityflow.session import ensure_checkpoint_dir, work_path
from parityflow.sources.appended import AppendedTable
from parityflow.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

EXTRACT_COLUMNS = ["job_id", "job_type", "record_id", "record_key", "changed_at", "body"]
CLEAN = (
    "source_name string, record_key string, record_id string, changed_at timestamp, "
    "name string, rank bigint, active boolean"
)
QUARANTINE = SCHEMAS["source_records"] + ", reason string"


def incremental_feed_read(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Give every job the records of its feed that changed since its last successful run.

    Writes ``jobs`` (the feed and mark of each job; a job without a readable feed name has none) and
    ``extracts``, with a folder for each job. Returns the rows of all extracts.
    """
    root = out_root or work_path(spark, "feed_read")
    configs = table(spark, data_dir, "job_configs")
    marks = last_successful_start(configs, table(spark, data_dir, "job_runs"))
    R.job_feeds(configs, normalize_pre_steps(configs), marks).write.mode("overwrite").parquet(f"{root}/jobs")
    jobs = spark.read.parquet(f"{root}/jobs")
    without = jobs.filter("feed IS NULL").count()
    if without:
        log.warning("%d jobs have no readable feed name and read nothing; see %s/jobs", without, root)
    # Folder names: encoded, so that every id gives a valid one of its own.
    job = F.concat_ws("~", F.url_encode("job_id"), F.url_encode("job_type"))
    extracts = R.changed_for_jobs(table(spark, data_dir, "source_records"), jobs).withColumn("job", job)
    # Rebalancing gives a small extract one file and splits a large one over several tasks.
    extracts.hint("rebalance", "job").write.mode("overwrite").partitionBy("job").parquet(f"{root}/extracts")
    schema = f"job_id string, job_type string, {SCHEMAS['source_records']}, job string"
    return spark.read.schema(schema).parquet(f"{root}/extracts").select(*EXTRACT_COLUMNS)


def load_records(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Load feed records into the clean table under ``root`` and return the table.

    The clean table keeps the newest readable record of every entity. Loading records in
    several parts, in any order or again gives the same table. Unreadable ones go to the quarantine table, once each.
    """
    ensure_checkpoint_dir(spark)
    clean, quarantine = AppendedTable(spark, f"{root}/clean", CLEAN), AppendedTable(spark, f"{root}/quarantine", QUARANTINE)
    clean.append(R.newest_of_each(R.typed_records(records)))
    clean.fold(R.newest_of_each)
    bad = records.withColumn("reason", R.unreadable_reason()).filter("reason IS NOT NULL").distinct()
    new = bad.join(quarantine.read().select("record_id"), "record_id", "left_anti").checkpoint()
    if not new.isEmpty():
        quarantine.append(new.select(*quarantine.read().columns))
    return clean.read()


def silver_load_records(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The newest readable version of every entity of every feed, with typed fields."""
    return load_records(spark, table(spark, data_dir, "source_records"), out_root or work_path(spark, "feed_records"))

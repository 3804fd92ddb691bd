"""Feed records: extracts of jobs, loads in parts, and the quarantine. The rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from parityflow.operators.versions import changed_since, last_successful_start
from parityflow.plans.common import table
from parityflow.plans.feeds import incremental_feed_read, load_records
from parityflow.session import work_path

SCHEMA = "record_id string, source_name string, record_key string, changed_at timestamp, body string"


def rows(df):
    return sorted(map(str, df.collect()))


def test_extracts_lie_apart_and_jobs_without_a_feed_are_reported(spark, sf001):
    root = work_path(spark, "feed_read_test")
    found = incremental_feed_read(spark, sf001, root)
    per_job = spark.read.parquet(f"{root}/extracts").groupBy("job").agg(F.countDistinct("job_id", "job_type").alias("jobs"))
    assert per_job.count() > 1 and per_job.filter("jobs != 1").isEmpty()
    without = spark.read.parquet(f"{root}/jobs").filter("feed IS NULL")
    assert not without.isEmpty()
    assert without.join(found, ["job_id", "job_type"], "left_semi").isEmpty()


def test_a_job_without_a_type_has_a_mark_too(spark):
    runs = spark.createDataFrame(
        [("a", None, "COMPLETED", "2026-01-02T00:00:00Z"), ("a", "x", "FAILED", "2026-01-09T00:00:00Z")],
        "job_id string, job_type string, status string, start_time string",
    )
    marks = last_successful_start(runs, runs)
    assert {(r.job_type, r.last_successful_start_time) for r in marks.collect()} == {(None, "2026-01-02T00:00:00Z"), ("x", None)}
    source = spark.createDataFrame([("a", None, "2026-01-01"), ("a", None, "2026-01-03"), ("a", "x", "2026-01-01")], "job_id string, job_type string, at string")
    new = changed_since(source, marks.withColumnRenamed("last_successful_start_time", "mark"), ["job_id", "job_type"], "at")
    assert {(r.job_type, r["at"]) for r in new.collect()} == {(None, "2026-01-03"), ("x", "2026-01-01")}


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1, 0]])
def test_loading_in_parts_gives_the_table_of_one_load(spark, sf001, order):
    records = table(spark, sf001, "source_records")
    root, whole = work_path(spark, "parts"), load_records(spark, records, work_path(spark, "whole"))
    for i in order:
        part = load_records(spark, records.filter(F.pmod(F.xxhash64("record_id"), F.lit(3)) == i), root)
    assert rows(part) == rows(whole)


def test_unreadable_records_are_quarantined_once_and_hide_nothing(spark):
    records = spark.createDataFrame(
        [
            ("r1", "F", "k", None, '{"name": "", "rank": 1.5, "active": "yes"}'),
            ("r2", "F", "k", None, "{broken"),
            ("r3", None, "k", None, "{}"),
            ("r4", "F", "k", None, None),
            ("r5", "f", "k", None, '{"rank": 7, "active": true, "name": null}'),
            ("r2", "F", "k", None, "{broken"),
        ],
        SCHEMA,
    )
    root = work_path(spark, "quarantine_test")
    want = {("F", "k", "r1", None, "", None, None), ("f", "k", "r5", None, None, 7, True)}
    for _ in range(2):
        assert set(map(tuple, load_records(spark, records, root).collect())) == want
        bad = spark.read.parquet(f"{root}/quarantine/data/*").select("record_id", "reason")
        assert sorted(map(tuple, bad.collect())) == [("r2", "BODY_NOT_AN_OBJECT"), ("r3", "NO_SOURCE_NAME"), ("r4", "NO_BODY")]

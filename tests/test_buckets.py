"""Lookups in a run store laid out by run id."""

import re
from parityflow.plans.common import table
from parityflow.session import work_path
from parityflow.sources.buckets import append_versions, versions_named_in


def test_requests_without_a_run_id_read_nothing(spark, sf0001):
    path = work_path(spark, "run_store_test")
    append_versions(table(spark, sf0001, "job_runs"), path)
    assert versions_named_in(spark, path, spark.createDataFrame([(None,)], "run_id string")).isEmpty()

"""Pre-step classification and side-config pulls on configs the test builds."""

import json

CFG = "job_id string, job_type string, pre_steps string"


def test_only_declared_side_tables_are_read(spark, sf0001):
    from parityflow.plans.dispatch import side_tables

    names = ["customer", "job_runs", "service_conf*", "service_config"]
    assert list(side_tables(spark, sf0001, names)) == ["service_config"]

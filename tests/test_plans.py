"""Physical plan properties the jobs rely on at scale."""

import pytest

from parityflow.plans import dispatch, logs, migration, recon, runs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NO_PYTHON = [
    recon.instrument_recon_hash,
    recon.instrument_recon_columns,
    recon.current_alt_ids_recon,
    runs.latest_run_state,
    runs.correlate_status,
    runs.classify_observations,
    runs.overlapping_runs,
    logs.invocation_summary,
    logs.parse_step_logs,
    dispatch.enrich_runs_with_pre_steps,
]


@pytest.mark.parametrize("job", NO_PYTHON, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    p = plan_of(job(spark, sf0001))
    assert "Python" not in p and "ArrowEval" not in p and "BatchEval" not in p


@pytest.mark.parametrize("job", [recon.instrument_recon_hash, recon.instrument_recon_columns, recon.current_alt_ids_recon], ids=lambda j: j.__name__)
def test_reconciliation_joins_are_not_nested_loops(spark, sf0001, job):
    p = plan_of(job(spark, sf0001))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_hash_compare_shuffles_each_side_once(spark, sf0001):
    p = plan_of(recon.instrument_recon_hash(spark, sf0001))
    assert p.count("Exchange hashpartitioning") == 2


def test_top1_windows_use_a_group_limit(spark, sf0001):
    assert "WindowGroupLimit" in plan_of(runs.latest_run_state(spark, sf0001))
    assert "WindowGroupLimit" in plan_of(recon.current_alt_ids(spark, sf0001))


def test_high_water_mark_reaches_the_scan(spark, sf0001):
    p = plan_of(migration.instrument_changed_since_last_run(spark, sf0001))
    assert "GreaterThanOrEqual(DT_CHG_GRD" in p


def test_scans_read_only_needed_columns(spark, sf0001):
    p = plan_of(runs.last_successful_start(spark, sf0001))
    assert "custom_attributes" not in p and "error:string" not in p

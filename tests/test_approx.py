"""Approximate jobs stay within their stated error of the exact answer."""

import math
import os

import duckdb
import pytest

from parityflow.plans import logs, runs


def within_count(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def within_rank(value, values, q):
    values = sorted(values)
    n = len(values)
    lo = values[max(1, math.floor((q - 0.01) * n)) - 1]
    hi = values[min(n, math.ceil((q + 0.01) * n)) - 1]
    return lo - 1e-9 <= value <= hi + 1e-9


def test_duration_percentiles_by_group(spark, sf001):
    summary = logs.invocation_summary(spark, sf001).filter("has_report").collect()
    per = {}
    for r in summary:
        per.setdefault(r["log_group"], []).append(r["duration_ms"])
    for r in logs.duration_percentiles_by_group(spark, sf001).collect():
        vals = per[r["log_group"]]
        assert r["invocations"] == len(vals)
        assert within_rank(r["p50_ms"], vals, 0.5) and within_rank(r["p99_ms"], vals, 0.99)


def test_run_duration_percentiles(spark, sf001):
    from parityflow.operators.runs import finished_runs
    from parityflow.operators.versions import latest_state
    from parityflow.plans.common import table

    fin = finished_runs(latest_state(table(spark, sf001, "job_runs"))).select("job_type", "duration").collect()
    per = {}
    for r in fin:
        per.setdefault(r["job_type"], []).append(r["duration"])
    for r in runs.run_duration_percentiles(spark, sf001).collect():
        vals = per[r["job_type"]]
        assert r["runs"] == len(vals)
        assert within_rank(r["p50_seconds"], vals, 0.5) and within_rank(r["p95_seconds"], vals, 0.95)

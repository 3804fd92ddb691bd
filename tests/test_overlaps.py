"""Overlapping runs of non-concurrent jobs against a pairwise check, on rows the test builds."""

import datetime as dt
import random

from parityflow.operators import intervals
from parityflow.operators.runs import overlapping_runs
from parityflow.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)


def iso(t):
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def run(rid, job, start, end):
    s = iso(start) if start else ""
    e = iso(end) if end else ""
    return (rid, "v1", job, "sourcing", "SCHEDULER", "COMPLETED", s, e, "", "", "", False, None, None, 0)


def brute(rows):
    spans = []
    for r in rows:
        if r[6] == "":
            continue
        s = dt.datetime.strptime(r[6], "%Y-%m-%dT%H:%M:%SZ")
        e = s + dt.timedelta(hours=24) if r[7] == "" else dt.datetime.strptime(r[7], "%Y-%m-%dT%H:%M:%SZ")
        spans.append((r[0], r[2], s, e))
    out = {}
    for a in spans:
        others = sorted(b[0] for b in spans if b[0] != a[0] and b[1] == a[1] and a[2] < b[3] and b[2] < a[3])
        if others:
            out[a[0]] = (len(others), others[0])
    return out


def test_band_join_matches_pairwise_check(spark):
    rnd = random.Random(3)
    rows = [
        run("edge1", "j", T0, T0 + dt.timedelta(hours=1)),
        run("edge2", "j", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)),  # touches, no overlap
        run("same1", "j", T0 + dt.timedelta(hours=5), T0 + dt.timedelta(hours=6)),
        run("same2", "j", T0 + dt.timedelta(hours=5), T0 + dt.timedelta(hours=5, minutes=1)),
        run("open", "j", T0 + dt.timedelta(hours=30), None),  # no end: start + 24 hours
        run("inside", "j", T0 + dt.timedelta(hours=50), T0 + dt.timedelta(hours=51)),
        run("backwards", "j", T0 + dt.timedelta(hours=52), T0 + dt.timedelta(hours=40)),
        run("unstarted", "j", None, None),
        run("other_job", "k", T0, T0 + dt.timedelta(hours=100)),
    ]
    for i in range(150):
        s = T0 + dt.timedelta(minutes=rnd.randint(0, 20000))
        rows.append(run(f"r{i:03d}", rnd.choice(["j", "k"]), s, s + dt.timedelta(minutes=rnd.randint(1, 600))))
    latest = spark.createDataFrame(rows, SCHEMAS["job_runs"])
    configs = spark.createDataFrame([("j", "sourcing", False), ("k", "sourcing", False)], "job_id string, job_type string, concurrent_runs_enabled boolean")
    got = {r["run_id"]: (r["overlaps"], r["first_overlap_run_id"]) for r in overlapping_runs(latest, configs).collect()}
    assert got == brute(rows)


def test_runs_that_all_overlap(spark):
    """Copies of one interval, runs around one another, and one that ends before it starts."""
    hour = dt.timedelta(hours=1)
    rows = [run(f"same{i:02d}", "j", T0, T0 + hour) for i in range(20)]
    rows += [run(f"nested{i:02d}", "j", T0 - i * hour, T0 + (i + 2) * hour) for i in range(1, 20)]
    rows += [run("a_backward", "j", T0 + 3 * hour, T0 - 2 * hour), run("moment", "j", T0 + hour / 2, T0 + hour / 2)]
    latest = spark.createDataFrame(rows, SCHEMAS["job_runs"])
    configs = spark.createDataFrame([("j", "sourcing", False)], "job_id string, job_type string, concurrent_runs_enabled boolean")
    got = {r["run_id"]: (r["overlaps"], r["first_overlap_run_id"]) for r in overlapping_runs(latest, configs).collect()}
    assert got == brute(rows)


def test_runs_that_last_through_many_parts(spark, monkeypatch):
    """Starts and ends are cut into many small parts, and few runs would be spread over blocks of time."""
    monkeypatch.setattr(intervals, "PART", 10)
    monkeypatch.setattr("parityflow.operators.runs._blocks_within", None)
    rnd = random.Random(8)
    rows = []
    for i in range(200):
        s = T0 + dt.timedelta(minutes=rnd.randint(0, 400))
        length = rnd.choice([0, 1, 5, 30, 300])
        rows.append(run(f"r{rnd.random()}", rnd.choice("jjk"), s, s + dt.timedelta(minutes=length)))
    latest = spark.createDataFrame(rows, SCHEMAS["job_runs"])
    configs = spark.createDataFrame([("j", "sourcing", False), ("k", "sourcing", False)], "job_id string, job_type string, concurrent_runs_enabled boolean")
    got = {r["run_id"]: (r["overlaps"], r["first_overlap_run_id"]) for r in overlapping_runs(latest, configs).collect()}
    assert got == brute(rows)

"""Streaming jobs on small landing folders the tests build, with a stop and restart."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parityflow.operators.alerts import throttle_alerts
from parityflow.operators.versions import latest_state
from parityflow.streaming import alerts as SA
from parityflow.streaming import logs as SL
from parityflow.streaming import run_state as SR
from parityflow.streaming import status as ST
from parityflow.streaming.common import last_fold, on_time, run_to_end

T0 = dt.datetime(2026, 2, 1, 0, 0, 0)
ALERTS = "alert_id string, throttle_key string, requested_at timestamp, subject string, send_ok boolean, received_at timestamp"
EVENTS = "correlation_id string, ts timestamp, status string, received_at timestamp, component string"


def folders():
    root = tempfile.mkdtemp(prefix="stream-test-")
    return [os.path.join(root, x) for x in ("landing", "out", "checkpoint")]


def land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def at(minutes, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def far_later(days):
    """A time far behind all made-up rows, to move the watermark on."""
    return T0 + dt.timedelta(days=100 + days)


@pytest.mark.parametrize("ttl", [600, 86_400])
def test_throttle_stream_restart_equals_batch(spark, ttl):
    landing, out, ckpt = folders()
    rows = []
    for i in range(240):
        m = i * 3
        # Arrivals are a few minutes after the request; every 17th arrives two hours late.
        rec = at(m + (120 if i % 17 == 0 else i % 5))
        rows.append((f"a{i:04d}", ["hot", "cold", None][i % 3] if i % 7 else "hot", at(m, i % 2), "made up", i % 4 != 0, rec))
    # One alert is stamped far ahead of its arrival, one has no time of arrival.
    rows.append(("ahead", "cold", at(5000), "made up", True, at(30)))
    rows.append(("untold", "hot", at(31), "made up", True, None))
    rows.sort(key=lambda r: r[5] or r[2])
    marks = [(f"mark{d}", "mark", far_later(d), "made up", True, far_later(d)) for d in (0, 10)]
    for part in (rows[:80], rows[80:160], rows[160:], marks[:1], marks[1:]):
        land(spark, part, ALERTS, landing)
        run_to_end(SA.start_throttle_stream(spark, landing, out, ckpt, ttl))
    labels = [(r["alert_id"], r["status"]) for r in SA.labelled_alerts(spark, out).collect() if r["throttle_key"] != "mark"]
    kept = on_time(spark.createDataFrame(rows, ALERTS), "requested_at")
    want = [(r["alert_id"], r["status"]) for r in throttle_alerts(kept, ttl_seconds=ttl).collect()]
    assert sorted(labels) == sorted(want)
    assert not {a for a, _ in labels} & {r[0] for r in rows if r[5] and (r[5] - r[2]).total_seconds() > 3600}


@pytest.mark.parametrize("fold_every", [100, 2])
def test_track_status_timeouts(spark, fold_every):
    landing, out, ckpt = folders()
    h = dt.timedelta(hours=1)
    rows = [
        ("done", at(0), "STARTED", at(1), "c"),
        ("done", at(0) + 2 * h, "COMPLETED", at(0) + 2 * h, "c"),
        ("late_final", at(0), "STARTED", at(1), "c"),
        ("late_final", at(0) + 30 * h, "FAILED", at(0) + 30 * h, "c"),
        ("very_late_final", at(0), "STARTED", at(1), "c"),
        ("very_late_final", at(0) + 70 * h, "COMPLETED", at(0) + 70 * h, "c"),
        ("ahead", at(2) + 10 * h, "STARTED", at(2), "c"),
        ("after_ahead", at(3), "STARTED", at(4), "c"),
        ("after_ahead", at(9), "COMPLETED", None, "c"),
        ("no_start", at(5), "FAILED", at(6), "c"),
        ("dropped", at(5), "STARTED", at(5) + 3 * h, "c"),
        ("both", at(0), "STARTED", at(1), "c"),
        ("both", at(0) + h, "COMPLETED", at(0) + h, "c"),
        ("both", at(0) + h, "FAILED", at(0) + h, "c"),
        ("tick", at(0) + 60 * h, "STARTED", at(0) + 60 * h, "c"),
        ("mark", far_later(0), "STARTED", far_later(0), "c"),
        ("mark", far_later(10), "STARTED", far_later(10), "c"),
    ]
    rows.sort(key=lambda r: r[3] or r[1])
    for part in (rows[:5], rows[5:-4], rows[-4:-2], rows[-2:-1], rows[-1:]):
        land(spark, part, EVENTS, landing)
        run_to_end(ST.start_track_status(spark, landing, out, ckpt, fold_every=fold_every))
    got = {r["correlation_id"]: (r["status"], r["start_ts"], r["end_ts"]) for r in ST.current_status(spark, out).collect()}
    got.pop("mark")
    assert (last_fold(spark, out) > 0) == (fold_every == 2)
    assert got == {
        "done": ("COMPLETED", at(0), at(0) + 2 * h),
        "late_final": ("TIMED_OUT", at(0), None),
        "very_late_final": ("TIMED_OUT", at(0), None),
        "ahead": ("TIMED_OUT", at(2) + 10 * h, None),
        "after_ahead": ("COMPLETED", at(3), at(9)),
        "no_start": ("FAILED", None, at(5)),
        "both": ("FAILED", at(0), at(0) + h),
        "tick": ("TIMED_OUT", at(0) + 60 * h, None),
    }


def test_windows_wait_for_late_events_despite_one_stamped_ahead(spark):
    landing, out, ckpt = folders()
    parts = [
        [("a", at(10), "STARTED", at(11), "c"), ("b", at(600), "STARTED", at(12), "c")],
        [("c", at(20), "STARTED", at(70), "c")],
        [("d", at(59), "STARTED", at(118), "c"), ("e", at(58), "STARTED", at(119), "c")],
        [("mark", far_later(0), "STARTED", far_later(0), "c")],
        [("mark", far_later(10), "STARTED", far_later(10), "c")],
    ]
    seen = []
    for part in parts:
        land(spark, part, EVENTS, landing)
        run_to_end(ST.start_status_windows(spark, landing, out, ckpt))
        seen.append(ST.emitted_windows(spark, out).count())
    assert seen[:3] == [0, 0, 0]
    got = {(r["window_start"], r["events"]) for r in ST.emitted_windows(spark, out).collect()}
    assert got - {(far_later(0), 1)} == {(at(0), 3), (at(600), 1)}


def test_log_ingest_drops_redelivered_lines(spark):
    landing, out, ckpt = folders()
    schema = "log_group string, log_stream string, ingest_time timestamp, line string"
    first = [("/fn/a", "s1", at(i), f"END RequestId: r{i}") for i in range(10)]
    land(spark, first, schema, landing)
    run_to_end(SL.start_log_ingest(spark, landing, out, ckpt))
    land(spark, first[5:] + [("/fn/a", "s1", at(20), "junk line")], schema, landing)
    run_to_end(SL.start_log_ingest(spark, landing, out, ckpt))
    table = SL.log_ingest_stream(spark, landing, out, ckpt)
    assert table.count() == 11
    assert table.filter(F.col("type") == "OTHER").count() == 1


def test_run_state_reads_snapshot_and_later_batches(spark, sf0001):
    versions = spark.read.parquet(f"{sf0001}/job_runs.parquet")
    landing, out, ckpt = folders()
    for part in range(3):
        share = versions.where(F.pmod(F.hash("run_id", "last_updated_time"), F.lit(3)) == part)
        share.write.mode("append").parquet(landing)
        run_to_end(SR.start_run_state_stream(spark, landing, out, ckpt, fold_every=2))
        assert last_fold(spark, out) == (-1, 1, 1)[part]
    got = SR.current_run_state(spark, out)
    # What the snapshot holds isn't read from the log again.
    assert "(batch_id" in (plan := got._jdf.queryExecution().toString()) and "> 1)" in plan.split("PartitionFilters")[1]
    columns = ["run_id", "last_updated_time", "status", "start_time", "end_time"]
    assert sorted(got.select(*columns).collect()) == sorted(latest_state(versions).select(*columns).collect())

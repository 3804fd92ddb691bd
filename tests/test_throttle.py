"""The alert throttle against a row-by-row reference, on rows the test builds."""

import datetime as dt
import random

import pytest

from parityflow.operators.alerts import throttle_alerts

SCHEMA = "alert_id string, throttle_key string, requested_at timestamp, send_ok boolean"
T0 = dt.datetime(2026, 1, 5, 8, 0, 0)


def brute(rows, ttl_s=600):
    out, last = {}, {}
    for aid, key, ts, ok in sorted(rows, key=lambda r: (r[1] or "", r[2], r[0])):
        if key is None:
            out[aid] = "SENT" if ok else "FAILED"
            continue
        s = last.get(key)
        if s is not None and ts < s + dt.timedelta(seconds=ttl_s):
            out[aid] = "THROTTLED"
        elif ok:
            out[aid] = "SENT"
            last[key] = ts
        else:
            out[aid] = "FAILED"
    return out


def labels(spark, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r["alert_id"]: r["status"] for r in throttle_alerts(df, **kw).collect()}


def test_worked_example(spark):
    minutes_ok = [(0, False), (1, True), (5, True), (11, True), (20, True), (21, True)]
    rows = [(f"a{m:02d}", "k", T0 + dt.timedelta(minutes=m), ok) for m, ok in minutes_ok]
    got = labels(spark, rows)
    assert [got[f"a{m:02d}"] for m, _ in minutes_ok] == ["FAILED", "SENT", "THROTTLED", "SENT", "THROTTLED", "SENT"]


def test_disabled(spark):
    rows = [("a", "k", T0, True), ("b", None, T0, False)]
    assert set(labels(spark, rows, enabled=False).values()) == {"DISABLED"}


def test_random_rows_match_reference(spark):
    rnd = random.Random(11)
    keys = ["hot"] * 6 + ["a", "b", "c ", "C", None]
    rows = []
    for i in range(3000):
        ts = T0 + dt.timedelta(seconds=rnd.choice([0, 30, 60]) * rnd.randint(0, 400))
        rows.append((f"id{i:05d}", rnd.choice(keys), ts, rnd.random() < 0.8))
    assert labels(spark, rows) == brute(rows)


def test_seeded_last_send(spark):
    rows = [("x", "k", T0 + dt.timedelta(minutes=3), True), ("y", "k", T0 + dt.timedelta(minutes=12), True)]
    seeds = spark.createDataFrame([("k", T0)], "throttle_key string, requested_at timestamp")
    got = labels(spark, rows, last_sent=seeds)
    assert got == {"x": "THROTTLED", "y": "SENT"}


def test_state_carries_across_small_arrow_batches(spark):
    rnd = random.Random(5)
    rows = [(f"id{i:05d}", rnd.choice(["hot", "hot", "b"]), T0 + dt.timedelta(seconds=7 * i + rnd.randint(0, 3)), rnd.random() < 0.7) for i in range(1500)]
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        assert labels(spark, rows) == brute(rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def dense_rows(seed):
    """Made-up alerts: one key that never pauses for a TTL, and a few quiet ones."""
    rnd = random.Random(seed)
    rows = [
        (f"d{i:05d}", "dense", T0 + dt.timedelta(seconds=20 * i + rnd.randint(0, 19)), rnd.random() < 0.6)
        for i in range(1200)
    ]
    rows += [
        (f"s{i:05d}", rnd.choice(["a", "b", "z", None]), T0 + dt.timedelta(minutes=rnd.randint(0, 3000)), rnd.random() < 0.8)
        for i in range(300)
    ]
    rows.append(("tie1", "dense", T0 + dt.timedelta(seconds=600), True))
    rows.append(("tie2", "dense", T0 + dt.timedelta(seconds=600), False))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 40, 200])
@pytest.mark.parametrize("ttl", [1, 600, 7200])
def test_key_that_spans_many_partitions(spark, partitions, ttl):
    rows = dense_rows(partitions + ttl)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        assert labels(spark, rows, ttl_seconds=ttl) == brute(rows, ttl)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_partitions_where_nothing_can_be_delivered(spark):
    rows = [(f"x{i:03d}", "k", T0 + dt.timedelta(seconds=5 * i), i in (0, 190)) for i in range(200)]
    assert labels(spark, rows) == brute(rows)


def test_many_alerts_after_an_earlier_send(spark):
    rows = [(f"x{i:03d}", "k", T0 + dt.timedelta(seconds=45 * i), i % 3 != 0) for i in range(200)]
    sent = T0 - dt.timedelta(minutes=5)
    want = brute([("earlier", "k", sent, True), *rows])
    want.pop("earlier")
    seeds = spark.createDataFrame([("k", sent)], "throttle_key string, requested_at timestamp")
    assert labels(spark, rows, last_sent=seeds) == want

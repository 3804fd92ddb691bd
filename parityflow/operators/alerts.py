"""Alert throttling: one delivery per key per TTL, where only a success starts the TTL.

Within a key, alerts are decided in (requested_at, alert_id) order. An alert is
THROTTLED when an earlier alert of the key was SENT at s and it comes before
s + ttl; otherwise delivery is attempted and the alert is SENT or FAILED by its
outcome. A failure starts no TTL. Alerts without a key are never throttled.

The decisions form a chain within a key, yet no task holds a whole key. Alerts
are range-partitioned by key and time, so a busy key spreads over many
partitions. A send carried into a partition only matters to its first key, and
only by which of that key's alerts is the first to be sent again. So each
partition first tells, for every alert that may be that first one, which send
is the last to follow. Chaining these answers over a key's partitions gives the
send carried into each of them, and then all partitions are labelled at once.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parityflow.session import ensure_checkpoint_dir

OUT_SCHEMA = "alert_id string, throttle_key string, requested_at timestamp, status string"


def last_sends(times: np.ndarray, ttl_us: int) -> tuple[np.ndarray, np.ndarray]:
    """Which send is a key's last, depending on which one is its first.

    ``times`` are the sorted times of the alerts that can be delivered. Returns times
    ``upto`` and ``last``: if nothing may be sent before t, the last send is the one that stands
    beside the first ``upto`` at or after t. Sends before the first alert block it for one TTL at most,
    so later choices are left out.
    """
    n = len(times)
    if n == 0:
        return times, times
    own = np.arange(n)
    after = np.maximum(np.searchsorted(times, times + ttl_us), own + 1)
    end = np.where(after < n, after, own)
    while (end[end] != end).any():
        end = end[end]
    end = end[: np.searchsorted(times, times[0] + ttl_us) + 1]
    differs = np.r_[end[1:] != end[:-1], True]
    return times[: len(end)][differs], times[end[differs]]


def label_run(ts: np.ndarray, ok: np.ndarray, last, ttl_us: int):
    """Label one key segment's rows (sorted); ``last`` is the send time carried in, or None.

    The loop runs once per send, never per row: each next send is the first
    deliverable alert at or after the previous send + ttl, found by binary
    search; throttling then follows from the last send before each row.
    """
    n = len(ts)
    ok_idx = np.flatnonzero(ok)
    ok_ts = ts[ok_idx]
    sent = []
    pos = 0
    cur = last
    while True:
        lo = np.searchsorted(ok_idx, pos, "left")
        if cur is not None:
            lo = max(lo, np.searchsorted(ok_ts, cur + ttl_us, "left"))
        if lo >= len(ok_idx):
            break
        j = int(ok_idx[lo])
        sent.append(j)
        cur = int(ts[j])
        pos = j + 1
    sent_idx = np.asarray(sent, dtype=np.int64)
    # Send time in force at each row: the latest send strictly before it, else the carried one.
    k = np.searchsorted(sent_idx, np.arange(n), "left") - 1
    prev_sent = ts[sent_idx[np.maximum(k, 0)]] if len(sent_idx) else np.zeros(n, dtype=np.int64)
    has_prev = (k >= 0) | (last is not None)
    prev = np.where(k >= 0, prev_sent, last if last is not None else 0)
    throttled = has_prev & (ts < prev + ttl_us)
    out = np.where(ok, "SENT", "FAILED").astype(object)
    out[throttled] = "THROTTLED"
    out[sent_idx] = "SENT"
    return out, cur


def _edges(ttl_us: int):
    """For the first and the last key of each partition, what ``last_sends`` tells of its alerts there."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = part = None
        held: dict[str, list[np.ndarray]] = {}
        for b in batches:
            if b.empty:
                continue
            if first is None:
                first, part = b["throttle_key"].iat[0], b["part"].iat[0]
            held = {k: held.get(k, []) for k in (first, b["throttle_key"].iat[-1])}
            for k, times in held.items():
                times.append(b["us"].to_numpy()[(b["throttle_key"] == k) & b["send_ok"]])
        rows = [(k, part, k == first, *last_sends(np.concatenate(times), ttl_us)) for k, times in held.items()]
        yield pd.DataFrame(rows, columns=["throttle_key", "part", "is_first", "upto", "last"])

    return run


def _carried(ttl_us: int):
    """The last send before each partition of one key."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        sent, before = None, []
        for upto, last in zip(rows["upto"], rows["last"]):
            before.append(sent)
            i = 0 if sent is None else int(np.searchsorted(upto, sent + ttl_us))
            if i < len(last):
                sent = int(last[i])
        out = pd.DataFrame({"part": rows["part"].to_numpy(), "sent": pd.array(before, dtype="Int64")})
        return out[rows["is_first"].to_numpy() & out["sent"].notna().to_numpy()]

    return run


def _label(ttl_us: int, carried: dict[int, int]):
    """Label sorted partitions, each from the send carried into it; earlier sends given as rows are left out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = sent = None
        for b in batches:
            if b.empty:
                continue
            keys, us, ok = b["throttle_key"].to_numpy(), b["us"].to_numpy(), b["send_ok"].to_numpy(dtype=bool)
            if current is None:
                current, sent = keys[0], carried.get(int(b["part"].iat[0]))
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            status = np.empty(len(b), dtype=object)
            for i, j in zip(starts, np.r_[starts[1:], len(b)]):
                status[i:j], sent = label_run(us[i:j], ok[i:j], sent if keys[i] == current else None, ttl_us)
                current = keys[i]
            yield b.assign(status=status)[~b["earlier"]][["alert_id", "throttle_key", "requested_at", "status"]]

    return run


def throttle_alerts(
    df: DataFrame,
    key: str = "throttle_key",
    ts: str = "requested_at",
    ttl_seconds: int = 600,
    ok_col: str = "send_ok",
    alert_id: str = "alert_id",
    enabled: bool = True,
    last_sent: DataFrame | None = None,
) -> DataFrame:
    """Label each alert SENT, THROTTLED, FAILED, or DISABLED when throttling is off.

    ``last_sent`` (throttle_key, requested_at) optionally gives each key's last
    send time from alerts decided earlier, all of which precede ``df``'s alerts.
    The driver receives at most one send time for each partition.
    """
    base = df.select(
        F.col(alert_id).alias("alert_id"), F.col(key).alias("throttle_key"), F.col(ts).alias("requested_at"),
        F.coalesce(F.col(ok_col), F.lit(False)).alias("send_ok"),
    )
    if not enabled:
        return base.select("alert_id", "throttle_key", "requested_at", F.lit("DISABLED").alias("status"))
    attempted = F.when(F.col("send_ok"), F.lit("SENT")).otherwise(F.lit("FAILED"))
    untimed = F.col("throttle_key").isNull() | F.col("requested_at").isNull()
    free = base.filter(untimed).select("alert_id", "throttle_key", "requested_at", attempted.alias("status"))
    keyed = base.filter(~untimed).withColumn("earlier", F.lit(False))
    if last_sent is not None:
        keyed = keyed.unionByName(
            last_sent.select(
                F.lit(None).cast("string").alias("alert_id"), "throttle_key", "requested_at",
                F.lit(True).alias("send_ok"), F.lit(True).alias("earlier"),
            )
        )
    spark, ttl_us = df.sparkSession, ttl_seconds * 1_000_000
    ensure_checkpoint_dir(spark)
    order = ["throttle_key", "us", F.col("earlier").desc(), "alert_id"]
    ordered = (
        keyed.withColumn("us", F.unix_micros("requested_at"))
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
        .sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    edges = ordered.select("throttle_key", "us", "send_ok", "part").mapInPandas(
        _edges(ttl_us), "throttle_key string, part int, is_first boolean, upto array<long>, last array<long>"
    )
    carried = edges.groupBy("throttle_key").applyInPandas(_carried(ttl_us), "part int, sent long").collect()
    return ordered.mapInPandas(_label(ttl_us, {r["part"]: r["sent"] for r in carried}), OUT_SCHEMA).unionByName(free)


def outcome_counts(labelled: DataFrame) -> DataFrame:
    """Per throttle key (NULL its own group): sent, throttled and failed counts."""
    def n(s: str) -> F.Column:
        return F.sum(F.when(F.col("status") == s, 1).otherwise(0)).cast("bigint")

    return labelled.groupBy("throttle_key").agg(n("SENT").alias("sent"), n("THROTTLED").alias("throttled"), n("FAILED").alias("failed"))

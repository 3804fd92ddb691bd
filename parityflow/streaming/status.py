"""Status-event streams: hourly windows and per-correlation status with a timeout."""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from parityflow.streaming.common import (
    ARRIVAL_SLACK, LATE_LIMIT_US, fold_log, idempotent_batch_write, logged_rows, on_time, read_landing, run_to_end,
)

FINALS = ("COMPLETED", "FAILED")
HOUR_US = 3_600_000_000
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, status string, events bigint"
PARTIAL = "hour_us long, status string, arrival timestamp, events long"


def hourly_counts(events: DataFrame) -> DataFrame:
    g = events.groupBy(F.window("ts", "1 hour"), "status").agg(F.count(F.lit(1)).alias("events"))
    return g.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "status", "events")


def _partial_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts per hour and status before the shuffle, so that a busy hour sends few rows."""
    for b in batches:
        g = b.groupby(["hour_us", "status"], dropna=False, as_index=False)
        yield g.agg(arrival=("arrival", "max"), events=("arrival", "size"))


def _count_window(key, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Add up one window's counts; emit them once no event for it can still arrive."""
    events = state.get[0] if state.exists else 0
    if state.hasTimedOut:
        state.remove()
        yield pd.DataFrame([(*key, events)], columns=["hour_us", "status", "events"])
        return
    state.update((events + sum(int(p["events"].sum()) for p in parts),))
    settled_ms = (int(key[0]) + HOUR_US + LATE_LIMIT_US) // 1000
    state.setTimeoutTimestamp(max(settled_ms, state.getCurrentWatermarkMs()))


def start_status_windows(spark: SparkSession, landing_dir: str, sink_path: str, checkpoint: str):
    """Hourly tumbling-window counts per status; each window is emitted once, when it is settled."""
    hour = F.floor(F.unix_micros("ts") / HOUR_US) * HOUR_US
    events = on_time(read_landing(spark, landing_dir, "status_events"), "ts")
    counted = (
        events.select(hour.alias("hour_us"), "status", "arrival")
        .mapInPandas(_partial_counts, PARTIAL)
        .withWatermark("arrival", ARRIVAL_SLACK)
        .groupBy("hour_us", "status")
        .applyInPandasWithState(
            _count_window, "hour_us long, status string, events long", "events long", "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    windows = counted.select(
        F.timestamp_micros("hour_us").alias("window_start"),
        F.timestamp_micros(F.col("hour_us") + HOUR_US).alias("window_end"),
        "status",
        "events",
    )
    return (
        windows.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def emitted_windows(spark: SparkSession, sink_path: str) -> DataFrame:
    """The windows settled so far."""
    return spark.read.schema(WINDOW_SCHEMA).parquet(sink_path)


def status_event_windows(spark: SparkSession, landing_dir: str, sink_path: str, checkpoint: str) -> DataFrame:
    run_to_end(start_status_windows(spark, landing_dir, sink_path, checkpoint))
    return emitted_windows(spark, sink_path)


SEEN = "start_us long, first_final_us long, last_final_us long, last_failed boolean"
CHANGES = f"correlation_id string, {SEEN}, expired boolean"


def _tracker(timeout_us: int):
    """Keeps what one correlation has shown, until its timeout is settled."""

    def least(*times):
        return min((int(t) for t in times if t is not None and not pd.isna(t)), default=None)

    def track(key, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        start, first, last, failed = state.get if state.exists else (None, None, None, None)
        expired = False
        if state.hasTimedOut:
            state.remove()
            expired = start is not None and (first is None or first > start + timeout_us)
            if not expired:
                return
        else:
            for p in parts:
                final = p[p["status"] != "STARTED"]
                start = least(start, p["ts_us"][p["status"] == "STARTED"].min())
                if len(final):
                    first = least(first, final["ts_us"].min())
                    newest = int(final["ts_us"].max())
                    fails = bool((final["status"][final["ts_us"] == newest] == "FAILED").any())
                    last, failed = max((last, failed), (newest, fails)) if last is not None else (newest, fails)
            state.update((start, first, last, failed))
            settled_ms = ((last if start is None else start) + timeout_us + LATE_LIMIT_US) // 1000
            state.setTimeoutTimestamp(max(settled_ms, state.getCurrentWatermarkMs()))
        row = (key[0], start, first, last, failed, expired)
        yield pd.DataFrame([row], columns=["correlation_id", *(c.split()[0] for c in SEEN.split(", ")), "expired"])

    return track


def start_track_status(
    spark: SparkSession, landing_dir: str, changes_path: str, checkpoint: str, timeout_hours: int = 24, fold_every: int = 100
):
    """Per-correlation status kept in state, with an event-time timeout.

    A correlation that started and sees no final event within the timeout is
    marked expired once no such event can still arrive. Each micro-batch appends the changed
    rows to a change table under its batch id, so a replayed batch overwrites itself. Every
    ``fold_every`` batches the table is folded into one row for each correlation.
    """
    events = on_time(read_landing(spark, landing_dir, "status_events"), "ts")
    tracked = (
        events.filter(F.col("status").isin("STARTED", *FINALS))
        .select("correlation_id", "status", F.unix_micros("ts").alias("ts_us"), "arrival")
        .withWatermark("arrival", ARRIVAL_SLACK)
        .groupBy("correlation_id")
        .applyInPandasWithState(
            _tracker(timeout_hours * HOUR_US), CHANGES, SEEN, "update", GroupStateTimeout.EventTimeTimeout
        )
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        idempotent_batch_write(batch, f"{changes_path}/log", batch_id)
        if (batch_id + 1) % fold_every == 0:
            fold_log(all_shown(batch.sparkSession, changes_path), changes_path, batch_id)

    return (
        tracked.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )


def all_shown(spark: SparkSession, changes_path: str) -> DataFrame:
    """One change row for each correlation, with all that its batches have shown."""
    last = F.max(F.struct("last_final_us", "last_failed")).alias("last")
    shown = logged_rows(spark, changes_path, CHANGES).groupBy("correlation_id").agg(
        F.min("start_us").alias("start_us"), F.min("first_final_us").alias("first_final_us"), last, F.max("expired").alias("expired")
    )
    return shown.select("correlation_id", "start_us", "first_final_us", "last.last_final_us", "last.last_failed", "expired")


def current_status(spark: SparkSession, changes_path: str, timeout_hours: int = 24) -> DataFrame:
    """The status table: each correlation's status from all that its batches have shown.

    State ends with the timeout, so events that come later start anew; folding all batches
    keeps the first start, and a final event after the timeout does not change TIMED_OUT.
    """
    seen = all_shown(spark, changes_path)
    in_time = F.coalesce(F.col("first_final_us") <= F.col("start_us") + timeout_hours * HOUR_US, F.lit(False))
    timed_out = F.col("expired") & ~in_time
    status = (
        F.when(timed_out, "TIMED_OUT")
        .when(F.col("last_final_us").isNull(), "STARTED")
        .when(F.col("last_failed"), "FAILED")
        .otherwise("COMPLETED")
    )
    return seen.select(
        "correlation_id",
        status.alias("status"),
        F.timestamp_micros("start_us").alias("start_ts"),
        F.timestamp_micros(F.when(~timed_out, F.col("last_final_us"))).alias("end_ts"),
    )


def track_status_stream(spark: SparkSession, landing_dir: str, changes_path: str, checkpoint: str) -> DataFrame:
    run_to_end(start_track_status(spark, landing_dir, changes_path, checkpoint))
    return current_status(spark, changes_path)

"""The alert throttle on the alert stream, with keyed state per throttle key.

Alerts arrive in any order within the late-data limit; those later than that
are dropped. Each key's alerts wait in state until no earlier one can still
arrive and are then decided in event-time order, so the labels equal the batch
throttle's. Alerts that fall within the TTL of a send already decided are
throttled at once, since nothing arriving later can change that. State holds
the key's last send time and the alerts still waiting, and is removed once the
TTL of the last send has passed with nothing pending. Alerts without a key are
never throttled and need no state.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from parityflow.operators.alerts import label_run
from parityflow.streaming.common import ARRIVAL_SLACK, LATE_LIMIT_US, on_time, read_landing, run_to_end

OUT = "alert_id string, throttle_key string, requested_us long, status string"
STATE = "last_sent_us long, us array<long>, alert_id array<string>, send_ok array<boolean>"
LABELLED_SCHEMA = "alert_id string, throttle_key string, requested_at timestamp, status string"


def _throttler(ttl_us: int):
    def step(key, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        last, *held = state.get if state.exists else (None, [], [], [])
        waiting = [pd.DataFrame({"us": held[0], "alert_id": held[1], "send_ok": held[2]})] if len(held[0]) else []
        if not state.hasTimedOut:
            waiting += [p[["us", "alert_id", "send_ok"]] for p in parts]
        watermark_ms = state.getCurrentWatermarkMs()
        settled_us = watermark_ms * 1000 - LATE_LIMIT_US
        rows = pd.concat(waiting).sort_values(["us", "alert_id"]) if waiting else pd.DataFrame({"us": []})
        us = rows["us"].to_numpy(dtype=np.int64)
        status = np.full(len(rows), None, dtype=object)
        ready = int(np.searchsorted(us, settled_us))
        if ready:
            status[:ready], last = label_run(us[:ready], rows["send_ok"].to_numpy(dtype=bool)[:ready], last, ttl_us)
        if last is not None:
            # Everything before last + ttl is throttled whatever else arrives, so it need not wait.
            status[ready : max(ready, int(np.searchsorted(us, last + ttl_us)))] = "THROTTLED"
        decided = pd.notna(status)
        rest = rows[~decided]
        if len(rest) or last is not None and last + ttl_us >= settled_us:
            kept = [rest[c].tolist() if len(rest) else [] for c in ("us", "alert_id", "send_ok")]
            state.update((last, *kept))
            until = int(rest["us"].min()) if len(rest) else last + ttl_us
            state.setTimeoutTimestamp(max((until + LATE_LIMIT_US) // 1000 + 1, watermark_ms))
        elif state.exists:
            state.remove()
        if decided.any():
            yield pd.DataFrame(
                {"alert_id": rows["alert_id"], "throttle_key": key[0], "requested_us": us, "status": status}
            )[decided]

    return step


def start_throttle_stream(spark: SparkSession, landing_dir: str, sink_path: str, checkpoint: str, ttl_seconds: int = 600):
    """Label landing alerts into an append-only Parquet sink."""
    alerts = on_time(read_landing(spark, landing_dir, "alert_requests"), "requested_at").select(
        "alert_id", "throttle_key", "requested_at", "arrival", F.coalesce("send_ok", F.lit(False)).alias("send_ok")
    )
    attempted = F.when(F.col("send_ok"), "SENT").otherwise("FAILED")
    free = alerts.filter("throttle_key IS NULL").select("alert_id", "throttle_key", "requested_at", attempted.alias("status"))
    labelled = (
        alerts.filter("throttle_key IS NOT NULL")
        .withColumn("us", F.unix_micros("requested_at"))
        .withWatermark("arrival", ARRIVAL_SLACK)
        .groupBy("throttle_key")
        .applyInPandasWithState(
            _throttler(ttl_seconds * 1_000_000), OUT, STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
        .select("alert_id", "throttle_key", F.timestamp_micros("requested_us").alias("requested_at"), "status")
    )
    return (
        labelled.unionByName(free).writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def labelled_alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The alerts decided so far."""
    return spark.read.schema(LABELLED_SCHEMA).parquet(sink_path)


def throttle_alerts_stream(spark: SparkSession, landing_dir: str, sink_path: str, checkpoint: str, ttl_seconds: int = 600) -> DataFrame:
    run_to_end(start_throttle_stream(spark, landing_dir, sink_path, checkpoint, ttl_seconds))
    return labelled_alerts(spark, sink_path)

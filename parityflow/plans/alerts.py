"""Alert throttling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.operators import alerts as AL
from parityflow.plans.common import table

# Throttle window in seconds.
ALERT_TTL_SECONDS = 600


def throttle_alerts(spark: SparkSession, data_dir: str, enabled: bool = True) -> DataFrame:
    """Label every alert request SENT, THROTTLED, FAILED or DISABLED."""
    return AL.throttle_alerts(table(spark, data_dir, "alert_requests"), ttl_seconds=ALERT_TTL_SECONDS, enabled=enabled)


def alert_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per throttle key: sent, throttled and failed alerts."""
    return AL.outcome_counts(throttle_alerts(spark, data_dir))


def alert_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per throttle key and UTC day: alerts requested, sent, throttled and failed, to tune the TTL."""
    labelled = throttle_alerts(spark, data_dir)

    def n(status: str) -> F.Column:
        return F.sum(F.when(F.col("status") == status, 1).otherwise(0)).cast("bigint")

    return labelled.groupBy("throttle_key", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requested"),
        n("SENT").alias("sent"),
        n("THROTTLED").alias("throttled"),
        n("FAILED").alias("failed"),
    )

"""Jobs over the exported function log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parityflow.operators import logs as L
from parityflow.plans.common import table


def _lines(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "app_log_lines")


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every raw log line."""
    return L.parse_logs(_lines(spark, data_dir)).select(
        "log_group", "ingest_time", "type", "level", "timestamp", "request_id", "message", "duration_ms"
    )


def parse_step_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured step messages as component, step and a key-value map."""
    return L.parse_step_logs(L.parse_logs(_lines(spark, data_dir)))


# Standard error search: pattern, start and number of lines.
ERROR_PATTERN = "ERROR"
ERROR_LIMIT = 100


def search_error_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 100 lines matching ERROR."""
    return L.search_logs(_lines(spark, data_dir), ERROR_PATTERN, None, ERROR_LIMIT)


def slow_invocations(spark: SparkSession, data_dir: str, threshold_ms: float = 1000.0) -> DataFrame:
    """Invocations reporting more than one second, slowest first."""
    return L.slow_invocations(L.parse_logs(L.distinct_lines(_lines(spark, data_dir))), threshold_ms)


def recent_logs(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """The 50 most recent lines."""
    return L.recent_logs(_lines(spark, data_dir), limit)


def invocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per function invocation."""
    return L.invocation_summary(_lines(spark, data_dir))


def function_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log group: invocations, mean and max duration, cold starts."""
    return L.function_stats(invocation_summary(spark, data_dir))


def duration_percentiles_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of invocation duration per log group."""
    return L.duration_percentiles(invocation_summary(spark, data_dir))


def approx_daily_invocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct invocations per log group and day."""
    return L.approx_daily_invocations(L.parse_logs(_lines(spark, data_dir)))


def error_rate_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of step messages at ERROR level per component and step."""
    return L.error_rate(parse_step_logs(spark, data_dir))

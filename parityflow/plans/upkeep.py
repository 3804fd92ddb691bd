"""Routine upkeep of stored tables: expiry, repeated rows, superseded states and small files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.operators.migrate import decode_typed_items
from parityflow.operators.payloads import expire
from parityflow.operators.versions import distinct_versions, latest_state
from parityflow.sources.appended import AppendedTable

Rule = Callable[[DataFrame], DataFrame]


def kept_run_versions(now: int) -> Rule:
    """Each version of a run once, unless its delete time has passed (0, negative and NULL mean never)."""
    d = F.col("delete_at")
    return lambda runs: distinct_versions(runs.filter(d.isNull() | (d <= 0) | (d > now)))


def kept_audit_rows(now: int) -> Rule:
    """Each audit row once, unless its delete time has passed (0 means never)."""
    return lambda audit: audit.filter((F.col("delete_at") == 0) | (F.col("delete_at") > now)).distinct()


def kept_payload_items(now: int) -> Rule:
    """The newest export of each run's item, unless its expiry has passed. Items without a run id go."""

    def rule(items: DataFrame) -> DataFrame:
        newest = F.max(F.struct("exported_at", "segment", "item")).alias("newest")
        run_id = F.get_json_object("item", "$.run_id.S")
        once = items.filter(run_id.isNotNull()).groupBy(run_id.alias("run_id")).agg(newest).select("newest.*")
        current = expire(decode_typed_items(once), "ttl", now).select("run_id")
        return once.join(current, run_id == current["run_id"], "left_semi").select(items.columns)

    return rule


def maintain_stores(spark: SparkSession, stores: dict[str, tuple[AppendedTable, Rule]]) -> DataFrame:
    """Fold each store by its rule; one row for each with its rows before and after.

    Readers see a store's old or new contents, never a part, and rows appended meanwhile stay.
    """
    rows = [(name, *store.fold(rule)) for name, (store, rule) in stores.items()]
    return spark.createDataFrame(rows, "store string, rows_before bigint, rows_after bigint")


def platform_rules(now: int) -> dict[str, Rule]:
    """What upkeep keeps of the platform's stores at ``now`` (epoch seconds)."""
    return {
        "job_runs": kept_run_versions(now),
        "job_audit_log": kept_audit_rows(now),
        "payloads": kept_payload_items(now),
        "run_state": latest_state,
    }

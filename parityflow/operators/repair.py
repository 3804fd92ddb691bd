"""Repair of a copied table: the changes that make it equal its source, applied as one checked load."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parityflow.operators import recon
from parityflow.sources.snapshots import SnapshotTable

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"


class NotReconciled(RuntimeError):
    """The repaired contents still differ from the source; the target keeps its old contents."""


def repair_changes(source: DataFrame, target: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row for each key whose row must change: keys, ``action`` and, for an UPDATE, ``changed_columns``.

    Repeated rows count once. Values compare typed and exactly, NULL equal to NULL.
    """
    diff = recon.column_compare(source, target, keys, values, null_safe_keys=False)
    differs = [F.when(F.col(f"{c}_status") == recon.MISMATCH, F.lit(c)) for c in sorted(values)]
    changed = F.array_compact(F.array(*differs))
    status = F.col(f"{keys[0]}_status")
    action = (
        F.when(status == recon.MISSING, F.lit(INSERT))
        .when(status == recon.ROGUE, F.lit(DELETE))
        .when(F.size(changed) > 0, F.lit(UPDATE))
    )
    rows = diff.select(*keys, action.alias("action"), changed.alias("changed_columns")).filter("action IS NOT NULL")
    return rows.withColumn("changed_columns", F.when(F.col("action") == UPDATE, F.col("changed_columns")))


def apply_changes(
    target: SnapshotTable, table_name: str, source: DataFrame, changes: DataFrame, keys: list[str], values: list[str]
) -> dict[str, int]:
    """Bring the target's contents in line with ``source`` by ``changes``; returns the number of each action.

    Rows without a change are kept from the target, the others come from the source. The result is written beside the
    current contents and takes their place only if every key then matches the source; otherwise the load is recorded as failed
    and ``NotReconciled`` is raised. Without changes nothing is written.
    """
    actions = {r["action"]: r["count"] for r in changes.groupBy("action").count().collect()}
    counts = {a.lower() + "s": actions.get(a, 0) for a in (INSERT, UPDATE, DELETE)}
    if not actions:
        return counts
    kept = target.read().join(changes.select(*keys), keys, "left_anti")
    fresh = source.join(changes.filter(F.col("action") != DELETE).select(*keys), keys, "left_semi")
    load_id = target.new_load_id()
    target.record(load_id, table_name, "repair", "STARTED")
    try:
        target.write_snapshot(kept.unionByName(fresh).distinct(), load_id)
        repaired = target.spark.read.schema(target.schema).parquet(target.snapshot_path(load_id))
        compared = recon.hash_compare(source, repaired, keys, values, null_safe_keys=False, length_prefixed=True)
        left = {r["status"]: r["count"] for r in recon.recon_summary(compared).collect()}
        if set(left) - {recon.MATCH}:
            raise NotReconciled(f"{table_name} still differs from its source: {left}")
    except Exception as exc:
        target.record(load_id, table_name, "repair", "FAILED", detail=str(exc))
        raise
    target.record(load_id, table_name, "repair", "COMMITTED", rows=left.get(recon.MATCH, 0), detail=json.dumps(counts))
    return counts

"""Migration jobs for the instrument alternate-id table.

The target is a snapshot table under the shared work folder: each load empties
it by writing a complete new snapshot (the declared nine-column schema is the
table definition and survives an empty load), inserts in row groups of at most 5,000
rows, checks the rows against the source and records one statistics row in the
table's load history.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.functions.time import iso_instant
from parityflow.operators import recon
from parityflow.operators.migrate import (
    INSTRUMENT_TARGET,
    decode_typed_items as decode_items,
    close_stopped,
    full_refresh,
    load_stats_frame,
    map_by_name,
    map_by_position,
    upsert_by_key,
)
from parityflow.operators.repair import apply_changes, repair_changes
from parityflow.plans.common import INSTRUMENT_KEY, INSTRUMENT_VALUES, instrument_source, instrument_target, table
from parityflow.session import ensure_checkpoint_dir, work_path
from parityflow.sources.snapshots import SnapshotTable

TABLE_NAME = "instrument_alt_ids"


def instrument_table(spark: SparkSession, path: str | None = None) -> SnapshotTable:
    return SnapshotTable(spark, path or work_path(spark, TABLE_NAME), INSTRUMENT_TARGET)


def load_by_name(spark: SparkSession, source: DataFrame, target: SnapshotTable) -> dict:
    """Map ``source`` by name, load it as the target's new contents, verify, record stats."""
    mapped = map_by_name(source, INSTRUMENT_TARGET, strict=True)
    return full_refresh(mapped, target, TABLE_NAME, "by_name")


def instrument_full_migration(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """Truncate-and-reload copy of the source into the nine-column target."""
    target = instrument_table(spark, target_path)
    load_by_name(spark, table(spark, data_dir, "instrument_alt_ids_src"), target)
    return target.read()


def instrument_migration_by_position(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """Load variant binding source column i to target field i."""
    target = instrument_table(spark, target_path)
    mapped = map_by_position(table(spark, data_dir, "instrument_alt_ids_src"), INSTRUMENT_TARGET)
    full_refresh(mapped, target, TABLE_NAME, "by_position")
    return target.read()


def instrument_migration_by_name(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """Load variant binding by case-insensitive name, fed with the lower-case reordered export."""
    target = instrument_table(spark, target_path)
    load_by_name(spark, table(spark, data_dir, "instrument_alt_ids_tgt"), target)
    return target.read()


def migration_load_stats(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """The statistics row of one load by name; the same row lands in the load history."""
    target = instrument_table(spark, target_path)
    stats = load_by_name(spark, table(spark, data_dir, "instrument_alt_ids_src"), target)
    return load_stats_frame(spark, stats)


def resume_migration(spark: SparkSession, source: DataFrame, target: SnapshotTable) -> DataFrame:
    """Run the load again after a stopped attempt and return the target.

    The stopped attempt's files are never read: the rerun writes a fresh
    snapshot, verifies it against the source, marks the stopped attempt FAILED
    and commits its own, so the target holds every source row once per
    occurrence. Until the commit, readers keep the last complete contents. Call
    it only when no other load of this target is running.
    """
    close_stopped(target, TABLE_NAME)
    load_by_name(spark, source, target)
    return target.read()


def last_successful_start_mark(runs: DataFrame, job_id: str, job_type: str) -> DataFrame:
    """One-row frame with the greatest start instant of the job's COMPLETED versions.

    The instant is in microseconds since 1970 in UTC, so that fetching it doesn't depend on the
    time zone of the machine that runs the driver.
    """
    c = runs.filter(
        (F.col("job_id") == job_id) & (F.col("job_type") == job_type) & (F.col("status") == "COMPLETED")
    )
    return c.agg(F.unix_micros(F.max(iso_instant("start_time"))).alias("mark"))


def changed_since(source: DataFrame, mark_value: int | None, change_col: str = "dt_chg_grd") -> DataFrame:
    """Rows changed at or after the mark (microseconds since 1970); all rows when the mark is None.

    The mark is a single value, so it is inlined as a literal and pushed into the
    scan; the change column holds UTC wall time without zone.
    """
    if mark_value is None:
        return source
    wall = datetime(1970, 1, 1) + timedelta(microseconds=mark_value)
    lit = F.lit(wall.isoformat(sep=" ")).cast("timestamp_ntz")
    return source.filter(F.col(change_col) >= lit)


def instrument_changed_since_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows changed since the start of the last successful instrument sourcing run."""
    runs = table(spark, data_dir, "job_runs")
    mark = last_successful_start_mark(runs, "instrument_master", "sourcing").collect()[0]["mark"]
    return changed_since(instrument_source(spark, data_dir), mark)


def instrument_target_upsert(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """Merge the incremental extract into the target by id_exchange_key and record the merge."""
    base = instrument_target(spark, data_dir)
    changes = instrument_changed_since_last_run(spark, data_dir)
    merged = upsert_by_key(base, changes, "id_exchange_key")
    target = instrument_table(spark, target_path)
    counts = (
        changes.select("id_exchange_key").distinct()
        .join(base.select("id_exchange_key").distinct().withColumn("__in_base", F.lit(True)), "id_exchange_key", "left")
        .agg(
            F.count(F.lit(1)).alias("changed"),
            F.count("__in_base").alias("replaced"),
        )
        .collect()[0]
    )
    stats = full_refresh(merged, target, TABLE_NAME, "upsert")
    detail = json.dumps({"inserted": counts["changed"] - counts["replaced"], "replaced": counts["replaced"]})
    target.record(stats["load_id"], TABLE_NAME, "upsert", "MERGED", detail=detail, rows=stats["rows"])
    return target.read().select(
        "id_exchange_key", "id_imnt", "id_typ_alt_imnt", "id_imnt_alt", "id_exch",
        "id_view_flag", "dt_chg_grd", "id_del_grd", "id_own_grd",
    )


def migrate_and_reconcile(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """Load the source into a fresh target, then summarise a row-hash reconciliation of it."""
    target = instrument_table(spark, target_path)
    source = table(spark, data_dir, "instrument_alt_ids_src")
    stats = load_by_name(spark, source, target)
    a = map_by_name(source, INSTRUMENT_TARGET)
    diff = recon.hash_compare(a, target.read(), INSTRUMENT_KEY, INSTRUMENT_VALUES, null_safe_keys=False)
    summary = recon.recon_summary(diff, "keys")
    path = f"{target.path}/_recon/load_id={stats['load_id']}"
    summary.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def repair_instruments(source: DataFrame, target: SnapshotTable) -> DataFrame:
    """Make the target equal its source, and return the changes that this took.

    The target's old contents stay current until the repaired ones reconcile as all MATCH.
    """
    ensure_checkpoint_dir(target.spark)
    changes = repair_changes(source, target.read(), INSTRUMENT_KEY, INSTRUMENT_VALUES).checkpoint()
    apply_changes(target, TABLE_NAME, source, changes, INSTRUMENT_KEY, INSTRUMENT_VALUES)
    return changes


def instrument_target_repair(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """Take over the migrated instrument table and repair what differs from its source."""
    target = instrument_table(spark, target_path)
    full_refresh(instrument_target(spark, data_dir), target, TABLE_NAME, "taken_over")
    return repair_instruments(instrument_source(spark, data_dir), target)


def decode_typed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported typed-attribute payload items as typed rows."""
    return decode_items(table(spark, data_dir, "param_items"))


def history_report(target: SnapshotTable) -> DataFrame:
    """Per table, variant and final state of each load: loads, rows, batches and best throughput."""
    h = target.history()
    final = h.filter(F.col("state").isin("COMMITTED", "FAILED"))
    return final.groupBy("table_name", "variant", "state").agg(
        F.count(F.lit(1)).alias("loads"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("batches"), F.lit(0)).cast("bigint").alias("batches"),
        F.max("rows_per_sec").alias("max_rows_per_sec"),
    )


def load_history_report(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """Load the source by position and by name into one target, then report its load history."""
    target = instrument_table(spark, target_path)
    mapped = map_by_position(table(spark, data_dir, "instrument_alt_ids_src"), INSTRUMENT_TARGET)
    full_refresh(mapped, target, TABLE_NAME, "by_position")
    load_by_name(spark, table(spark, data_dir, "instrument_alt_ids_src"), target)
    return history_report(target)

"""Reconciliation jobs over the instrument alternate-id table pair.

A is the source export (the truth), B the table after its load into the target
database. Columns are matched by name, case ignored; the key is
``id_exchange_key``, which is never NULL, so plain key equality is used and the
full outer join reuses the per-side aggregation's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parityflow.operators import instruments as inst
from parityflow.operators import recon
from parityflow.plans.common import (
    INSTRUMENT_KEY,
    INSTRUMENT_VALUES,
    instrument_source,
    instrument_target,
    table,
)
from parityflow.session import ensure_checkpoint_dir, work_path


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 fingerprint of every source row over its key and value columns."""
    a = instrument_source(spark, data_dir)
    return recon.row_fingerprint(a, INSTRUMENT_KEY + INSTRUMENT_VALUES).select("id_exchange_key", "row_hash")


def instrument_recon_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-hash reconciliation: one status per key."""
    a, b = instrument_source(spark, data_dir), instrument_target(spark, data_dir)
    return recon.hash_compare(a, b, INSTRUMENT_KEY, INSTRUMENT_VALUES, null_safe_keys=False)


def instrument_recon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys per reconciliation status."""
    return recon.recon_summary(instrument_recon_hash(spark, data_dir))


def instrument_recon_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-level reconciliation: both values and a status for every value column."""
    a, b = instrument_source(spark, data_dir), instrument_target(spark, data_dir)
    return recon.column_compare(a, b, INSTRUMENT_KEY, INSTRUMENT_VALUES, null_safe_keys=False)


def instrument_recon_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that did not reconcile, with their priority."""
    return recon.discrepancies(instrument_recon_hash(spark, data_dir), INSTRUMENT_KEY)


def instrument_recon_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash and column methods run independently; per status, do their counts agree."""
    return recon.cross_check(
        instrument_recon_hash(spark, data_dir),
        instrument_recon_columns(spark, data_dir),
        INSTRUMENT_KEY,
        INSTRUMENT_VALUES,
    )


def recon_column_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per value column, keys present on both sides that differ in it."""
    return recon.column_mismatch_counts(instrument_recon_columns(spark, data_dir), INSTRUMENT_VALUES)


def recon_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values carried by more than one row on either side."""
    a, b = instrument_source(spark, data_dir), instrument_target(spark, data_dir)
    return recon.duplicate_keys({"A": a, "B": b}, INSTRUMENT_KEY)


def recon_report(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """One summary row per table pair, appended to a report table that keeps earlier reports."""
    configs = table(spark, data_dir, "job_configs").select("job_id", "job_type")
    side = table(spark, data_dir, "service_config").select("job_id", "job_type")
    pairs = {
        "instrument_alt_ids": (
            instrument_source(spark, data_dir),
            instrument_target(spark, data_dir),
            INSTRUMENT_KEY,
            INSTRUMENT_VALUES,
        ),
        "job_side_config": (configs, side, ["job_id", "job_type"], []),
    }
    ensure_checkpoint_dir(spark)
    report = recon.recon_report(pairs).checkpoint()
    path = report_path or work_path(spark, "recon_report")
    report.withColumn("reported_at", F.current_timestamp()).write.mode("append").parquet(path)
    return report


def current_alt_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current alternate id per instrument, id kind and exchange."""
    return inst.current_alt_ids(instrument_source(spark, data_dir))


def alt_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternate ids pointing to more than one instrument."""
    return inst.alt_id_conflicts(current_alt_ids(spark, data_dir))


def instrument_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of instruments linked, directly or through others, by shared alternate ids."""
    return inst.duplicate_groups(current_alt_ids(spark, data_dir))


def alt_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the alternate ids typed into the target table to instrument ids."""
    lookups = instrument_target(spark, data_dir).filter(F.col("id_imnt_alt").isNotNull())
    lookups = lookups.select("id_typ_alt_imnt", F.col("id_imnt_alt").alias("alt_id"))
    return inst.lookup_alt_ids(lookups, current_alt_ids(spark, data_dir))


def approx_instruments_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct instruments with a current alternate id, per exchange."""
    return inst.approx_instruments_by_exchange(current_alt_ids(spark, data_dir))


def current_alt_ids_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile current alternate ids of source and target on the natural key."""
    a = inst.current_alt_ids(instrument_source(spark, data_dir))
    b = inst.current_alt_ids(instrument_target(spark, data_dir))
    values = ["id_imnt_alt", "id_view_flag"]
    diff = recon.column_compare(a, b, inst.NATURAL_KEY, values, null_safe_keys=True)
    status = recon.row_status_from_columns(diff, inst.NATURAL_KEY, values)
    return diff.select(
        *inst.NATURAL_KEY,
        "id_imnt_alt_a",
        "id_imnt_alt_b",
        "id_view_flag_a",
        "id_view_flag_b",
        status.alias("status"),
    )


def recon_status_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys per reconciliation status for each exchange and id kind, to see where a load degrades.

    Exchange and id kind come from the source row, or from the target row for
    keys the source lacks; NULL exchange is its own group.
    """
    a, b = instrument_source(spark, data_dir), instrument_target(spark, data_dir)
    diff = recon.hash_compare(a, b, INSTRUMENT_KEY, INSTRUMENT_VALUES, null_safe_keys=False, carry=["id_exch", "id_typ_alt_imnt"])
    exch = F.when(F.col("hash_a").isNotNull(), F.col("id_exch_a")).otherwise(F.col("id_exch_b"))
    kind = F.when(F.col("hash_a").isNotNull(), F.col("id_typ_alt_imnt_a")).otherwise(F.col("id_typ_alt_imnt_b"))
    def n(status: str):
        return F.sum(F.when(F.col("status") == status, 1).otherwise(0)).cast("bigint")

    return diff.groupBy(exch.alias("id_exch"), kind.alias("id_typ_alt_imnt")).agg(
        F.count(F.lit(1)).alias("keys"),
        n(recon.MATCH).alias("match"),
        n(recon.MISMATCH).alias("mismatch"),
        n(recon.MISSING).alias("missing_in_b"),
        n(recon.ROGUE).alias("rogue_in_b"),
    )

"""Mapping by position and by name, and snapshot loads with verification."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parityflow.operators.migrate import (
    INSTRUMENT_TARGET,
    SchemaMismatch,
    decode_typed_items,
    close_stopped,
    full_refresh,
    map_by_name,
    map_by_position,
)
from parityflow.session import work_path
from parityflow.sources.snapshots import SnapshotTable

SRC = (
    "ID_IMNT bigint, ID_TYP_ALT_IMNT string, ID_EXCHANGE_KEY bigint, ID_IMNT_ALT string, ID_EXCH int, "
    "ID_VIEW_FLAG string, DT_CHG_GRD timestamp_ntz, ID_DEL_GRD string, ID_OWN_GRD int"
)


def source(spark, n):
    rows = [
        (i, "ISIN", 5_000_000 + i, f" x{i} " if i % 7 else "", None if i % 5 == 0 else i % 100, "y",
         dt.datetime(2026, 1, 1, 0, 0, 0, 123456), "N", None if i % 3 == 0 else 1)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, SRC)


def test_position_equals_name_on_aligned_input(spark):
    src = source(spark, 50)
    assert sorted(map_by_position(src).collect()) == sorted(map_by_name(src).collect())


def test_name_mapping_ignores_order_and_case(spark):
    src = source(spark, 20)
    shuffled = src.select(*[F.col(c).alias(c.lower()) for c in reversed(src.columns)])
    assert sorted(map_by_name(shuffled).collect()) == sorted(map_by_name(src).collect())


def test_rejects(spark):
    src = source(spark, 3)
    with pytest.raises(SchemaMismatch):
        map_by_position(src.drop("ID_OWN_GRD"))
    with pytest.raises(SchemaMismatch):
        map_by_name(src.drop("ID_EXCH"))
    with pytest.raises(SchemaMismatch):
        map_by_name(src.withColumn("EXTRA", F.lit(1)), strict=True)
    assert map_by_name(src.withColumn("EXTRA", F.lit(1))).columns == [f.name for f in INSTRUMENT_TARGET.fields]


@pytest.mark.parametrize("n,batches", [(0, 0), (1, 1), (5000, 1), (5001, 2)])
def test_load_batches_and_rerun(spark, n, batches):
    target = SnapshotTable(spark, work_path(spark, "test_load"), INSTRUMENT_TARGET)
    mapped = map_by_name(source(spark, n).coalesce(1))
    stats = full_refresh(mapped, target, "t", "by_name")
    assert stats["rows"] == n and stats["batches"] == batches
    full_refresh(mapped, target, "t", "by_name")
    assert sorted(target.read().collect()) == sorted(mapped.collect())


def test_stopped_attempt_is_never_visible(spark):
    target = SnapshotTable(spark, work_path(spark, "test_restart"), INSTRUMENT_TARGET)
    mapped = map_by_name(source(spark, 30))
    full_refresh(mapped, target, "t", "by_name")
    stopped = target.new_load_id()
    target.record(stopped, "t", "by_name", "STARTED")
    target.write_snapshot(mapped.limit(5), stopped)
    assert target.read().count() == 30
    full_refresh(mapped, target, "t", "by_name")
    assert sorted(target.read().collect()) == sorted(mapped.collect())
    # Another load can't know whether the attempt still runs.
    assert [r["load_id"] for r in target.open_attempts().collect()] == [stopped]
    close_stopped(target, "t")
    assert target.open_attempts().isEmpty()
    assert [r["load_id"] for r in target.unused_snapshots().collect()] == [stopped]
    assert target.unused_snapshots(keep=1).count() == 2


def test_decode_typed_items(spark):
    # Items made up for the test: attributes in any order, NULL ttl, duplicates, junk.
    items = [
        ('{"ttl": {"N": "900"}, "run_id": {"S": "r1"}, "payload": {"S": "{\\"a\\": 1}"}}',),
        ('{"ttl": {"N": "900"}, "run_id": {"S": "r1"}, "payload": {"S": "{\\"a\\": 1}"}}',),
        ('{"run_id": {"S": "r2"}, "payload": {"S": "{\\"cut"}, "ttl": {"NULL": true}, "x": {"S": "y"}}',),
        ('{"payload": {"S": "{}"}}',),
        ("not json",),
    ]
    got = {r["run_id"]: (r["payload"], r["ttl"]) for r in decode_typed_items(spark.createDataFrame(items, "item string")).collect()}
    assert got == {"r1": ('{"a": 1}', 900), "r2": ('{"cut', None)}


class LeakyTable(SnapshotTable):
    """A target whose snapshot gains a stray copy of some rows, as a zombie task might leave."""

    def write_snapshot(self, df, load_id, batch_rows=5000):
        path = super().write_snapshot(df, load_id, batch_rows)
        self.spark.read.parquet(path).limit(3).write.mode("append").parquet(path)
        return path


def test_verification_refuses_a_bad_snapshot(spark):
    path = work_path(spark, "test_leaky")
    good = SnapshotTable(spark, path, INSTRUMENT_TARGET)
    mapped = map_by_name(source(spark, 40))
    full_refresh(mapped, good, "t", "by_name")
    with pytest.raises(RuntimeError):
        full_refresh(map_by_name(source(spark, 50)), LeakyTable(spark, path, INSTRUMENT_TARGET), "t", "by_name")
    assert good.read().count() == 40
    assert "FAILED" in {r["state"] for r in good.history().collect()}


def test_history_report_counts_loads(spark):
    from parityflow.plans.migration import history_report

    path = work_path(spark, "test_history")
    target = SnapshotTable(spark, path, INSTRUMENT_TARGET)
    mapped = map_by_name(source(spark, 30))
    full_refresh(mapped, target, "t", "by_name")
    full_refresh(mapped, target, "t", "by_name")
    stopped = target.new_load_id()
    target.record(stopped, "t", "by_name", "STARTED")
    close_stopped(target, "t")
    full_refresh(mapped, target, "t", "by_position")
    got = {(r["variant"], r["state"]): (r["loads"], r["rows"]) for r in history_report(target).collect()}
    assert got == {("by_name", "COMMITTED"): (2, 60), ("by_name", "FAILED"): (1, 0), ("by_position", "COMMITTED"): (1, 30)}

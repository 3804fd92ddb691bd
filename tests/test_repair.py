"""Repair of the migrated instrument table."""

import json

import pytest
from pyspark.sql import functions as F

from parityflow.operators import repair
from parityflow.operators.migrate import full_refresh
from parityflow.plans.common import INSTRUMENT_KEY, INSTRUMENT_VALUES, instrument_source, instrument_target
from parityflow.plans.migration import TABLE_NAME, instrument_table, repair_instruments


def as_set(df):
    return set(map(tuple, df.select(sorted(df.columns)).collect()))


@pytest.fixture
def target(spark, sf0001):
    table = instrument_table(spark)
    full_refresh(instrument_target(spark, sf0001), table, TABLE_NAME, "taken_over")
    return table


def test_repaired_target_equals_its_source_and_needs_no_more(spark, sf0001, target):
    source = instrument_source(spark, sf0001)
    changes = repair_instruments(source, target)
    assert {r.action for r in changes.select("action").distinct().collect()} == {"INSERT", "UPDATE", "DELETE"}
    assert as_set(target.read()) == as_set(source)
    current = target.current_load_id()
    counts = json.loads(target.history().filter((F.col("load_id") == current) & (F.col("state") == "COMMITTED")).first().detail)
    assert sum(counts.values()) == changes.count()
    assert repair_instruments(source, target).isEmpty()
    assert target.current_load_id() == current


def test_a_repair_that_does_not_reconcile_is_refused(spark, sf0001, target):
    source = instrument_source(spark, sf0001)
    changes = repair.repair_changes(source, target.read(), INSTRUMENT_KEY, INSTRUMENT_VALUES)
    before, current = as_set(target.read()), target.current_load_id()
    with pytest.raises(repair.NotReconciled):
        repair.apply_changes(target, TABLE_NAME, source, changes.filter("action != 'UPDATE'"), INSTRUMENT_KEY, INSTRUMENT_VALUES)
    assert (as_set(target.read()), target.current_load_id()) == (before, current)
    assert target.history().filter((F.col("variant") == "repair") & (F.col("state") == "FAILED")).count() == 1

"""JDBC load and scan on an embedded Derby database (in-process, no server)."""

import datetime as dt
import os
import tempfile

import pytest

from parityflow.operators import recon
from parityflow.operators.migrate import INSTRUMENT_TARGET, map_by_name
from parityflow.plans.common import INSTRUMENT_KEY, INSTRUMENT_VALUES
from parityflow.sources.jdbc import jdbc_load, jdbc_scan

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


@pytest.fixture(scope="module")
def url():
    folder = tempfile.mkdtemp(prefix="derby-")
    return f"jdbc:derby:{os.path.join(folder, 'db')};create=true"


def rows(n):
    return [
        (i, "ISIN", 9_000 + i, None if i % 4 == 0 else f"A{i} ", i % 3, "Y", dt.datetime(2026, 1, 2, 3, 4, 5, 678901), "N", None if i % 5 == 0 else i)
        for i in range(n)
    ]


def test_load_truncate_and_scan_round_trip(spark, url):
    src = spark.createDataFrame(rows(5001), INSTRUMENT_TARGET)
    jdbc_load(src.limit(10), url, "ALT_IDS", properties=DRIVER)
    jdbc_load(src, url, "ALT_IDS", batch_size=5000, truncate_first=True, properties=DRIVER)
    back = jdbc_scan(spark, url, "ALT_IDS", partition=("ID_EXCHANGE_KEY", 9000, 14001, 4), properties=DRIVER)
    assert back.rdd.getNumPartitions() == 4
    b = map_by_name(back, INSTRUMENT_TARGET)
    diff = recon.hash_compare(src, b, INSTRUMENT_KEY, INSTRUMENT_VALUES, null_safe_keys=False)
    assert {r["status"]: r["count"] for r in recon.recon_summary(diff).collect()} == {"MATCH": 5001}


def test_empty_source_leaves_empty_table(spark, url):
    empty = spark.createDataFrame([], INSTRUMENT_TARGET)
    jdbc_load(empty, url, "ALT_IDS", truncate_first=True, properties=DRIVER)
    assert jdbc_scan(spark, url, "ALT_IDS", properties=DRIVER).count() == 0

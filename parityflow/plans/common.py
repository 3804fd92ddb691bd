"""Inputs shared by several jobs, built once per job from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parityflow.operators.migrate import INSTRUMENT_TARGET, map_by_name
from parityflow.session import tune
from parityflow.sources.tables import read_table

INSTRUMENT_KEY = ["id_exchange_key"]
INSTRUMENT_VALUES = [
    "id_imnt",
    "id_typ_alt_imnt",
    "id_imnt_alt",
    "id_exch",
    "id_view_flag",
    "dt_chg_grd",
    "id_del_grd",
    "id_own_grd",
]


def start(spark: SparkSession) -> SparkSession:
    return tune(spark)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(start(spark), data_dir, name)


def instrument_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source export mapped by name onto the nine-column target (lower-case names)."""
    return map_by_name(table(spark, data_dir, "instrument_alt_ids_src"), INSTRUMENT_TARGET)


def instrument_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded target table mapped by name; its DECIMAL(10,0) owner group becomes INT."""
    return map_by_name(table(spark, data_dir, "instrument_alt_ids_tgt"), INSTRUMENT_TARGET)

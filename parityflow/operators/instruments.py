"""Instrument alternate-id tables: current versions, conflicts and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parityflow.functions.text import normalized_id
from parityflow.operators.components import connected_components

NATURAL_KEY = ["id_imnt", "id_typ_alt_imnt", "id_exch"]


def current_alt_ids(df: DataFrame) -> DataFrame:
    """Newest version of each natural key (id_imnt, id_typ_alt_imnt, id_exch), unless deleted.

    The newest row has the latest ``dt_chg_grd`` (NULL oldest), ties to the greater
    ``id_exchange_key``. NULL exchange forms its own key. Keys whose newest row is
    marked deleted ('Y') are dropped. Input columns are the target's lower-case names.
    """
    w = Window.partitionBy(*NATURAL_KEY).orderBy(
        F.col("dt_chg_grd").desc_nulls_last(), F.col("id_exchange_key").desc()
    )
    newest = df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
    return newest.filter(~F.col("id_del_grd").eqNullSafe("Y")).select(
        "id_imnt", "id_typ_alt_imnt", "id_exch", "id_imnt_alt", "id_exchange_key", "id_view_flag", "dt_chg_grd"
    )


def held_ids(current: DataFrame) -> DataFrame:
    """Each normalised alternate id once for every instrument that holds it."""
    x = current.select("id_typ_alt_imnt", "id_exch", normalized_id(F.col("id_imnt_alt")).alias("alt_id"), "id_imnt")
    return x.filter(F.col("alt_id").isNotNull() & (F.col("alt_id") != "")).distinct()


def alt_id_conflicts(current: DataFrame) -> DataFrame:
    """Normalised alternate ids held by two or more instruments for the same kind and exchange."""
    # Repeats per instrument are gone, so the distinct count is a plain count.
    per_imnt = held_ids(current)
    g = per_imnt.groupBy("id_typ_alt_imnt", "id_exch", "alt_id").agg(
        F.count(F.lit(1)).alias("instruments"),
        F.min("id_imnt").alias("min_id_imnt"),
        F.max("id_imnt").alias("max_id_imnt"),
    )
    return g.filter(F.col("instruments") >= 2)


def duplicate_groups(current: DataFrame) -> DataFrame:
    """Instruments that are probably one and the same, as they share alternate ids directly or through others.

    Returns ``id_imnt``, ``group_id`` (the smallest instrument of the group) and ``group_size``. The holders of an id are
    each linked with the smallest of them, never pair by pair, so an id that very many share adds one link a holder.
    """
    ids = ["id_typ_alt_imnt", "id_exch", "alt_id"]
    holders = held_ids(current)
    shared = alt_id_conflicts(current).select(*[F.col(c).alias(f"s_{c}") for c in ids], F.col("min_id_imnt").alias("b"))
    same = F.expr(" AND ".join(f"{c} <=> s_{c}" for c in ids))
    groups = connected_components(holders.join(shared, same).select(F.col("id_imnt").alias("a"), "b"))
    sizes = groups.groupBy("root").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "root").select(F.col("node").alias("id_imnt"), F.col("root").alias("group_id"), "group_size")


def lookup_alt_ids(lookups: DataFrame, current: DataFrame) -> DataFrame:
    """Resolve (id_typ_alt_imnt, alt_id) lookups as typed to instrument ids.

    Both sides are compared on the normalised id. One row per lookup and matching
    distinct instrument; a lookup without a match keeps one row with NULL id_imnt.
    """
    ref = current.select(
        "id_typ_alt_imnt", normalized_id(F.col("id_imnt_alt")).alias("__norm"), "id_imnt"
    ).dropDuplicates()
    q = lookups.select("id_typ_alt_imnt", "alt_id").dropDuplicates().withColumn("__norm", normalized_id(F.col("alt_id")))
    return q.join(ref, ["id_typ_alt_imnt", "__norm"], "left").select("id_typ_alt_imnt", "alt_id", "id_imnt")


def approx_instruments_by_exchange(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct instruments per exchange (HyperLogLog++, relative error ``rsd``)."""
    return current.groupBy("id_exch").agg(F.approx_count_distinct("id_imnt", rsd).cast("bigint").alias("instruments"))

"""Reconciliation of two tables: A is the truth, B is the copy being validated.

Two independent methods are offered. ``hash_compare`` fingerprints each row on
its own side first, so only keys and a 32-character hash cross the shuffle.
``column_compare`` carries every value across and shows exactly which column
differs. ``cross_check`` runs both and reports whether their counts agree.

Statuses are exactly MATCH, MISMATCH, MISSING IN B (A has the key, B lacks it)
and ROGUE IN B (B has a key A lacks).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parityflow.functions.text import fingerprint

MATCH = "MATCH"
MISMATCH = "MISMATCH"
MISSING = "MISSING IN B"
ROGUE = "ROGUE IN B"
STATUSES = [MATCH, MISMATCH, MISSING, ROGUE]


def row_fingerprint(df: DataFrame, columns: list[str], out: str = "row_hash", **options) -> DataFrame:
    """Add ``out``: MD5 hex of the columns rendered as text, joined by '|', NULL as '__NULL__'.

    ``options`` are those of ``functions.text.fingerprint``.
    """
    return df.withColumn(out, fingerprint(df, columns, **options))


def _key_join(a: DataFrame, b: DataFrame, keys: list[str], null_safe_keys: bool) -> DataFrame:
    """Full outer join on the keys, with the keys coalesced from both sides."""
    if not null_safe_keys:
        return a.join(b, on=keys, how="full")
    a2 = a.select([F.col(k).alias(f"__a_{k}") for k in keys] + [c for c in a.columns if c not in keys])
    b2 = b.select([F.col(k).alias(f"__b_{k}") for k in keys] + [c for c in b.columns if c not in keys])
    cond = reduce(lambda x, y: x & y, [F.col(f"__a_{k}").eqNullSafe(F.col(f"__b_{k}")) for k in keys])
    j = a2.join(b2, cond, "full")
    keep = [c for c in j.columns if not c.startswith("__a_") and not c.startswith("__b_")]
    return j.select(
        [F.coalesce(F.col(f"__a_{k}"), F.col(f"__b_{k}")).alias(k) for k in keys] + keep
    )


def hash_compare(
    a: DataFrame,
    b: DataFrame,
    keys: list[str],
    values: list[str],
    null_safe_keys: bool = True,
    carry: list[str] | None = None,
    length_prefixed: bool = False,
    empty_as_null: bool = False,
) -> DataFrame:
    """One row per key in A or B: keys, ``hash_a``, ``hash_b``, ``status``.

    ``carry`` names columns to bring along from each side as ``<c>_a`` / ``<c>_b``.
    ``length_prefixed`` and ``empty_as_null`` choose the fingerprint form.

    Each side is treated as a set; a key is expected to carry one row per side
    (check with ``duplicate_keys`` first). Only keys and the 32-character hash
    are shuffled; with plain key equality each side is hash-partitioned on the
    key once, copies collapse there, and the join reuses that partitioning.
    NULL key parts match each other unless ``null_safe_keys`` is False.
    """
    cols = keys + values

    carry = carry or []
    suffix = {"hash_a": "a", "hash_b": "b"}

    def side(df: DataFrame, name: str) -> DataFrame:
        # Copies collapse in a hash aggregate inside the key partitioning the join reuses.
        extra = [F.col(c).alias(f"{c}_{suffix[name]}") for c in carry]
        h = fingerprint(df, cols, length_prefixed=length_prefixed, empty_as_null=empty_as_null)
        hashed = df.select(*keys, h.alias(name), *extra)
        if not null_safe_keys:
            hashed = hashed.repartition(*keys)
        return hashed.distinct()

    j = _key_join(side(a, "hash_a"), side(b, "hash_b"), keys, null_safe_keys)
    status = (
        F.when(F.col("hash_a").isNull(), F.lit(ROGUE))
        .when(F.col("hash_b").isNull(), F.lit(MISSING))
        .when(F.col("hash_a") == F.col("hash_b"), F.lit(MATCH))
        .otherwise(F.lit(MISMATCH))
    )
    extra = [f"{c}_{s}" for c in carry for s in ("a", "b")]
    return j.select(*keys, "hash_a", "hash_b", status.alias("status"), *extra)


def recon_summary(diff: DataFrame, count_name: str = "count") -> DataFrame:
    """Keys per status; statuses that do not occur are absent."""
    return diff.groupBy("status").agg(F.count(F.lit(1)).alias(count_name))


def column_compare(
    a: DataFrame,
    b: DataFrame,
    keys: list[str],
    values: list[str],
    null_safe_keys: bool = True,
) -> DataFrame:
    """Per key: ``<k>_status`` for each key column, and ``<c>_a``, ``<c>_b``, ``<c>_status``
    for each value column.

    A row absent on one side gives every column that side's key status; a
    presence flag per side keeps NULL values apart from absent rows. NULL
    equals NULL; otherwise values are compared typed and exactly.
    """

    def side(df: DataFrame, suffix: str) -> DataFrame:
        cols = [F.col(k) for k in keys] + [F.col(c).alias(f"{c}_{suffix}") for c in values]
        x = df.select(*cols, F.lit(True).alias(f"__in_{suffix}"))
        if not null_safe_keys:
            x = x.repartition(*keys)
        return x.distinct()

    j = _key_join(side(a, "a"), side(b, "b"), keys, null_safe_keys)
    key_status = (
        F.when(F.col("__in_a").isNull(), F.lit(ROGUE))
        .when(F.col("__in_b").isNull(), F.lit(MISSING))
        .otherwise(F.lit(MATCH))
    )
    j = j.withColumn("__key_status", key_status)
    out: list[Column] = [F.col(k) for k in keys]
    out += [F.col("__key_status").alias(f"{k}_status") for k in keys]
    for c in values:
        a_c, b_c = F.col(f"{c}_a"), F.col(f"{c}_b")
        st = (
            F.when(F.col("__key_status") != MATCH, F.col("__key_status"))
            .when(a_c.eqNullSafe(b_c), F.lit(MATCH))
            .otherwise(F.lit(MISMATCH))
        )
        out += [a_c, b_c, st.alias(f"{c}_status")]
    return j.select(*out)


def row_status_from_columns(diff: DataFrame, keys: list[str], values: list[str]) -> Column:
    """Fold a column comparison to one status per row."""
    key_status = F.col(f"{keys[0]}_status")
    any_mismatch = reduce(
        lambda x, y: x | y, [F.col(f"{c}_status") == MISMATCH for c in values], F.lit(False)
    )
    return (
        F.when(key_status != MATCH, key_status)
        .when(any_mismatch, F.lit(MISMATCH))
        .otherwise(F.lit(MATCH))
    )


def discrepancies(diff: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that did not reconcile, with the priority of each status."""
    priority = (
        F.when(F.col("status") == MISSING, F.lit("Priority 1"))
        .when(F.col("status") == ROGUE, F.lit("Priority 2"))
        .otherwise(F.lit("investigate"))
    )
    return diff.filter(F.col("status") != MATCH).select(*keys, "status", priority.alias("priority"))


def cross_check(hash_diff: DataFrame, column_diff: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per status: keys counted by each method, and whether the counts agree."""
    h = hash_diff.groupBy("status").agg(F.count(F.lit(1)).alias("hash_count"))
    c = (
        column_diff.select(row_status_from_columns(column_diff, keys, values).alias("status"))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("column_count"))
    )
    j = h.join(c, "status", "full")
    hc = F.coalesce(F.col("hash_count"), F.lit(0)).cast("bigint")
    cc = F.coalesce(F.col("column_count"), F.lit(0)).cast("bigint")
    return j.select("status", hc.alias("hash_count"), cc.alias("column_count"), (hc == cc).alias("agrees"))


def column_mismatch_counts(column_diff: DataFrame, values: list[str]) -> DataFrame:
    """One row per value column with the number of keys whose column status is MISMATCH.

    All counts come from a single aggregate pass, then are unpivoted.
    """
    sums = column_diff.agg(
        *[
            F.sum(F.when(F.col(f"{c}_status") == MISMATCH, 1).otherwise(0)).cast("bigint").alias(c)
            for c in values
        ]
    )
    return sums.unpivot([], values, "column_name", "mismatches").select(
        F.lower("column_name").alias("column_name"), F.coalesce("mismatches", F.lit(0)).alias("mismatches")
    )


def pair_summary(diff: DataFrame, pair_name: str) -> DataFrame:
    """One row for a compared pair with the number of keys in each status."""
    def n(status: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("status") == status, 1).otherwise(0)), F.lit(0)).cast("bigint")

    return diff.agg(
        F.lit(pair_name).alias("pair_name"),
        n(MATCH).alias("match"),
        n(MISMATCH).alias("mismatch"),
        n(MISSING).alias("missing_in_b"),
        n(ROGUE).alias("rogue_in_b"),
    )


def recon_report(pairs: dict[str, tuple[DataFrame, DataFrame, list[str], list[str]]]) -> DataFrame:
    """One summary row per table pair; each pair is compared on its own."""
    rows = [pair_summary(hash_compare(a, b, keys, values), name) for name, (a, b, keys, values) in pairs.items()]
    return reduce(DataFrame.unionByName, rows)


def duplicate_keys(sides: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """Per side and key held by two or more rows: ``row_count`` and ``distinct_rows``.

    Exact repeats collapse in a first aggregation (partial aggregation runs
    map-side), so the second one only sees distinct rows per key.
    """
    out = []
    for name, df in sides.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_key = per_row.groupBy(*keys).agg(
            F.sum("__n").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        )
        out.append(per_key.filter(F.col("row_count") >= 2).select(F.lit(name).alias("side"), *keys, "row_count", "distinct_rows"))
    return reduce(DataFrame.unionByName, out)

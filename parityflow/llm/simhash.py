"""Near-duplicate texts by SimHash fingerprints and covering hash tables."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from parityflow.llm.batches import map_rows, per_text
from parityflow.llm.components import connected_components
from parityflow.session import ensure_checkpoint_dir

BITS = 64


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer; 0 without words.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    A text with fewer than ``shingle`` words has one shingle, the whole sequence.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = zip(*(itertools.islice(words, i, None) for i in range(size)))
    ones, count = np.zeros(BITS, np.int64), len(words) - size + 1
    while digests := b"".join([xxh64_digest(b" ".join(s), 42) for s in itertools.islice(shingles, 1 << 14)]):
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one misses any given ``radius`` bits.

    Bit i gets a non-zero vector of ``radius + 1`` bits, and each non-zero vector v makes a
    mask of the bits whose vectors have an odd product with v. The vectors of
    ``radius`` differing bits can't span the space, so some v is orthogonal to all of
    them: under its mask the two fingerprints are equal.
    """
    vectors = range(1, 1 << (radius + 1))
    own = [vectors[i % len(vectors)] for i in range(BITS)]
    masks = [sum(1 << i for i, x in enumerate(own) if (x & v).bit_count() % 2) for v in vectors]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def bucket_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """A star for each linked set among the distinct fingerprints of one bucket.

    Every fingerprint is compared only with those not reached yet, so a tight group of
    near copies takes about one comparison each, and no list of pairs is built.
    """
    rest = prints
    while len(rest) > 1:
        centre, rest = rest[0], rest[1:]
        reached = [centre]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                reached.extend(found)
                yield from ((int(centre), int(x)) for x in found)


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row for each input row: ``id, fingerprint (long), component_id``, the
    smallest id of the group, the row's own included. Ids can have any type with an order. Null and empty texts share the
    fingerprint 0; repeated rows stay repeated; rows with a null id get the group's
    smallest non-null id. Other columns are ignored; an empty table gives no rows.

    Equal fingerprints are merged first, so copies never meet in a bucket.
    """
    ensure_checkpoint_dir(df.sparkSession)
    fingerprints = per_text("long", lambda: lambda texts: [fingerprint(t, shingle) for t in texts])
    prints = df.select(F.col(id_col).alias("id"), fingerprints(text_col).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    masks = F.array(*(F.lit(m) for m in covering_masks(radius)))
    buckets = (
        distinct.select("fingerprint", F.posexplode(masks).alias("table", "mask"))
        .select("table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")
        .repartition("table", "key")
        .sortWithinPartitions("table", "key")
    )

    def start():
        held: list = [None, []]

        def links(tables, keys, values):
            for bucket, rows in itertools.groupby(zip(tables, keys, values), key=lambda r: r[:2]):
                if bucket != held[0]:
                    held[:] = [bucket, []]
                earlier, new = held[1], [r[2] for r in rows]
                held[1] = earlier + new
                if len(held[1]) > 1:
                    yield from bucket_links(np.array(held[1], np.int64), radius)

        return links

    roots = connected_components(map_rows(buckets, "a long, b long", start))
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("id", "fingerprint", "component_id")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as the table has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def keep_first(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of each group of near copies, with all columns: the one with the smallest id.

    Rows are told apart by a hash of all their columns, so repeated ids do no harm. Only rows
    that equal another one in every column need a second step to leave one of them. Columns can have any name.
    """
    row, copies = free_name(df, "row"), free_name(df, "copies")
    keyed = df.withColumn(row, F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)))
    named = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("own"), F.col(row).alias("row"))
    groups = near_duplicates(keyed.select(named.alias("id"), F.col(text_col).alias("text")), "id", "text", shingle, radius)
    first = groups.where("id = component_id").groupBy(F.col("id.row").alias(row)).agg(F.count("*").alias(copies))
    kept = keyed.join(first.checkpoint(), row)
    columns = [F.col(f"`{c}`") for c in df.columns]
    once = kept.where(F.col(copies) == 1).select(columns)
    return once.unionByName(kept.where(F.col(copies) > 1).dropDuplicates([row]).select(columns))

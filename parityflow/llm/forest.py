"""Near-duplicate texts by word shingles: an LSH forest of MinHash signatures finds candidates, full sets decide."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parityflow.llm.batches import map_rows, per_text
from parityflow.llm.components import connected_components
from parityflow.session import ensure_checkpoint_dir

#: Sorted orders of the signatures, and the values that each order sorts by.
TREES, DEPTH = 20, 3
#: Rows that agree in fewer values are compared too while there are no more than this.
SPARSE = 64
#: Values in a signature; the first TREES * DEPTH serve the orders, a byte of each serves estimates.
VALUES = 80
#: Standard errors by which an estimate may fall short of the similarity asked for.
SLACK = 5
#: Shingles (8 bytes each) of the texts that one task compares with each other.
TOGETHER = 4_000_000

_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _random.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text with
    fewer than ``size`` words has one shingle, the whole sequence; one without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    shingles = np.zeros(count, np.uint64)
    for i in range(size):
        shingles = (shingles ^ (shingles >> np.uint64(29))) * PLACES[i % len(PLACES)] + hashes[i : i + count]
    return np.unique(shingles * PLACES[-1])


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each of ``VALUES`` hash functions, 32 bits of the least hash in the set."""
    return np.array([(shingles * f).min() for f in FACTORS]).astype(np.uint32)


def digest(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def stars(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Edges that join whatever is linked among ``n`` items, one for each item but the first of a group.

    ``near(i, rest)`` tells which of ``rest`` are linked with item i. Items reached already aren't
    compared again, so groups of near copies take about one comparison an item.
    """
    rest = np.arange(n)
    while len(rest) > 1:
        centre, rest = int(rest[0]), rest[1:]
        reached = [centre]
        while reached and len(rest):
            linked = near(reached.pop(), rest)
            found, rest = rest[linked].tolist(), rest[~linked]
            reached.extend(found)
            yield from ((centre, x) for x in found)


def runs(keys: np.ndarray, depth: int, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Stretches of sorted rows between ``start`` and ``end`` that agree in their first ``depth`` values."""
    new = (keys[start + 1 : end, :depth] != keys[start : end - 1, :depth]).any(1)
    edges = [start, *(np.flatnonzero(new) + start + 1).tolist(), end]
    return zip(edges, edges[1:])


def regions(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of neighbours to compare: deep prefixes where rows are dense, shorter ones where they are sparse.

    The first column of ``keys`` is the tree.
    """
    for start, end in runs(keys, DEPTH, 0, len(keys)):
        if end - start <= SPARSE:
            yield start, end
        else:
            yield from runs(keys, DEPTH + 1, start, end)


def candidate_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Edges ``a, b`` that join all sets likely to reach ``similarity``, and some that don't.

    Two sets are compared if they agree in the first ``DEPTH`` values of any order. At similarity
    0.8 all orders miss a pair once in two million times, and the estimate refuses one in a million.
    A stretch of equal prefixes that goes on in another batch or task is joined through a node of its own
    (a negative number), so its length has no bound.
    """
    least = VALUES * similarity - SLACK * (VALUES * similarity * (1 - similarity)) ** 0.5
    width = 4 * DEPTH
    ordered = (
        sets.select("node", "sketch", "orders", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
        .select("tree", F.substring("orders", F.col("tree") * width + 1, F.lit(width)).alias("prefix"), "sketch", "node")
        .repartitionByRange("tree", "prefix", "sketch")
        .sortWithinPartitions("tree", "prefix", "sketch")
    )

    def start():
        def links(trees, prefixes, sketches, nodes):
            values = np.frombuffer(b"".join(prefixes), ">u4").reshape(-1, DEPTH)
            keys = np.column_stack([np.array(trees, np.uint32), values])
            bytes_of = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, VALUES)
            for first, end in regions(keys):
                if end - first > 1:
                    own = bytes_of[first:end]
                    alike = lambda i, rest: (own[rest] == own[i]).sum(1) >= least
                    yield from ((nodes[first + a], nodes[first + b]) for a, b in stars(end - first, alike))
            whole = list(runs(keys, DEPTH + 1, 0, len(keys)))
            for first, end in {whole[0], whole[-1]}:
                name = blake2b(keys[first].tobytes(), digest_size=8).digest()
                yield from ((node, -(int.from_bytes(name) >> 1) - 1) for node in nodes[first:end])

        return links

    return map_rows(ordered, "a long, b long", start)


def full_links(members: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Edges ``a, b`` that join the texts of each family linked by their full sets.

    ``members`` has ``family, node, n, digest, text``. A family with more than ``TOGETHER`` shingles is
    dealt into blocks, and each pair of blocks is compared in a task of its own.
    """
    dealt = (
        members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
        .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "digest", "text")
        .repartition("family", "low", "high")
        .sortWithinPartitions("family", "low", "high")
    )

    def compare(group: dict[int, np.ndarray]) -> Iterator[tuple[int, int]]:
        nodes, sets = list(group), list(group.values())
        sizes = np.array(list(map(len, sets)))
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        own = np.split(flat, np.cumsum(sizes)[:-1])
        marked = np.zeros(flat.max() + 1, bool)
        held = [np.arange(len(sets)), flat]

        def near(i, rest):
            if len(rest) < len(held[0]):
                held[:] = rest, np.concatenate([own[r] for r in rest])
            marked[own[i]] = True
            common = np.add.reduceat(marked[held[1]], np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
            marked[own[i]] = False
            return 100 * common >= percent * (sizes[i] + sizes[rest] - common)

        return ((nodes[a], nodes[b]) for a, b in stars(len(nodes), near))

    def start():
        held: list = [None, {}]

        def links(families, lows, highs, nodes, digests, texts):
            for key, rows in itertools.groupby(zip(zip(families, lows, highs), nodes, digests, texts), key=lambda r: r[0]):
                if key != held[0]:
                    if len(held[1]) > 1:
                        yield from compare(held[1])
                    held[:] = key, {}
                for _, node, wanted, text in rows:
                    shingles = shingle_set(text or "", shingle)
                    if digest(shingles) == wanted:
                        held[1][node] = shingles
            if not families and len(held[1]) > 1:
                yield from compare(held[1])

        return links

    return map_rows(dealt, "a long, b long", start, last=True)


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Group texts linked by steps of at least ``percent`` % shared word shingles (of all that either text has).

    Returns one row for each input row: ``id``, ``n_shingles`` (distinct ones) and ``component_id``, the
    smallest id of the group, the row's own included. Ids can have any type with an order. Null texts and those
    without words have no shingles and no links; their component is their own id. Repeated rows stay repeated;
    rows with a null id get the group's smallest non-null id. Other columns are ignored; an empty table gives no rows.

    Texts with equal sets are merged first. Candidates come from the forest; each link is confirmed on full sets.
    """
    ensure_checkpoint_dir(df.sparkSession)

    def start():
        def described(text):
            shingles = shingle_set(text, shingle)
            if not len(shingles):
                return {"n": 0}
            values = signature(shingles)
            orders = values[: TREES * DEPTH].astype(">u4").tobytes()
            return {"n": len(shingles), "digest": digest(shingles), "orders": orders, "sketch": values.astype(np.uint8).tobytes()}

        return lambda texts: [described(t) for t in texts]

    describe = per_text("struct<n: long, digest: binary, orders: binary, sketch: binary>", start)
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.select("id", describe("text").alias("x")).select("id", "x.*", F.monotonically_increasing_id().alias("row")).checkpoint()
    sets = (
        rows.where("n > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("node"), F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n", "orders", "sketch")))
        .checkpoint()
    )
    families = connected_components(candidate_links(sets, percent / 100))
    members = sets.join(families, "node", "left").select("node", "id", "n", "digest", F.coalesce("root", "node").alias("family"))
    blocks = F.ceil(F.sum("n") / TOGETHER).alias("blocks")
    sizes = members.groupBy("family").agg(F.count("*").alias("members"), blocks).where("members > 1")
    wanted = members.join(sizes, "family").alias("m").join(texts.alias("t"), F.expr("m.id <=> t.id")).select("m.*", "t.text")
    linked = connected_components(full_links(wanted, percent, shingle))
    groups = sets.join(linked, "node", "left").select("digest", "id", F.coalesce("root", "node").alias("root"))
    smallest = groups.groupBy("root").agg(F.min("id").alias("component_id"))
    component = groups.join(smallest, "root").select("digest", "component_id")
    return rows.join(component, "digest", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )

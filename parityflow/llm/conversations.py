"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from parityflow.llm.batches import map_rows
from parityflow.session import ensure_checkpoint_dir

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Stands in a padded matrix for a turn that a conversation lacks; sorts before every turn id.
NO_TURN = np.iinfo(np.int64).min
#: Turns in one padded matrix; longer conversations that still tie go on to a further one.
WIDTH = 32

NODES = (
    "key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, first_end long"
)


def sequences(df: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """Turn ids (64-bit hashes of role and text) and word counts of each conversation."""
    turn_id = lambda t: F.greatest(
        F.xxhash64(F.coalesce(t.role, F.lit("")), F.coalesce(t.text, F.lit(""))), F.lit(int(NO_TURN) + 1)
    )
    turns = F.coalesce(F.col(turns_col), F.array().cast(df.schema[turns_col].dataType))
    return df.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.transform(turns, turn_id).alias("ids"),
        F.transform(turns, lambda t: F.coalesce(F.regexp_count(t.text, F.lit(WORD)), F.lit(0))).alias("words"),
    )


def lexical_order(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The order of turn-id rows, a prefix before what continues it.

    Rows are sorted as padded matrices of ``WIDTH`` columns. Only rows that are equal so far
    enter the next matrix, so one very long conversation doesn't widen the others.
    """
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    tied, column = order.copy(), 0
    while len(tied) and column < lengths.max(initial=0):
        rows, columns = order[tied], np.arange(column, column + WIDTH)
        inside = columns < lengths[rows][:, None]
        matrix = np.full(inside.shape, NO_TURN)
        matrix[inside] = flat[(starts[rows][:, None] + columns)[inside]]
        by = np.lexsort((*matrix.T[::-1], group[tied]))
        order[tied], matrix = rows[by], matrix[by]
        new = np.ones(len(tied), bool)
        new[1:] = (matrix[1:] != matrix[:-1]).any(1) | (np.diff(group[tied]) != 0)
        label = np.cumsum(new) - 1
        group[tied] = tied[new][label]
        tied = tied[np.bincount(label)[label] > 1]
        column += WIDTH
    return order


def sums_of_children(values: np.ndarray, parents: np.ndarray, n: int) -> np.ndarray:
    """The sum of ``values`` under each of ``n`` parents; children of one parent stand together."""
    edges = np.searchsorted(parents, np.arange(n + 1))
    return np.diff(np.concatenate([[0], np.cumsum(values)])[edges])


def path_keys(path: np.ndarray, depth: int) -> list[bytes]:
    """A name for each prefix of ``path`` down to ``depth``, equal in all shards."""
    name = hashlib.blake2b(digest_size=16)
    keys = [name.digest()]
    for turn in path[:depth]:
        name.update(turn.tobytes())
        keys.append(name.digest())
    return keys


def shard_nodes(
    flat: np.ndarray, words: np.ndarray, lengths: np.ndarray, weight: np.ndarray, first: np.ndarray, before: int, after: int
) -> Iterator[dict[str, np.ndarray | list]]:
    """The trie nodes of one shard of distinct sequences, a column table for each depth.

    ``before`` and ``after`` tell how many turns the first row shares with the last one of the
    shard before, and the last row with the first one of the shard after (-1: no such shard). Nodes on those
    shared paths get a key; each of their counts is this shard's share, so the shares add up.
    """
    starts = np.cumsum(lengths) - lengths
    order = lexical_order(flat, starts, lengths)
    starts, lengths, weight, first = starts[order], lengths[order], weight[order], first[order]
    paths = [flat[starts[i] : starts[i] + lengths[i]] for i in (0, -1)]
    keys = [path_keys(path, depth) for path, depth in zip(paths, (before, after))]

    # Down: a node starts where its parent or its own turn differs from the row above.
    levels, rows, label = [], np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(lengths.max() + 1):
        keep = lengths[rows] >= depth
        rows, parent = rows[keep], label[keep]
        change = np.ones(len(rows), bool)
        change[1:] = parent[1:] != parent[:-1]
        if depth:
            turn = flat[starts[rows] + depth - 1]
            change[1:] |= turn[1:] != turn[:-1]
        at, label = np.flatnonzero(change), np.cumsum(change) - 1
        top = rows[at]
        levels.append({
            "parent": parent[at],
            "n_convs": np.add.reduceat(weight[rows], at),
            "conv_id": np.minimum.reduceat(first[rows], at),
            "words": words[starts[top] + depth - 1] if depth else np.zeros(1, np.int64),
            "first_end": np.ma.array(first[top], mask=lengths[top] != depth),
        })

    # Up: sums over subtrees. A node that began in the shard before is no new child here, and the
    # last sequence is no leaf if the shard after continues it.
    below = None
    for depth, level in reversed(list(enumerate(levels))):
        n = len(level["parent"])
        level["new"] = np.ones(n, np.int64)
        level["new"][0] = depth > before
        level["saved_tokens"] = (level["n_convs"] - level["new"]) * level["words"]
        level["n_children"], level["n_leaves"] = np.zeros(n, np.int64), np.ones(n, np.int64)
        if below:
            level["n_leaves"] = (np.bincount(below["parent"], minlength=n) == 0).astype(np.int64)
        if depth == after == lengths[-1]:
            level["n_leaves"][-1] = 0
        if below:
            level["n_children"] = sums_of_children(below["new"], below["parent"], n)
            for name in ("n_leaves", "saved_tokens"):
                level[name] += sums_of_children(below[name], below["parent"], n)
        below = level

    def shared(depth: int) -> dict[int, bytes]:
        """Keys of the nodes at ``depth`` that other shards have too, by position."""
        last = len(levels[depth]["parent"]) - 1
        return {i: keys[side][depth] for side, i, end in ((0, 0, before), (1, last, after)) if depth <= end}

    for depth, level in enumerate(levels):
        n, key = len(level["parent"]), shared(depth)
        above = levels[depth - 1] if depth else None
        parent_key = shared(depth - 1) if above else {}
        yield {
            "key": [key.get(i) for i in range(n)] if key else [None] * n,
            "parent_key": [parent_key.get(p) for p in level["parent"].tolist()] if parent_key else [None] * n,
            "depth": np.full(n, depth),
            "parent_conv_id": above["conv_id"][level["parent"]] if above else [None] * n,
        } | {k: level[k] for k in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "first_end")}


def shard_edges(shards: DataFrame) -> list[tuple[int, int, int]]:
    """Each shard, the one after it, and how many turns the rows on their common edge share."""
    ends = shards.groupBy("shard").agg(F.min("ids").alias("low"), F.max("ids").alias("high"))
    order = Window.orderBy("shard")
    pairs = ends.select("shard", "high", F.lead("shard").over(order).alias("next"), F.lead("low").over(order).alias("low"))
    differs = F.array_position(F.zip_with("high", "low", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("high"))
    return [tuple(r) for r in pairs.where("next IS NOT NULL").select("shard", "next", shared).collect()]


def prefix_trie(df: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row for each distinct sequence of first turns that conversations start with.

    ``df`` has one row for each conversation: an integer id, and its turns in order as an array of
    structs with ``role`` and ``text``. Returns for each node: ``depth`` (turns; 0 is the root),
    ``conv_id`` (the smallest conversation that starts so), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree), ``saved_tokens`` (words that need
    no second reading if shared turns are read once, over its subtree) and ``first_end`` (the smallest
    conversation that ends here, null if none does). ``conv_id`` and ``depth`` name a node.

    Null roles and texts count as empty ones, null arrays as conversations without turns, which end at the
    root. Rows with a null id take no part; repeated rows count each time. An empty table has no nodes.

    Equal conversations are merged first. The distinct ones are dealt by range, so an opening that
    very many share spreads over several shards, and only the nodes on a shard's edges are added up.
    """
    ensure_checkpoint_dir(df.sparkSession)
    distinct = sequences(df, id_col, turns_col).groupBy("ids", "words").agg(
        F.count("*").alias("weight"), F.min("conv_id").alias("first")
    )
    shards = distinct.repartitionByRange("ids").withColumn("shard", F.spark_partition_id()).checkpoint()
    edges = shard_edges(shards)
    before, after = {b: n for _, b, n in edges}, {a: n for a, _, n in edges}
    schema = _parse_datatype_string(NODES)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        column = lambda name: table[name].combine_chunks()
        numbers = lambda values: values.to_numpy(zero_copy_only=False).astype(np.int64)
        ids, shard = column("ids"), table["shard"][0].as_py()
        levels = shard_nodes(
            numbers(ids.flatten()), numbers(column("words").flatten()), np.diff(numbers(ids.offsets)),
            numbers(column("weight")), numbers(column("first")), before.get(shard, -1), after.get(shard, -1),
        )
        for level in levels:
            arrays = [pa.array(level[f.name], type=f.type, from_pandas=True) for f in arrow]
            yield from pa.Table.from_arrays(arrays, schema=arrow).to_batches(max_chunksize=10_000)

    pieces = shards.mapInArrow(run, schema).checkpoint()
    common = pieces.where("key IS NOT NULL").groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.min("first_end").alias("first_end"),
    )
    nodes = pieces.where("key IS NULL").unionByName(common, allowMissingColumns=True)
    above = common.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("upper"))
    return nodes.join(above, "parent_key", "left").select(
        "depth", "conv_id", F.coalesce("upper", "parent_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "first_end",
    )


def equal_conversations(df: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """For each conversation, ``first``: the smallest id of those with exactly the same turns."""
    convs = sequences(df, id_col, turns_col).drop("words")
    return convs.join(convs.groupBy("ids").agg(F.min("conv_id").alias("first")), "ids").select("conv_id", "first")


def id_digests(members: DataFrame, piece: int = 4096) -> DataFrame:
    """SHA-256 of each group's ids in ascending order, in decimal and comma-joined.

    ``members`` has ``conv_id`` and ``first``, its group. Ids are dealt by range and joined to pieces
    of text, so a very large group is put together in many tasks; the last step only reads its pieces in order.
    """
    ensure_checkpoint_dir(members.sparkSession)
    ordered = members.checkpoint().repartitionByRange("first", "conv_id").sortWithinPartitions("first", "conv_id")

    def joined():
        def rows(firsts, ids):
            edges = np.flatnonzero(np.diff(np.array(firsts, np.int64), prepend=firsts[0] - 1)).tolist()
            for start, end in zip(edges, [*edges[1:], len(ids)]):
                for at in range(start, end, piece):
                    yield firsts[start], ids[at], ",".join(map(str, ids[at : min(end, at + piece)]))

        return lambda ids, firsts: rows(firsts, ids)

    pieces = map_rows(ordered.select("conv_id", "first"), "first long, low long, ids string", joined)

    def digests():
        held: list = [None, None]

        def rows(firsts, lows, texts):
            for first, text in zip(firsts, texts):
                if first == held[0]:
                    held[1].update(b"," + text.encode())
                else:
                    if held[1]:
                        yield held[0], held[1].hexdigest()
                    held[:] = first, hashlib.sha256(text.encode())
            if not firsts and held[1]:
                yield held[0], held[1].hexdigest()

        return rows

    return map_rows(pieces.repartition("first").sortWithinPartitions("first", "low"), "first long, sha256 string", digests, last=True)

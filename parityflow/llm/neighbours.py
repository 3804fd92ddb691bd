"""Approximate nearest neighbours by pruned directed graphs, one for each shard of the vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parityflow.session import ensure_checkpoint_dir

#: Vectors in a shard, and queries that are searched in one task.
SHARD_ROWS = 8192
QUERY_ROWS = 8192
#: Edges of a node, candidates held by a search while building and for a query, and how much
#: longer a detour may be.
DEGREE = 24
BUILD_BEAM = 64
QUERY_BEAM = 256
RELAX = 1.2
#: Searches that advance together.
TOGETHER = 512


def beam_search(
    graph: np.ndarray, points: np.ndarray, entry: np.ndarray, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes that each query reaches, nearest first, with their cosine distances.

    All queries walk at once: in every step each expands its nearest node not expanded
    yet, and keeps the best ``beam`` nodes seen. ``points`` and ``queries`` have length 1.
    """
    count = len(queries)
    rows = np.arange(count)[:, None]
    found = np.full((count, beam), -1)
    far = np.full((count, beam), np.inf, np.float32)
    done = np.ones((count, beam), bool)
    seen = np.zeros((count, len(points) + 1), bool)
    new = np.broadcast_to(entry, (count, len(entry)))
    live = np.arange(count)
    while len(live):
        fresh = (new >= 0) & ~seen[live[:, None], new]
        seen[live[:, None], new] = True
        distance = 1 - np.einsum("qrd,qd->qr", points[new], queries[live])
        distance[~fresh] = np.inf
        ids = np.concatenate([found[live], new], 1)
        all_far = np.concatenate([far[live], distance], 1)
        all_done = np.concatenate([done[live], ~fresh], 1)
        best = np.argsort(all_far, 1, kind="stable")[:, :beam]
        pick = rows[: len(live)]
        found[live], far[live], done[live] = ids[pick, best], all_far[pick, best], all_done[pick, best]
        waiting = ~done[live]
        open_, first = waiting.any(1), waiting.argmax(1)
        live, first = live[open_], first[open_]
        done[live, first] = True
        new = graph[found[live, first]]
    found[np.isinf(far)] = -1
    return found, far


def prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` edges for each node: the nearest candidate, then the nearest one that no
    chosen edge leads much closer to, and so on."""
    own, other = points[nodes], points[candidates]
    distance = 1 - np.einsum("qcd,qd->qc", other, own)
    order = np.argsort(candidates, 1, kind="stable")
    repeated = np.zeros_like(candidates, bool)
    ordered = np.take_along_axis(candidates, order, 1)
    np.put_along_axis(repeated, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
    distance[(candidates < 0) | (candidates == nodes[:, None]) | repeated] = np.inf
    edges = np.full((len(nodes), DEGREE), -1)
    rows = np.arange(len(nodes))
    for k in range(DEGREE):
        best = distance.argmin(1)
        alive = np.isfinite(distance[rows, best])
        if not alive.any():
            break
        edges[alive, k] = candidates[rows, best][alive]
        between = 1 - np.einsum("qcd,qd->qc", other, other[rows, best])
        distance[RELAX * between <= distance] = np.inf
        distance[rows, best] = np.inf
    return edges


def build(points: np.ndarray, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The graph over unit vectors, and the nodes where searches begin.

    Nodes come in growing batches. Each one's search through the graph so far proposes its
    neighbours; they get an edge back, and nodes with too many edges are pruned anew.
    """
    n = len(points)
    order = np.random.default_rng(seed).permutation(n)
    graph = np.full((n + 1, DEGREE), -1)
    centre = order[np.argmax(points[order[:1000]] @ points.mean(0))]
    entry = np.unique(np.r_[centre, order[:8]])
    at = 0
    while at < n:
        batch = order[at : at + max(1, min(TOGETHER, at))]
        at += len(batch)
        near, _ = beam_search(graph, points, entry, points[batch], BUILD_BEAM)
        graph[batch] = prune(points, batch, near)
        start = np.repeat(batch, DEGREE)
        end = graph[batch].ravel()
        start, end = start[end >= 0], end[end >= 0]
        sort = np.argsort(end, kind="stable")
        nodes, first, count = np.unique(end[sort], return_index=True, return_counts=True)
        incoming = np.full((len(nodes), count.max(initial=0)), -1)
        place = np.arange(len(end)) - np.repeat(first, count)
        incoming[np.repeat(np.arange(len(nodes)), count), place] = start[sort]
        for i in range(0, len(nodes), TOGETHER):
            some = nodes[i : i + TOGETHER]
            graph[some] = prune(points, some, np.concatenate([graph[some], incoming[i : i + TOGETHER]], 1))
    return graph, entry


def unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines in double precision of the original vectors, row by row."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a * b).sum(-1) / np.sqrt((a * a).sum(-1) * (b * b).sum(-1))


def usable(vector: Column) -> Column:
    """Vectors that have a direction: no null, no infinite component, not all zero."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    df: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5
) -> DataFrame:
    """The ``k`` rows of largest cosine for each query row, itself excluded.

    Returns ``query_id, rank, id, score``, nearest first, ties to the smaller id. ``is_query``
    is a condition on ``df``. Rows with null ids or vectors without a direction take no part,
    exact repeats of a row count once, and vectors are only compared with those of their length.

    Equal vectors are indexed once, with the ids of the ``k + 1`` smallest of them: no more
    can be among the nearest. Every shard answers every query, in blocks of bounded size.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = (
        df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
        .where(F.col("id").isNotNull() & usable(F.col("vector")))
        .dropDuplicates(["id", "vector"])
        .withColumn("same", F.xxhash64("vector"))
        .checkpoint()
    )
    place = F.row_number().over(Window.partitionBy("same", "vector").orderBy("id"))
    members = rows.select("id", "vector", "same", place.alias("place")).where(F.col("place") <= k + 1).checkpoint()
    shards = max(1, -(-members.where("place = 1").count() // SHARD_ROWS))
    blocks = max(1, -(-rows.where("asks").count() // QUERY_ROWS))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = (
        members.where("place = 1")
        .select(F.size("vector").alias("width"), F.pmod("same", F.lit(shards)).cast("int").alias("shard"), "same", "vector")
        .withColumn("block", spread(blocks))
    )
    queries = (
        rows.where("asks")
        .select(F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "same", "vector")
        .withColumn("shard", spread(shards))
    )

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(list(answers(own, asked, k)), columns=["query_id", "own", "same", "score"])

    keys = ["width", "shard", "block"]
    found = index.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(
        search, "query_id long, own long, same long, score double"
    )
    order = Window.partitionBy("query_id", "own").orderBy(F.desc("score"), "id")
    return (
        found.join(members.select("same", "id"), "same")
        .where("id != query_id")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )


def answers(own: pd.DataFrame, asked: pd.DataFrame, k: int) -> Iterator[tuple[int, int, int, float]]:
    """The ``k + 1`` nearest vectors of one shard for each query of one block."""
    if own.empty or asked.empty:
        return
    own = own.sort_values("same")
    vectors, same = np.stack(own.vector), own.same.to_numpy()
    points = unit(vectors)
    graph, entry = build(points)
    for at in range(0, len(asked), TOGETHER):
        some = asked.iloc[at : at + TOGETHER]
        wanted = np.stack(some.vector)
        near, _ = beam_search(graph, points, entry, unit(wanted), QUERY_BEAM)
        scores = np.where(near >= 0, cosine(vectors[near], wanted[:, None]), -np.inf)
        best = np.argsort(-scores, 1, kind="stable")[:, : k + 1]
        for i, (query, print_) in enumerate(zip(some.id, some.same)):
            for j in best[i]:
                if near[i, j] >= 0:
                    yield int(query), int(print_), int(same[near[i, j]]), float(scores[i, j])

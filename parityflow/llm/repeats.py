"""Removes passages that also stand elsewhere in the corpus, found with suffix arrays."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from parityflow.llm.batches import map_rows
from parityflow.session import work_path

#: Bytes of the grams that anchor a window.
GRAM = 16
BASE = 0x9E3779B97F4A7C15
TABLE = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def suffix_order(text: str) -> list[int]:
    """The suffix array, by grouping suffixes with the same longest Lyndon prefix.

    A suffix's longest Lyndon prefix ends where the next smaller suffix begins; from right to
    left these pointers are found by skipping over the prefixes that follow. The groups'
    order is that of their prefixes. In a group, suffixes are ordered as what
    follows the prefix, which is a smaller suffix and so has its place already. Hence one pass
    from the smallest suffix on puts all others into their groups' next free places, and
    nothing is renamed or sorted again.
    """
    n = len(text)
    smaller = [n] * (n + 1)
    groups: dict[str, int] = {}
    for i in range(n - 1, -1, -1):
        j = i + 1
        while j < n and text[i:j] < text[j : smaller[j]]:
            j = smaller[j]
        smaller[i] = j
        prefix = text[i:j]
        groups[prefix] = groups.get(prefix, 0) + 1
    free, place = {}, 0
    for prefix in sorted(groups):
        free[prefix] = place
        place += groups[prefix]
    before: list[list[int]] = [[] for _ in range(n + 1)]
    for i in range(n):
        before[smaller[i]].append(i)
    order = [0] * n
    for suffix in itertools.chain([n], order):
        for i in before[suffix]:
            prefix = text[i:suffix]
            order[free[prefix]] = i
            free[prefix] += 1
    return order


def common_length(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return int((np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)).argmax())


def branches(texts: list[bytes]) -> list[int]:
    """For each text, the length of the longest beginning that another one shares."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    agree = [common_length(texts[a], texts[b]) for a, b in zip(order, order[1:])]
    out = [0] * len(texts)
    for i, before, after in zip(order, [0, *agree], [*agree, 0]):
        out[i] = max(before, after)
    return out


def shared_parts(texts: list[bytes], anchors: list[int], length: int) -> list[list[tuple[int, int]]]:
    """For each of several texts, the ranges under strings of ``length`` bytes that another one has too.

    All such strings cover the texts' anchors. So each text is first cut to what it shares with any
    other one on either side of its anchor, and what is left shorter than a string has
    none. Cuts that are equal are shared as a whole; suffix arrays compare the others.
    """
    left = branches([t[:a][::-1] for t, a in zip(texts, anchors)])
    right = branches([t[a:] for t, a in zip(texts, anchors)])
    cuts: dict[tuple[bytes, int], list[int]] = {}
    for i, (text, anchor) in enumerate(zip(texts, anchors)):
        if left[i] + right[i] >= length:
            cuts.setdefault((text[anchor - left[i] : anchor + right[i]], left[i]), []).append(i)
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    if not cuts:
        return found
    ranges = shared_ranges([t for t, _ in cuts], [a for _, a in cuts], length) if len(cuts) > 1 else [[]]
    for ((part, inner), owners), own in zip(cuts.items(), ranges):
        for i in owners:
            start = anchors[i] - inner
            found[i] = [(start + a, start + b) for a, b in ([(0, len(part))] if len(owners) > 1 else own)]
    return found


def partings(texts: list[bytes]) -> set[int]:
    """All lengths at which any two of the texts part."""
    ordered = sorted(texts)
    return {common_length(a, b) for a, b in zip(ordered, ordered[1:])}


def shared_ranges(texts: list[bytes], anchors: list[int], length: int) -> list[list[tuple[int, int]]]:
    """The same for texts that differ, by a suffix array.

    Going outward from the anchors, texts part only at certain distances; between two of these, they agree on all bytes or differ in the
    first. So each stretch between them becomes one symbol, and the suffix array of the
    symbols tells how far the texts agree from each stretch on.
    """
    left = sorted(partings([t[:a][::-1] for t, a in zip(texts, anchors)]))
    right = sorted(partings([t[a:] for t, a in zip(texts, anchors)]))
    marks = [-d for d in reversed(left)] + [d for d in right if d or 0 not in left]
    names: dict[tuple[int, bytes], str] = {}
    symbols, bounds, first = [], [], []
    for text, anchor in zip(texts, anchors):
        inner = [(k, anchor + m) for k, m in enumerate(marks, 1) if 0 < anchor + m < len(text)]
        edges = [0, *(at for _, at in inner), len(text)]
        start = inner[0][0] - 1 if inner else sum(anchor + m <= 0 for m in marks)
        first.append(len(symbols))
        bounds.append(edges)
        for k, (i, j) in enumerate(zip(edges, edges[1:]), start):
            symbols.append(names.setdefault((k, text[i:j]), chr(256 + len(names))))
    line = "".join(symbols)
    agree = [0] * (len(line) + 1)
    order = suffix_order(line)
    for a, b in zip(order, order[1:]):
        n = 0
        while b + n < len(line) and a + n < len(line) and line[a + n] == line[b + n]:
            n += 1
        agree[a], agree[b] = max(agree[a], n), max(agree[b], n)
    found = []
    for edges, at in zip(bounds, first):
        ranges, d = [], 0
        for c in range(len(edges) - 1):
            start = edges[c]
            while start < edges[c + 1] and start + length <= edges[-1]:
                while edges[d + 1] < start + length:
                    d += 1
                last = min(edges[c + 1] - 1, edges[d + 1] - length)
                if agree[at + c] > d - c:
                    ranges.append((start, last + length))
                start = last + 1
        found.append(merged(ranges))
    return found


def segments(data: bytes, length: int) -> list[np.ndarray]:
    """Stretches of a text whose windows of ``length`` bytes have the same anchor.

    The anchor of a window is its first gram with the smallest hash. Returns the anchors' hashes,
    the starts and ends of the stretches, and the anchors' places in them. Equal windows
    have equal anchors at equal places, so only stretches with the same hash can share one.
    """
    if len(data) < length:
        return [np.empty(0, np.int64)] * 4
    h, size = TABLE[np.frombuffer(data, np.uint8)], 1
    while size < GRAM:
        h = h[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + h[size:]
        size *= 2
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    least = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
    width, size = length - GRAM + 1, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[: len(least) - (width - size)], least[width - size :])
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return [h[anchor].view(np.int64), start, np.r_[start[1:], len(least)] - 1 + length, anchor - start]


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of byte ranges as maximal runs."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts elsewhere.

    Returns for each input row ``id, n_bytes, kept (binary), removed (array of start, end)``.
    Texts are taken as UTF-8; matches never cross texts, and all are judged on the input.
    Null and empty texts stay empty. Repeated rows are copies of each other, so
    of texts of ``length`` bytes or more nothing remains.

    Only hashes of stretches are shuffled at first. Stretches that are equal as a whole are
    merged and need no comparison; the others with a shared hash meet in a suffix array.
    Whole texts are shuffled twice, so they travel compressed.
    """
    docs = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn(
        "doc", F.xxhash64("id", "text")
    )

    def hashes():
        return lambda texts: ((k,) for t in texts for k in segments(t.encode(), length)[0].tolist())

    def stretches():
        def rows(keys, texts):
            for doc, data in zip(keys, map(str.encode, texts)):
                for key, start, end in zip(*(a.tolist() for a in segments(data, length)[:3])):
                    h = xxh64_intdigest(data[start:end])
                    yield doc, start, end, key, h - (1 << 64) if h >> 63 else h

        return rows

    def pack():
        squeeze = ZstdCompressor().compress
        return lambda ids, texts, keys: ((i, doc, squeeze(t.encode())) for i, t, doc in zip(ids, texts, keys))

    def cut():
        unpack = ZstdDecompressor().decompress

        def rows(keys, texts, lists):
            for doc, text, parts in zip(keys, texts, lists):
                data = unpack(text)
                for p in parts:
                    part = data[p["start"] : p["end"]]
                    # The first window tells the anchor of all, so the shuffles need not carry it.
                    key, _, _, anchor = segments(part[:length], length)
                    yield int(key[0]), doc, p["start"], int(anchor[0]), p["n"], part

        return rows

    def compare():
        held: list[tuple] = []

        def shared_in(group):
            found = shared_parts([r[5] for r in group], [r[3] for r in group], length)
            for (_, doc, start, _, n, _), ranges in zip(group, found):
                if n == 1:
                    yield from ((doc, start + a, start + b) for a, b in ranges)

        def rows(*columns):
            for key, group in itertools.groupby(zip(*columns), key=lambda r: r[0]):
                if held and held[0][0] != key:
                    yield from shared_in(held)
                    held.clear()
                held.extend(group)
            if not columns[0]:
                yield from shared_in(held)

        return rows

    def remove():
        unpack = ZstdDecompressor().decompress

        def rows(ids, texts, lists):
            for id_, text, ranges in zip(ids, texts, lists):
                data, at, kept = unpack(text), 0, []
                removed = merged([(r["start"], r["end"]) for r in ranges or ()])
                for start, end in removed:
                    kept.append(data[at:start])
                    at = end
                yield id_, len(data), b"".join([*kept, data[at:]]), removed

        return rows

    shared = map_rows(docs.select("text"), "key long", hashes).groupBy("key").count().where("count > 1").select("key")
    folder = work_path(df.sparkSession, "repeats")
    map_rows(
        docs.select("doc", "text"), "doc long, start int, end int, key long, print long", stretches
    ).join(shared, "key", "left_semi").write.option("compression", "zstd").parquet(folder)
    found = df.sparkSession.read.parquet(folder)

    prints = found.groupBy("key", "print").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "start", "end")).alias("place")
    )
    # Where every stretch has an equal one, all is known already.
    kinds = prints.groupBy("key").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
    mixed = kinds.where("kinds > 1 and least = 1").select("key")
    copied = found.join(prints.where("n > 1").select("key", "print"), ["key", "print"]).select("doc", "start", "end")
    wanted = prints.join(mixed, "key").select("place.*", "n")
    lists = wanted.groupBy("doc").agg(F.collect_list(F.struct("start", "end", "n")).alias("parts"))
    id_type = docs.schema["id"].dataType.simpleString()
    packed = f"id {id_type}, doc long, text binary"
    strings = map_rows(
        map_rows(docs.where(F.octet_length("text") >= length), packed, pack).select("doc", "text").join(lists, "doc"),
        "key long, doc long, start int, anchor int, n long, part binary",
        cut,
    )
    compared = map_rows(
        strings.repartition("key").sortWithinPartitions("key"), "doc long, start int, end int", compare, last=True
    )
    ranges = copied.unionByName(compared).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return map_rows(
        map_rows(docs, packed, pack).join(ranges, "doc", "left").select("id", "text", "ranges"),
        f"id {id_type}, n_bytes long, kept binary, removed array<struct<start int, end int>>",
        remove,
    )

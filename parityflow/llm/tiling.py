"""Benchmark passages in texts, also reordered ones, by greedy string tiling."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parityflow.llm.batches import per_text

#: Words in the shortest tile, and the share of a passage's words that tiles must cover.
LEAST = 5
COVERAGE = 0.8
#: Characters of passages that are held in memory at once; more are taken block by block.
BLOCK_CHARS = 16_000_000
#: Distinct words whose numbers a task remembers.
CACHED_WORDS = 1_000_000
#: Base of the rolling hashes, which wrap at 64 bits.
BASE = 0x9E3779B97F4A7C15
WRAP = (1 << 64) - 1

NOT_WORD = re.compile(r"[\W_]+")
#: Thai to Khmer, kana and Chinese characters: scripts that put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]")


def raw_words(text: str) -> list[str]:
    """Runs between white space in lower case; in scripts without spaces each character is a word."""
    text = text.lower()
    return (text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)).split()


class Passages:
    """Passages as sequences of word numbers, with the places of all their seeds.

    Words are compared in lower case without punctuation; signs that stand alone don't count.
    """

    def __init__(self, items: list[tuple[int, str]]):
        self.number: dict[str, int] = {}
        self.items: list[tuple[int, list[int]]] = []
        for item_id, text in items:
            words = [w for w in (NOT_WORD.sub("", w) for w in raw_words(text)) if w]
            if len(words) >= LEAST:
                self.items.append((item_id, [self.number.setdefault(w, len(self.number) + 1) for w in words]))
        self.seeds: dict[int, list[int]] = {}
        for k, (_, words) in enumerate(self.items):
            for h in {int(h) for h in seed_hashes(np.array(words, np.uint64))}:
                self.seeds.setdefault(h, []).append(k)
        self.hashes = np.array(sorted(self.seeds), np.uint64)

    def matcher(self) -> Callable[[str], list[tuple[int, float]]]:
        """A function from a text to the ids of the passages it holds and how much of each."""
        known: dict[str, int] = {}

        def number_of(word: str) -> int:
            if len(known) >= CACHED_WORDS:
                known.clear()
            plain = NOT_WORD.sub("", word)
            known[word] = n = self.number.get(plain, 0) if plain else -1
            return n

        def found(text: str) -> list[tuple[int, float]]:
            raw = raw_words(text)
            try:
                numbers = np.fromiter(map(known.__getitem__, raw), np.int64, len(raw))
            except KeyError:
                numbers = np.fromiter((known[w] if w in known else number_of(w) for w in raw), np.int64, len(raw))
            words = numbers[numbers >= 0]
            if len(words) < LEAST or not len(self.hashes):
                return []
            inside = np.convolve(words > 0, np.ones(LEAST, np.int64), "valid") == LEAST
            starts = np.flatnonzero(inside)
            if not len(starts):
                return []
            hashes = seed_hashes(words.astype(np.uint64))[starts]
            near = self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes
            places: dict[int, list[int]] = {}
            for start, h in zip(starts[near].tolist(), hashes[near].tolist()):
                for k in self.seeds[h]:
                    places.setdefault(k, []).append(start)
            out = []
            for k, seeds in places.items():
                item_id, passage = self.items[k]
                share = covered(passage, regions(words, seeds)) / len(passage)
                if share >= COVERAGE:
                    out.append((item_id, share))
            return sorted(out)

        return found


def seed_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each run of ``LEAST`` words."""
    n = len(words) - LEAST + 1
    out = np.zeros(max(n, 0), np.uint64)
    for i in range(LEAST if n > 0 else 0):
        out = out * np.uint64(BASE) + words[i : i + n]
    return out


def regions(words: np.ndarray, seeds: list[int]) -> list[int]:
    """The words under shared seeds, with a 0 between stretches that aren't adjacent.

    Any tile lies under such seeds, so the rest of the text needs no comparison.
    """
    out: list[int] = []
    end = -1
    for start in seeds:
        if start > end:
            out.append(0)
        out += words[max(start, end) : start + LEAST].tolist()
        end = start + LEAST
    return out


def windows(words: list[int], free: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """Karp-Rabin hashes of the runs of ``size`` free words, with their starts."""
    top = pow(BASE, size, 1 << 64)
    h = run = 0
    for i, word in enumerate(words):
        if not (free[i] and word):
            h = run = 0
            continue
        h, run = (h * BASE + word) & WRAP, run + 1
        if run > size:
            h = (h - words[i - size] * top) & WRAP
        if run >= size:
            yield i - size + 1, h


def covered(passage: list[int], text: list[int]) -> int:
    """How many words of the passage lie in tiles: the longest common runs first, none used twice."""
    own, other = [True] * len(passage), [True] * len(text)
    size = max(LEAST, len(passage) // 2)
    while True:
        at: dict[int, list[int]] = {}
        for i, h in windows(passage, own, size):
            at.setdefault(h, []).append(i)
        matches, longest, reach = [], 0, {}
        for j, h in windows(text, other, size):
            for i in at.get(h, ()):
                if reach.get(i - j, -1) > j:
                    continue
                n = 0
                while (
                    i + n < len(passage) and j + n < len(text)
                    and own[i + n] and other[j + n] and passage[i + n] == text[j + n]
                ):
                    n += 1
                if n >= size:
                    reach[i - j] = j + n
                    matches.append((-n, i, j))
                    longest = max(longest, n)
        if longest > 2 * size:
            size = longest
            continue
        left = []
        for n, i, j in sorted(matches):
            if all(own[i : i - n]) and all(other[j : j - n]):
                own[i : i - n] = other[j : j - n] = [False] * -n
            else:
                left.append(n)
        if left and any(own) and longest > size:
            continue
        if size == LEAST or not any(own):
            return own.count(False)
        size = max(LEAST, size // 2)


def blocks(passages: DataFrame, id_col: str, text_col: str) -> Iterator[Passages]:
    """The passages in blocks of bounded size, so a suite of any size can be searched for."""
    rows = passages.select(F.col(id_col).cast("long"), F.coalesce(text_col, F.lit("")))
    held, chars = [], 0
    for item_id, text in rows.toLocalIterator():
        held.append((item_id, text))
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield Passages(held)
            held, chars = [], 0
    if held:
        yield Passages(held)


def overlaps(passages: Passages) -> Callable[[Column], Column]:
    """A column function from whole texts to the passages they hold, with the covered share."""

    def start():
        found = passages.matcher()
        return lambda texts: [found(t) for t in texts]

    return per_text("array<struct<item_id long, coverage double>>", start)


def leaks(
    df: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    passage_id: str = "item_id", passage_text: str = "text",
) -> DataFrame | None:
    """Pairs ``id, item_id, coverage`` of texts and the passages that they hold.

    A passage counts as held if common runs of at least 5 words, in any order, cover 0.8 of
    its words. Null and empty texts hold nothing, and passages of under 5 words aren't
    searched for. Repeated rows give repeated pairs.
    """
    spark = df.sparkSession
    out = spark.createDataFrame([], df.select(F.col(id_col).alias("id")).schema).selectExpr(
        "id", "0L as item_id", "0d as coverage"
    )
    for block in blocks(passages, passage_id, passage_text):
        held = df.select(F.col(id_col).alias("id"), F.explode(overlaps(block)(text_col)).alias("x"))
        out = out.unionByName(held.select("id", "x.*"))
    return out


def without_leaks(df: DataFrame, passages: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text holds none of the passages, with all their columns."""
    for block in blocks(passages, "item_id", "text"):
        df = df.where(F.size(overlaps(block)(text_col)) == 0)
    return df

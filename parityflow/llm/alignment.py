"""Aligns the tokens of two tokenizers over the same text, and counts which token ids meet."""

from __future__ import annotations

import itertools
import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parityflow.llm.batches import map_rows
from parityflow.llm.bpe import SPLIT
from parityflow.session import ensure_checkpoint_dir

#: Links after which a task starts a new block of documents; the memory for a block follows from it.
BLOCK_LINKS = 4_000_000
#: Characters of the words whose tokens a task remembers, as most recur.
KNOWN_CHARACTERS = 4_000_000
#: Where texts are cut before encoding: a space between two characters that aren't white space.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
#: Characters that go to the tokenizers at once, as their results take some hundred bytes a token.
AT_ONCE = 1 << 19

Encode = Callable[[list[str]], list[list[int]]]


def byte_level_tokens(path: str) -> tuple[Encode, list[bytes]]:
    """A byte-level BPE, applied to a space and the text, and the bytes of each token.

    ``path`` is a ``tokenizers`` file whose ids rise in the order of the merges, so that they serve as ranks.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # Printable bytes stand for themselves; the others for the characters from 256 on, in order.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"] for t in content["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
    encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], tokens


def piece_tokens(path: str) -> tuple[Encode, list[bytes]]:
    """A ``sentencepiece`` model, which puts a space before the text itself, and the bytes of each token."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    tokens = [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in ids
    ]
    return lambda texts: model.encode(texts, num_threads=1), tokens


def portions(texts: list[str]) -> Iterator[slice]:
    """Cut a list of texts so that each portion but single long texts has ``AT_ONCE`` characters at most."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total > AT_ONCE and i > start:
            yield slice(start, i)
            start, total = i, len(text)
    yield slice(start, len(texts))


def slices(a: tuple[int, ...], b: tuple[int, ...], size_a: list[int], size_b: list[int]) -> list[tuple]:
    """Cut two token lists of the same bytes wherever a token of both ends.

    The running ends of each list are the keys of a dictionary to the position after the token;
    the keys that both have, in order, are the cuts.
    """
    if len(a) == 1 or len(b) == 1:
        return [(a, b)]
    after_a = {end: i for i, end in enumerate(itertools.accumulate([size_a[t] for t in a]), 1)}
    after_b = {end: i for i, end in enumerate(itertools.accumulate([size_b[t] for t in b]), 1)}
    found, i, j = [], 0, 0
    for end in sorted(after_a.keys() & after_b.keys()):
        k, m = after_a[end], after_b[end]
        found.append((a[i:k], b[j:m]))
        i, j = k, m
    return found


def links(a: tuple[int, ...], b: tuple[int, ...], size_a: list[int], size_b: list[int]) -> list[tuple[int, int]]:
    """The pairs of tokens in one slice whose bytes overlap."""
    if len(a) == len(b) == 1:
        return [(a[0], b[0])]
    found, i, j, end_a, end_b = [], 0, 0, size_a[a[0]], size_b[b[0]]
    while True:
        found.append((a[i], b[j]))
        if end_a == end_b:
            return found
        if end_a < end_b:
            i += 1
            end_a += size_a[a[i]]
        else:
            j += 1
            end_b += size_b[b[j]]


DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups string, block long, links binary, times binary"
BLOCK = "pairs array<struct<at: int, a: int, b: int, n: long>>"


def align(
    df: DataFrame,
    first: Callable[[], tuple[Encode, list[bytes]]],
    second: Callable[[], tuple[Encode, list[bytes]]],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each text with two tokenizers and group the tokens that cover the same bytes.

    ``first`` and ``second`` load a tokenizer in the task. Returns ``id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (token pairs with overlapping bytes) and ``groups``, such as ``5,6|9;7|3`` for
    a group of two tokens against one, then one against one. Null and empty texts, and texts
    that either tokenizer doesn't give back exactly, have no tokens. Rows with equal or null ids stay
    apart, other columns are left out, and an empty table gives no rows.

    Words are encoded once and remembered, which gives the same tokens as the whole text as long as
    no token of either vocabulary reaches from one word into the next; otherwise texts are encoded whole.

    The remaining columns are for ``count_links``. Documents form blocks, and each block has one more
    row, with ``pairs``: the token ids linked in it. ``links`` and ``times`` (packed unsigned 32-bit
    integers) tell which of these a document has, and how often.
    """
    fields = [T.StructField("id", df.schema[id_col].dataType), *T._parse_datatype_string(f"{DOCUMENT}, {BLOCK}").fields]

    def start():
        (encode_a, tokens_a), (encode_b, tokens_b) = first(), second()
        size_a, size_b = list(map(len, tokens_a)), list(map(len, tokens_b))
        blocks = itertools.count(TaskContext.get().partitionId() << 32)
        # If no token has a space after a character that isn't white space, none reaches into the next word.
        separable = not any(re.search(r"\S ", t.decode(errors="replace")) for t in (*tokens_a, *tokens_b))
        block, linked, size, places, parts, known, remembered = next(blocks), [], 0, {}, {}, {}, 0

        def describe(part: tuple) -> tuple[str, bytes]:
            """A group as text, and the places of its links in ``places``."""
            at = array("I", [places.setdefault(pair, len(places)) for pair in links(*part, size_a, size_b)])
            parts[part] = "|".join([",".join(map(str, ids)) for ids in part]), at.tobytes()
            return parts[part]

        def learn(words: list[str]) -> None:
            """Align new words: tokens in each list, groups, groups as text, places of their links."""
            for word, a, b in zip(words, encode_a(words), encode_b(words)):
                whole = b" " + word.encode()
                if b"".join([tokens_a[t] for t in a]) != whole or b"".join([tokens_b[t] for t in b]) != whole:
                    known[word] = None
                    continue
                found = [parts.get(part) or describe(part) for part in slices(tuple(a), tuple(b), size_a, size_b)]
                text, at = zip(*found)
                known[word] = len(a), len(b), len(found), ";".join(text), b"".join(at)

        def end_block():
            nonlocal block, size
            times = np.bincount(np.concatenate(linked), minlength=len(places)).tolist()
            pairs = [{"at": at, "a": a, "b": b, "n": n} for at, ((a, b), n) in enumerate(zip(places, times)) if n]
            row = (None,) * 6 + (block, None, None, pairs)
            block, size = next(blocks), 0
            linked.clear()
            return row

        def rows(ids, texts):
            nonlocal remembered, size
            for part in portions(texts := [t or "" for t in texts]):
                cut = [(WORD_START.split(t) if separable else [t]) if t else [] for t in texts[part]]
                new = [w for w in dict.fromkeys(itertools.chain.from_iterable(cut)) if w not in known]
                learn(new)
                remembered += sum(map(len, new))
                for i, words in zip(ids[part], cut):
                    found = [known[w] for w in words]
                    if not found or None in found:
                        yield i, 0, 0, 0, 0, "", block, b"", b"", None
                        continue
                    n_a, n_b, n_groups, groups, at = zip(*found)
                    linked.append(np.frombuffer(b"".join(at), np.uint32))
                    size += len(linked[-1])
                    own, times = np.unique(linked[-1], return_counts=True)
                    yield (
                        i, sum(n_a), sum(n_b), sum(n_groups), len(linked[-1]), ";".join(groups),
                        block, own.tobytes(), times.astype(np.uint32).tobytes(), None,
                    )
                    if size >= BLOCK_LINKS:
                        yield end_block()
                if remembered > KNOWN_CHARACTERS:
                    if linked:
                        yield end_block()
                    for held in (known, parts, places):
                        held.clear()
                    remembered = 0
            if not ids and linked:
                yield end_block()

        return rows

    return map_rows(df.select(id_col, text_col), T.StructType(fields).simpleString()[7:-1], start, last=True)


def count_links(aligned: DataFrame) -> DataFrame:
    """Add to each aligned text how common its links are in all texts.

    The count of an id pair is the number of links that have it, in all texts together. ``n_best`` is the
    number of a text's links that no other pair with the same second id outnumbers, ``count_sum`` the sum
    of the counts over its links. The columns for blocks are dropped, all others kept.

    Pairs are counted from one list for each block, and each block gets back the counts of just its own pairs.
    """
    ensure_checkpoint_dir(aligned.sparkSession)
    aligned = aligned.checkpoint()
    docs = aligned.where("pairs IS NULL").drop("pairs")
    pairs = aligned.select("block", F.explode("pairs").alias("pair")).select("block", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    found = pairs.join(counts.join(most, "b"), ["a", "b"]).select(
        F.col("block").alias("of_block"), "at", "count", (F.col("count") == F.col("most")).alias("best")
    )
    kept = [f for f in docs.schema if f.name not in ("block", "links", "times")]
    result = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def add_counts(texts: pa.Table, found: pa.Table) -> pa.Table:
        place = found["at"].to_numpy()
        count, best = np.zeros((2, place.max(initial=-1) + 1), np.int64)
        count[place], best[place] = found["count"].to_numpy(), found["best"].to_numpy()
        sums = []
        for links, times in zip(texts["links"].to_pylist(), texts["times"].to_pylist()):
            own, n = np.frombuffer(links, np.uint32), np.frombuffer(times, np.uint32).astype(np.int64)
            sums.append((int(n @ best[own]), int(n @ count[own])))
        for name, values in zip(("n_best", "count_sum"), zip(*sums)):
            texts = texts.append_column(name, pa.array(values, pa.int64()))
        return texts.select(result.names)

    return docs.groupBy("block").cogroup(found.groupBy("of_block")).applyInArrow(add_counts, result)

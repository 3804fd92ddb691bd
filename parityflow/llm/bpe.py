"""Byte-level BPE encoding and decoding with public rank files."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import regex
from pyspark.sql import Column

from parityflow.llm.batches import per_text

#: How the vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a task keeps; the memory for them stays under about 50 MB.
CACHED_PIECES = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token and rank in each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece.

    A segment tree over the byte positions holds, for each token that starts there, the rank
    of its pair with the next token, and the position. Its root is the leftmost
    pair of the lowest rank. A merge changes the pairs of the token and its two live
    neighbours, each in logarithmic time, so long pieces don't turn quadratic.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    none = len(ranks) * width * 2
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def pair(i: int) -> int:
        j = after[i]
        rank = ranks.get(piece[i : after[j]]) if j < n else None
        return none if rank is None else rank * width + i

    tree = [none] * width + [pair(i) for i in range(n)] + [none] * (width - n)
    for k in range(width - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])

    def put(i: int, value: int) -> None:
        k = i + width
        tree[k] = value
        while k > 1:
            k >>= 1
            least = min(tree[2 * k], tree[2 * k + 1])
            if tree[k] == least:
                return
            tree[k] = least

    while tree[1] < none:
        i = tree[1] % width
        gone = after[i]
        after[i] = after[gone]
        if after[i] < n:
            before[after[i]] = i
        put(gone, none)
        put(i, pair(i))
        if before[i] >= 0:
            put(before[i], pair(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


def encode(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A column function from whole texts to their token ids, without special tokens.

    The ids are packed as little-endian unsigned 32-bit integers, the form that training
    loaders map into memory. Null and empty texts have none.
    """

    def start():
        pieces, known = regex.compile(SPLIT).findall, {}

        def ids_of(piece: str) -> bytes:
            if len(known) >= CACHED_PIECES:
                known.clear()
            packed = b"".join([i.to_bytes(4, "little") for i in merge_piece(piece.encode(), ranks)])
            if len(piece) < 64:
                known[piece] = packed
            return packed

        return lambda texts: [b"".join([known.get(p) or ids_of(p) for p in pieces(t)]) for t in texts]

    return per_text("binary", start)


def decode(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A column function from packed ids back to the bytes they stand for; null ids to no bytes."""

    def start():
        token_of = {rank: token for token, rank in ranks.items()}.__getitem__
        return lambda packed: [b"".join(map(token_of, memoryview(ids or b"").cast("I"))) for ids in packed]

    return per_text("binary", start)

"""Language-model scores from a probabilistic suffix tree over words."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor, frame_content_size

from parityflow.llm.batches import map_rows
from parityflow.session import shuffles_freed, work_path

#: Common words are the most frequent ones, seen LEAST_COMMON times or more. Their counts go
#: to every task; those of other words are joined.
COMMON_WORDS = 200_000
LEAST_COMMON = 20
#: Words in the longest context.
DEPTH = 3
#: Bits that a context must save for each different word that follows it.
GAIN = 5.0
#: A word with this share of all tokens is frequent: its occurrences are spread by the word before
#: it. The followers known after it alone are the common words with this share of its occurrences.
FREQUENT = 0.001
#: Tokens that a task gathers before it sends them on, tokens that are counted in one task, and
#: those of them that it counts at a time.
BLOCK = 500_000
PART = 2_000_000
PIECE = 250_000
BASE = np.int64(0x1E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case."""
    return text.encode().lower().split()


def word_key(word: bytes) -> int:
    h = xxh64_intdigest(word)
    return h - (1 << 64) if h >> 63 else h


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word, n, seen``: how often each word stands in the texts to learn from, and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learnt, others = Counter(), Counter()
            for flag, text in zip(*batch.columns):
                (learnt if flag.as_py() else others).update(words_of(text.as_py()))
            for words in itertools.batched(itertools.chain(learnt, (w for w in others if w not in learnt)), 10_000):
                keys = np.array([*map(xxh64_intdigest, words)], np.uint64).view(np.int64)
                n, rest = (np.array([c.get(w, 0) for w in words], np.int64) for c in (learnt, others))
                yield pa.RecordBatch.from_pydict({"word": keys, "n": n, "seen": n + rest})

    counted = docs.select("learns", "text").mapInArrow(count, "word long, n long, seen long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def in_blocks(
    docs: DataFrame, schema: str, common: dict[int, int], rows_of: Callable[..., Iterator[tuple]]
) -> DataFrame:
    """Call ``rows_of(keys, learns, lengths, words)`` for blocks of whole texts as numbers.

    Common words go by number and others by a hash below -1. Each text ends with the number
    after those of the common words.
    """
    end = len(common)

    class Numbers(dict):
        def __missing__(self, word: bytes) -> int:
            if len(self) >= 2 * COMMON_WORDS:
                self.clear()
            self[word] = k = common.get(key := word_key(word), -2 - (key & (1 << 62) - 1))
            return k

    def start():
        number_of = Numbers().__getitem__
        held: list[tuple[int, bool, np.ndarray]] = []

        def block():
            keys, flags, texts = zip(*held)
            held.clear()
            return rows_of(np.array(keys), np.array(flags), np.array([len(t) for t in texts]), np.concatenate(texts))

        def rows(keys, flags, texts):
            size = sum(len(t) for _, _, t in held)
            for key, flag, text in zip(keys, flags, texts):
                codes = np.array([*map(number_of, words_of(text)), end], np.int64)
                held.append((key, flag, codes))
                size += len(codes)
                if size >= BLOCK:
                    yield from block()
                    size = 0
            if held and not keys:
                yield from block()

        return rows

    return map_rows(docs.select("key", "learns", "text"), schema, start, last=True, size=500)


def words_before(words: np.ndarray, lengths: np.ndarray, depth: int) -> list[np.ndarray]:
    """The word before each one, the word before that and so on; -1 before a text's start."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return [np.where(place >= d, np.roll(words, d), -1) for d in range(1, depth + 1)]


def together(before: list[np.ndarray], frequent: int) -> np.ndarray:
    """A hash of the last word, or of the last two after a frequent one: equal where contexts are counted together."""
    spread = np.where((before[0] >= 0) & (before[0] < frequent), before[1], 0)
    return (before[0] * BASE ^ spread) * BASE


def known_followers(docs: DataFrame, common: dict[int, int], counts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Rows ``last, word, n`` for the frequent words, the first ones by number, with these ``counts``.

    There are at most 1 / FREQUENT frequent words with as many followers each. ``n`` counts all
    common words and the end: one that is too rare to be a known follower is left out at once.
    """
    width = len(common) + 1

    def rows(keys, learns, lengths, words):
        (last,) = words_before(words, lengths, 1)
        chosen = np.flatnonzero(np.repeat(learns, lengths) & (last >= 0) & (last < len(counts)) & (words >= 0))
        chosen = chosen[n[words[chosen]] >= counts[last[chosen]] * FREQUENT]
        pairs, times = np.unique(last[chosen] * width + words[chosen], return_counts=True)
        return zip((pairs // width).tolist(), (pairs % width).tolist(), times.tolist())

    if not len(counts):
        return np.zeros((0, 3), np.int64)
    pairs = in_blocks(docs.where("learns"), "last int, word int, n long", common, rows)
    least = F.get(F.lit((counts * FREQUENT).tolist()), F.col("last"))
    kept = pairs.groupBy("last", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return kept.toPandas().to_numpy(np.int64).reshape(-1, 3)


def pack(columns: np.ndarray) -> bytes:
    """Compress rows of 32-bit numbers; bytes of equal weight stand together, as most are alike."""
    planes = np.ascontiguousarray(columns, np.int32).view(np.uint8).reshape(len(columns), -1, 4)
    return ZstdCompressor(level=1).compress(planes.transpose(0, 2, 1).tobytes())


def unpack(data: bytes, n_columns: int) -> np.ndarray:
    planes = np.frombuffer(ZstdDecompressor().decompress(data), np.uint8).reshape(n_columns, 4, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int32)[..., 0]


def halves(numbers: np.ndarray) -> np.ndarray:
    """Numbers of 64 bits as two rows of 32 bits."""
    return np.ascontiguousarray(numbers).view(np.int32).reshape(-1, 2).T


def whole(rows: np.ndarray, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(rows.T).view(kind)[:, 0]


class Tree:
    """The suffix tree's root and what is known after frequent words; other contexts are counted where they meet.

    ``root`` has the probabilities of the common words and of the end. Other words have at most
    the probability ``rare``.
    """

    def __init__(self, root: np.ndarray, rare: float, counts: np.ndarray, followers: np.ndarray):
        self.root, self.rare, self.counts = root, rare, counts
        pairs = followers[:, 0] * len(root) + followers[:, 1]
        order = np.argsort(pairs)
        self.pairs, self.n = np.r_[pairs[order], -1], np.r_[followers[order, 2], 0]
        self.kinds = np.bincount(followers[:, 0], minlength=len(counts))
        self.listed = np.bincount(followers[:, 0], followers[:, 2], minlength=len(counts))

    def after_frequent(self, last: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parts ``a, b`` of the probability a + b * root after a frequent word alone."""
        pairs = np.where(words >= 0, last * len(self.root) + words, -2)
        at = np.searchsorted(self.pairs[:-1], pairs)
        n = np.where(self.pairs[at] == pairs, self.n[at], 0)
        total = self.counts[last] + self.kinds[last]
        return n / total, 1 - self.listed[last] / total

    def in_pieces(self, words: np.ndarray, before: np.ndarray, learns: np.ndarray) -> tuple[np.ndarray, ...]:
        """The ``chances`` of all words and the logarithms of the common ones' probabilities.

        They are computed for about PIECE words at a time, which bounds the memory.
        """
        a, b, logs = np.empty(len(words), np.float32), np.empty(len(words), np.float32), np.zeros(len(words))
        pieces = min(1 + len(words) // PIECE, 1 << 15)
        piece = ((together(before, len(self.counts)) >> 13 & 0xFFFFF) % pieces).astype(np.int16)
        order = np.argsort(piece, kind="stable")
        for at in np.split(order, np.cumsum(np.bincount(piece, minlength=pieces))[:-1]):
            if len(at):
                own = words[at]
                a[at], b[at] = parts = self.chances(own, [w[at] for w in before], learns[at])
                common = own >= 0
                logs[at[common]] = np.log10(parts[0] + parts[1] * self.root[np.maximum(own, 0)])[common]
        return a, b, logs

    def chances(self, words: np.ndarray, before: list[np.ndarray], learns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parts ``a, b`` of each word's probability a + b * root after its longest retained context.

        A context is retained if the words after it diverge enough from what its own suffix
        predicts. Its counts are smoothed with that prediction, which weighs as much as the number of
        different words seen after it.
        """
        a, b = np.zeros(len(words)), np.ones(len(words))
        root = np.where(words >= 0, self.root[np.maximum(words, 0)], self.rare)
        frequent = (before[0] >= 0) & (before[0] < len(self.counts))
        a[frequent], b[frequent] = self.after_frequent(before[0][frequent], words[frequent])
        # From 0, the start of a text (-1) and the most common word (0) would give equal contexts.
        context = np.ones(len(words), np.int64)
        mixed = (words * BASE >> 40) & 0xFFFFFF
        for depth, word in enumerate(before):
            context = (context ^ context >> 29) * BASE + word
            # Sorted by 40 bits of the context and 24 of the word, each pair and each context stands together.
            pairs = (context * BASE & ~np.int64(0xFFFFFF)) | mixed
            order = np.argsort(pairs)
            pairs = pairs[order]
            first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
            contexts = pairs[first] >> 24
            start = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]])
            size = np.diff(start, append=len(first))
            n = np.add.reduceat(learns[order], first, dtype=np.float64)
            total, kinds = np.add.reduceat(n, start), np.add.reduceat((n > 0).astype(np.float64), start)
            at = order[first]
            expected = np.repeat(total, size) * (a[at] + b[at] * root[at])
            bits = np.add.reduceat(n * np.log2(np.maximum(n, 1) / np.where(n > 0, expected, 1)), start)
            kept = (kinds > 0) & (bits >= GAIN * kinds)
            room = np.maximum(total + kinds, 1)
            times = np.diff(first, append=len(order))
            add = np.repeat(n / np.repeat(room, size), times)
            share = np.repeat(np.repeat(np.where(kept, kinds / room, -1), size), times)
            chosen = share >= 0
            if depth == 0:
                chosen &= ~frequent[order]
            at, share = order[chosen], share[chosen]
            a[at] = add[chosen] + share * a[at]
            b[at] *= share
        return a, b


def occurrences(docs: DataFrame, common: dict[int, int], root: np.ndarray, frequent: int, parts: int) -> DataFrame:
    """All words with those before them, packed by block of texts and by the part that counts their contexts.

    All contexts with one last word meet in one part; those of a frequent word meet by the
    last two. Within a part, 32 bits tell the words of a context apart. Each block has one more row with the key, tokens and common words of its texts.
    """
    logs = np.log10(root)

    def rows(keys, learns, lengths, words):
        block = word_key(keys.tobytes())
        text = np.repeat(np.arange(len(keys)), lengths)
        is_common = words >= 0
        base = np.bincount(text, np.where(is_common, logs[np.maximum(words, 0)], 0), len(keys))
        known = np.bincount(text[is_common], minlength=len(keys))
        yield block % parts, block, True, pack(np.concatenate([halves(x) for x in (keys, lengths, known, base)]))
        before = words_before(words, lengths, DEPTH)
        part = (together(before, frequent) >> 33) % parts
        # Sorted by part, last word and place, all in one number; equal words side by side pack well.
        low = len(words).bit_length()
        middle = 63 - low - int(parts).bit_length()
        last = before[0] & (1 << middle) - 1
        order = np.sort((part << middle | last) << low | np.arange(len(words))) & (1 << low) - 1
        short = [np.where(w < -1, w | -1 << 31, w).astype(np.int32) for w in before]
        columns = np.stack([*halves(words), *short, (2 * text + np.repeat(learns, lengths)).astype(np.int32)])[:, order]
        starts = np.flatnonzero(np.diff(part[order], prepend=-1))
        for i, j in zip(starts, [*starts[1:], len(words)]):
            yield int(part[order[i]]), block, False, pack(columns[:, i:j])

    return in_blocks(docs, "part int, block long, texts boolean, data binary", common, rows)


def scored_parts(packed: DataFrame, tree: Tree, parts: int) -> DataFrame:
    """Log probabilities of the common words, summed by text and packed by block, and a row for each other word."""

    def score(table: pa.Table) -> pa.Table:
        texts = table.filter(table["texts"]).select(["block", "texts", "data"])
        rest = table.filter(pa.compute.invert(table["texts"]))
        if not len(rest):
            return pa.Table.from_pylist(texts.to_pylist(), schema)
        ends = np.cumsum([frame_content_size(d.as_py()) // (4 * (DEPTH + 3)) for d in rest["data"]])
        words, others = np.empty(ends[-1], np.int64), np.empty((DEPTH + 1, ends[-1]), np.int32)
        for data, i, j in zip(rest["data"], [0, *ends[:-1]], ends):
            columns = unpack(data.as_py(), DEPTH + 3)
            words[i:j], others[:, i:j] = whole(columns[:2]), columns[2:]
        a, b, logs = tree.in_pieces(words, others[:-1], others[-1] & 1)
        text = others[-1] >> 1
        out = texts.to_pylist()
        for block, i, j in zip(rest["block"].to_pylist(), [0, *ends[:-1]], ends):
            of = np.flatnonzero(np.bincount(text[i:j]))
            sums = np.bincount(text[i:j], logs[i:j])[of].astype(np.float32)
            out.append({"block": block, "texts": False, "data": pack(np.stack([of.astype(np.int32), sums.view(np.int32)]))})
        rare = np.flatnonzero(words < 0)
        blocks = rest["block"].to_numpy()[np.searchsorted(ends, rare, "right")]
        each = {"block": blocks, "text": text[rare], "word": words[rare], "a": a[rare], "b": b[rare]}
        columns = [pa.array(each[f.name], f.type) if f.name in each else pa.nulls(len(rare), f.type) for f in schema]
        return pa.concat_tables([pa.Table.from_pylist(out, schema), pa.Table.from_arrays(columns, schema=schema)])

    schema = pa.schema(
        {"block": pa.int64(), "texts": pa.bool_(), "data": pa.binary(), "text": pa.int32(), "word": pa.int64(),
         "a": pa.float32(), "b": pa.float32()}
    )
    return packed.repartition(parts, "part").groupBy("part").applyInArrow(
        score, "block long, texts boolean, data binary, text int, word long, a float, b float"
    )


def sums_of_blocks(table: pa.Table) -> pa.Table:
    """One row for each text of a block, with its sums over all parts."""
    texts = [unpack(r["data"], 8) for r in table.to_pylist() if r["texts"]]
    keys, lengths, known = (whole(texts[0][i : i + 2]) for i in (0, 2, 4))
    base = whole(texts[0][6:], np.float64)
    score = np.zeros(len(keys))
    for row in table.to_pylist():
        if not row["texts"]:
            of, sums = unpack(row["data"], 2)
            score[of] += sums.view(np.float32)
    times = len(texts)
    return pa.table({
        "block": pa.array(np.full(len(keys), table["block"][0].as_py())), "text": pa.array(np.arange(len(keys)), pa.int32()),
        "key": keys, "copies": np.full(len(keys), times), "n_tokens": times * lengths, "n_known": times * known,
        "base": times * base, "score": score,
    })


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows that are read more than once, and free what was shuffled for them."""
    folder = work_path(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def score_texts(df: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a suffix tree learnt from the rows where ``learns`` holds.

    Returns for each input row ``id, learns, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are the words and one end, so null and empty texts have one token. The tree's root
    gives a token (c + 1) / (N + V + 1) by its training count, and ``base_score`` is the
    text's log10 probability by the root alone. ``score`` takes the longest retained context of
    up to DEPTH words, where the start of the text counts as a word. Repeated rows stay repeated,
    and an empty table gives no rows.
    """
    docs = df.select(
        F.col(id_col).alias("id"),
        F.coalesce(learns, F.lit(False)).alias("learns"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    ).withColumn("key", F.xxhash64("id", "learns", "text"))
    counts = stored(vocabulary(docs), "vocabulary")
    ends = docs.where("learns").count()
    n_words, distinct, seen = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.coalesce(F.sum("seen"), F.lit(0))
    ).first()
    total = n_words + ends
    room = float(total + distinct + (ends > 0) + 1)
    top = counts.where(F.col("n") >= LEAST_COMMON).orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas()
    common = {w: i for i, w in enumerate(top.word.tolist())}
    n = top.n.to_numpy(np.float64)
    root = (np.r_[n, ends] + 1) / room
    rare = (n[-1] if len(n) == COMMON_WORDS else LEAST_COMMON - 1) + 1

    frequent = n[n >= FREQUENT * total]
    tree = Tree(root, rare / room, frequent, known_followers(docs, common, frequent, np.r_[n, ends]))
    parts = 1 + seen // PART
    packed = occurrences(docs, common, root, len(frequent), parts)
    scored = stored(scored_parts(packed, tree, parts), "words")

    sums = scored.where("word is null").groupBy("block").applyInArrow(
        sums_of_blocks,
        "block long, text int, key long, copies long, n_tokens long, n_known long, base double, score double",
    )
    number = F.lit(-2) - F.col("word").bitwiseAND(F.lit((1 << 62) - 1))
    own = counts.select(number.alias("word"), "n", ((F.col("n") + 1) / F.lit(room)).alias("own"))
    others = scored.where("word is not null").join(own, "word").groupBy("block", "text").agg(
        F.count_if(F.col("n") > 0).alias("n_known"),
        F.sum(F.log10("own")).alias("base"),
        F.sum(F.log10(F.col("a") + F.col("b") * F.col("own"))).alias("score"),
    )
    columns = ["copies", "n_tokens", "n_known", "base", "score"]
    each = sums.unionByName(others, allowMissingColumns=True).groupBy("block", "text").agg(
        F.max("key").alias("key"), *[F.sum(c).alias(c) for c in columns]
    )
    texts = each.groupBy("key").agg(*[F.sum(c).alias(c) for c in columns])
    share = lambda c: F.col(c) / F.col("copies")
    return docs.select("id", "learns", "key").join(texts, "key").select(
        "id",
        "learns",
        share("n_tokens").cast("long").alias("n_tokens"),
        (share("n_known") - int(ends == 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        share("base").alias("base_score"),
        share("score").alias("score"),
    )

"""Shared openings, shared shingles and aligned tokens against brute force. All texts are made up for the tests."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parityflow.llm import alignment, conversations, forest, queries, simhash

WORDS = "river stone lamp winter seven garden paper motion quiet copper bridge signal".split()


def sentence(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


# Conversations


def trie(convs):
    """Nodes of ``convs`` (id and turns), as the operator describes them."""
    nodes, saved, leaves = defaultdict(list), Counter(), Counter()
    for i, turns in convs:
        for depth in range(len(turns) + 1):
            nodes[turns[:depth]].append((i, len(turns)))
    children = Counter(n[:-1] for n in nodes if n)
    for node, members in nodes.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(members) - 1) * words
            leaves[node[:depth]] += node not in children
    first = {n: min(i for i, _ in m) for n, m in nodes.items()}
    return sorted(
        (len(n), first[n], first[n[:-1]] if n else None, len(m), children[n], leaves[n], saved[n],
         min((i for i, size in m if size == len(n)), default=None))
        for n, m in nodes.items()
    )


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_trie_is_whole_however_it_is_dealt(spark, partitions):
    r = random.Random(5)
    turns = [("user", "go on"), ("user", ""), ("system", "be brief and kind"), ("assistant", "well then, yes"), ("", "x")]
    convs = [(i, tuple(r.choices(turns, k=r.randint(0, 6)))) for i in range(300)]
    convs += [(1000 + i, (turns[0],) * 3) for i in range(150)] + [(2000, (turns[0],) * 150), (2001, (turns[0],) * 149), (5, convs[5][1])]
    rows = [(i, [{"role": a or None, "text": b or None} for a, b in t] or r.choice([None, []]), "n") for i, t in convs]
    df = spark.createDataFrame(rows + [(None, [], "n")], "conv_id long, turns array<struct<role: string, text: string>>, depth string")
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = sorted(map(tuple, conversations.prefix_trie(df).select(
            "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "first_end").collect()))
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert got == trie(convs)


def test_empty_table_has_no_nodes(spark):
    df = spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>")
    assert conversations.prefix_trie(df).isEmpty()
    assert conversations.id_digests(conversations.equal_conversations(df)).isEmpty()


def test_digest_of_a_large_group_joins_its_pieces_in_order(spark):
    members = spark.range(3000).select((F.col("id") * 7 % 3001).alias("conv_id"), F.when(F.col("id") % 50 == 0, 9).otherwise(4).alias("first"))
    groups = defaultdict(list)
    for r in members.collect():
        groups[r["first"]].append(r.conv_id)
    want = {k: hashlib.sha256(",".join(map(str, sorted(v))).encode()).hexdigest() for k, v in groups.items()}
    assert {r["first"]: r.sha256 for r in conversations.id_digests(members, piece=100).collect()} == want


# Shared shingles


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(rows, size, percent):
    sets = [(i, shingles(t, size)) for i, t in rows]
    root = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        common = len(sets[a][1] & sets[b][1])
        if common and 100 * common >= percent * len(sets[a][1] | sets[b][1]):
            old, new = root[a], root[b]
            root = [new if x == old else x for x in root]
    least = {x: min((rows[i][0] for i in range(len(rows)) if root[i] == x and rows[i][0] is not None), default=None) for x in root}
    return sorted(((i, len(s), least[root[k]]) for k, (i, s) in enumerate(sets)), key=str)


def near_copies():
    texts = [None, "", " \n", "Short text", "short  TEXT", "short text ", "river", sentence(1, 30_000), "winter " * 5000]
    r = random.Random(8)
    for base in range(12):
        words = [f"{w}{r.randrange(40)}" for w in sentence(base, 120).split()]
        for _ in range(14):
            copy = words[:]
            for _ in range(r.randint(0, 6)):
                copy[r.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    return [*enumerate(texts), (None, texts[-1]), (3, texts[3]), (3, "another text under the same id")]


@pytest.mark.parametrize("together", [forest.TOGETHER, 300])
def test_groups_lose_no_link(spark, monkeypatch, together):
    """With few shingles allowed in one task, families are compared block by block."""
    monkeypatch.setattr(forest, "TOGETHER", together)
    rows = near_copies()
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, node int, family int")
    got = sorted(map(tuple, forest.near_duplicates(df, shingle=4).collect()), key=str)
    want = components(rows, 4, 80)
    assert len({x[2] for x in want}) < len(want) - 40
    assert got == want


def test_no_texts_give_no_groups(spark):
    assert forest.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_stars_join_what_is_linked_step_by_step():
    at = np.array([0, 10, 1, 2, 11, 30, 3])
    edges = list(forest.stars(len(at), lambda i, rest: abs(at[rest] - at[i]) <= 1))
    assert edges == [(0, 2), (0, 3), (0, 6), (1, 4)]


# Aligned tokens


def loaders():
    folder = os.environ["TOKENIZER_DIR"]
    return (
        partial(alignment.byte_level_tokens, f"{folder}/byte_bpe_50k.json"),
        partial(alignment.piece_tokens, f"{folder}/piece_bpe_32k.model"),
    )


def whole_text_alignment(texts):
    """Every text encoded as a whole by the libraries, cut and linked by comparing all byte ranges."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    (_, bytes_a), (encode_b, bytes_b) = (load() for load in loaders())
    found = []
    for text in texts:
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = encode_b([text])[0] if text else []
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a[t] for t in a) != whole or b"".join(bytes_b[t] for t in b) != whole:
            found.append((0, 0, "", []))
            continue
        ends_a, ends_b = (list(itertools.accumulate(len(n[t]) for t in x)) for n, x in ((bytes_a, a), (bytes_b, b)))
        cuts = sorted(set(ends_a) & set(ends_b))
        group = lambda ids, ends, low, high: ",".join(str(t) for t, e in zip(ids, ends) if low < e <= high)
        groups = [group(a, ends_a, x, y) + "|" + group(b, ends_b, x, y) for x, y in zip([0, *cuts], cuts)]
        spans = lambda ids, ends: zip(ids, [0, *ends], ends)
        links = [(x, y) for x, s, e in spans(a, ends_a) for y, t, f in spans(b, ends_b) if s < f and t < e]
        found.append((len(a), len(b), ";".join(groups), links))
    return found


def test_alignment_equals_that_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 500)
    monkeypatch.setattr(alignment, "KNOWN_CHARACTERS", 2000)
    texts = [None, "", " ", "a", "  two  spaces ", "line\n  next\n\n\n end\t", "<|endoftext|> <s> </s> <unk>", "naïve — 日本語のテキスト 😀!", "it's  we'll   x"]
    texts += ["▁ under", "\x1c \x1f a", "é ́x", "0123456789 " * 40, "x" * 3000]
    texts += [sentence(i, 60).replace("stone", "Stone-" + str(i)) for i in range(30)] + [sentence(1, 60)] * 2
    df = spark.createDataFrame([(i, t, "g") for i, t in enumerate(texts)] + [(None, "river", "g")], "doc_id long, text string, groups string")
    want = whole_text_alignment(texts + ["river"])
    count = Counter(itertools.chain.from_iterable(links for *_, links in want))
    most = {}
    for (_, b), n in count.items():
        most[b] = max(most.get(b, 0), n)
    got = alignment.count_links(alignment.align(df, *loaders())).collect()
    by_id = {r.id: (r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in got}
    assert len(got) == len(texts) + 1
    for i, (a, b, groups, links) in zip([*range(len(texts)), None], want):
        assert by_id[i] == (a, b, groups, len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links)), texts[i or 0]


def test_no_texts_have_no_tokens(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.count_links(alignment.align(empty, *loaders())).isEmpty()


# Whole tables


def test_digests_and_counts_of_the_odd_documents(spark, odd):
    texts = dict(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect())
    aligned = {r.doc_id: r for r in queries.token_alignment(spark, odd).collect()}
    some = sorted(i for i, t in texts.items() if len(t or "") < 400)[:60]
    for i, (a, b, groups, links) in zip(some, whole_text_alignment([texts[i] for i in some])):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        r = aligned[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (a, b, len(groups.split(";")) if groups else 0, len(links), digest)
    groups = queries.shingle_groups(spark, odd).collect()
    assert {r.doc_id: r.n_shingles for r in groups} == {i: len(shingles(t, 4)) for i, t in texts.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in groups)
    assert any(not r.kept for r in groups)


# Columns that operators might name alike


def test_near_copies_leave_columns_of_any_name_alone(spark):
    rows = [(i, sentence(i // 2, 60), f"r{i}", i, "x") for i in range(8)] + [(9, None, None, 1, "x")] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, row string, copies int, `a.b` string")
    assert sorted(map(tuple, simhash.keep_first(df).collect())) == sorted([*rows[:8:2], rows[8]])


def test_language_stage_leaves_columns_of_any_name_alone(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("found", F.col("doc_id") * 2)
    kept = corpus_pipeline.known_language(spark, docs, odd)
    assert kept.columns == docs.columns
    assert kept.where("found != doc_id * 2").isEmpty() and not kept.isEmpty()

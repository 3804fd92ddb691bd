"""Training-text operators against brute-force versions, on small rows made up for the tests."""

import functools
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from parityflow.llm import bpe, html, langid, neighbours, pii, quality, repeats, simhash, suffix_tree, tiling
from parityflow.llm.components import connected_components

WORDS = "river stone lamp winter seven garden paper motion quiet copper bridge signal".split()


def texts(spark, values):
    """Documents with a null id, a repeated row and columns whose names operators also use."""
    rows = [(i, t, "x", 1) for i, t in enumerate(values)] + [(None, "no id here at all", "y", 2), (0, values[0], "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score int")


def sentence(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_suffix_order_is_that_of_sorting():
    r = random.Random(1)
    for _ in range(3000):
        text = "".join(r.choices("ab\0c"[: r.randint(1, 4)], k=r.randint(0, 25)))
        assert repeats.suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeats_match_a_count_of_all_windows(spark):
    r = random.Random(2)
    parts = ["".join(r.choices("abcdefgh ", k=r.randint(150, 600))) for _ in range(8)]
    values = [None, "", "a" * 199, "b" * 201, "é" * 150]
    for _ in range(30):
        text = list(r.choice(parts) + r.choice(parts))
        for _ in range(r.randint(0, 3)):
            text[r.randrange(len(text))] = r.choice("xyz")
        values.append("".join(text))
    df = texts(spark, values)
    data = [(i, (t or "").encode()) for i, t in df.select("doc_id", "text").collect()]
    count = Counter(d[i : i + 200] for _, d in data for i in range(len(d) - 199))
    want = [
        (i, repeats.merged([(k, k + 200) for k in range(len(d) - 199) if count[d[k : k + 200]] > 1])) for i, d in data
    ]
    got = [(r.id, [tuple(x) for x in r.removed]) for r in repeats.without_repeats(df).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_scores_use_the_counts_of_the_texts_learnt_from(spark):
    df = texts(spark, [sentence(i, 40) for i in range(30)] + [None, "", "unheard words"])
    learns = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))
    rows = suffix_tree.score_texts(df, learns).collect()
    data = [(i, (t or "").split()) for i, t in df.select("doc_id", "text").collect()]
    count = Counter(w for i, t in data if i is not None and i % 3 for w in [*t, None])
    room = sum(count.values()) + len(count) + 1
    want = sorted((str(i), round(sum(np.log10((count[w] + 1) / room) for w in [*t, None]), 6)) for i, t in data)
    assert sorted((str(r.id), round(r.base_score, 6)) for r in rows) == want
    assert all(r.score < 0 for r in rows)


def test_scores_of_no_texts_and_of_a_very_long_one(spark):
    df = texts(spark, ["a b " * 400_000, "a b"])
    assert suffix_tree.score_texts(df.limit(0), F.lit(True)).count() == 0
    rows = suffix_tree.score_texts(df, F.col("doc_id") == 1).collect()
    long = (800_001, 800_001, 3)
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(3, 3, 3), (6, 1, 3), long, long]


def test_scores_use_contexts_of_common_and_rare_words_alike(spark):
    follows = dict(zip(WORDS, WORDS[1:] + WORDS[:1]))
    r = random.Random(4)
    values = ["", "river stone unheard"]
    for i in range(60):
        words = [r.choice(WORDS)]
        for _ in range(60):
            words.append(follows[words[-1]] if r.random() < 0.8 else r.choice([*WORDS, f"rare{r.randrange(300)}"]))
            follows.setdefault(words[-1], "lamp")
        values.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")
    rows = {x.id: x for x in suffix_tree.score_texts(df, F.col("doc_id") % 3 != 0).collect()}

    start = ["<"] * suffix_tree.DEPTH
    data = {i: [*start, *t.split(), ">"] for i, t in enumerate(values)}
    learnt = [w for i, w in data.items() if i % 3]
    count = Counter(x for w in learnt for x in w[len(start) :])
    total = sum(count.values())
    root = lambda x: (count[x] + 1) / (total + len(count) + 1)
    common = {x for x, n in count.items() if n >= suffix_tree.LEAST_COMMON} | {">"}
    bound = suffix_tree.LEAST_COMMON / (total + len(count) + 1)
    after = {}
    for w in learnt:
        for k in range(len(start), len(w)):
            for size in range(1, len(start) + 1):
                after.setdefault(tuple(w[k - size : k]), Counter())[w[k]] += 1

    @functools.cache
    def chance(context, x, own):
        """The probability after a context, if the word alone has the probability ``own``."""
        if not context:
            return own
        seen, shorter = after.get(context, Counter()), chance(context[1:], x, own)
        last = count[context[0]]
        if len(context) == 1 and context[0] in common and last >= suffix_tree.FREQUENT * total:
            known = {y: n for y, n in seen.items() if y in common and n >= suffix_tree.FREQUENT * last}
            return (known.get(x, 0) + (last - sum(known.values()) + len(known)) * own) / (last + len(known))
        return (seen[x] + len(seen) * shorter) / (sum(seen.values()) + len(seen)) if retained(context) else shorter

    @functools.cache
    def retained(context):
        seen = after.get(context, Counter())
        expected = lambda y: chance(context[1:], y, root(y) if y in common else bound)
        bits = sum(n * np.log2(n / sum(seen.values()) / expected(y)) for y, n in seen.items())
        return bool(seen) and bits >= suffix_tree.GAIN * len(seen)

    for i, w in data.items():
        want = sum(np.log10(chance(tuple(w[k - len(start) : k]), w[k], root(w[k]))) for k in range(len(start), len(w)))
        assert rows[i].score == pytest.approx(want, rel=1e-5)
    assert sum(x.score - x.base_score for i, x in rows.items() if i % 3 == 0) > 100


def test_contexts_are_counted_in_pieces_of_bounded_memory():
    r = np.random.default_rng(5)
    words = np.minimum(r.zipf(1.3, 1_000_000), 999) - 1
    before = suffix_tree.words_before(words, np.full(1000, 1000), suffix_tree.DEPTH)
    learns = (np.arange(len(words)) % 7 > 0).astype(np.int32)
    counts = np.bincount(words).astype(float)
    tree = suffix_tree.Tree((counts + 1) / counts.sum(), 1e-6, counts[:2], np.array([[0, 0, 9], [1, 0, 9]]))

    def peak_of(method):
        tracemalloc.start()
        found = method(words, before, learns)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return found, peak

    (a, b), at_once = peak_of(tree.chances)
    (c, d, _), in_pieces = peak_of(tree.in_pieces)
    assert np.allclose(a, c, rtol=1e-5) and np.allclose(b, d, rtol=1e-5)
    assert in_pieces < 0.75 * at_once


def test_the_start_of_a_text_is_not_taken_for_the_most_common_word():
    """Word 5 begins each text, 7 comes second after word 0, and elsewhere any word follows 0."""
    words = np.r_[np.repeat([5, 7], 100), np.arange(1800) % 9]
    last = np.r_[np.repeat([-1, 0], 100), np.zeros(1800, int)]
    before = [last, np.r_[np.full(200, -1), np.full(1800, 3)], np.r_[np.full(200, -1), np.full(1800, 4)]]
    root = np.full(10, 0.1)
    tree = suffix_tree.Tree(root, 0.01, np.zeros(0), np.zeros((0, 3), np.int64))
    a, b = tree.chances(words, before, np.ones(len(words), np.int32))
    assert (a + b * root[words])[:200].min() > 0.9


def test_main_text_keeps_short_paragraphs_and_drops_furniture():
    article = "<article><h1>Tin &amp; glass</h1><p>%s</p><p>Of.</p><p>More<b>over</b>\n %s" % (sentence(1, 60), sentence(2, 50))
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        f"<div class='ad'>Buy {sentence(3, 30)}</div>{article}</article><div id=comments>{sentence(4, 40)}</div><footer>&copy; x"
    )
    want = f"Tin & glass {sentence(1, 60)} Of. Moreover {sentence(2, 50)}"
    assert html.main_text(page) == want
    assert html.main_text("") == html.main_text("<nav>only</nav>") == ""


def test_main_text_survives_furniture_names_around_it():
    text, ad = sentence(1, 60), f"<div class=ad>Buy {sentence(3, 30)}</div>"
    for start, end in (("<div class='layout with-sidebar'>", "</div>"), ("<div class=no-sidebar>", "</div>"), ("<form id=page>", "</form>")):
        assert html.main_text(f"<body>{start}<article><p>{text}</p></article>{ad}{end}") == text
        assert html.main_text(f"<body>{start}<main><p>{text}</p></main>{ad}{end}") == text
        assert html.main_text(f"<body>{start}<div><p>{text}</p></div>{end}<p>Short.</p>").startswith(text)
    assert html.main_text(f"<div class=a-widget><p>{text}</p></div><div class=a-widget><p>{text}</p></div>") == f"{text} {text}"


def test_encoding_equals_the_public_library_and_decodes_exactly(spark):
    ranks = bpe.read_ranks(bpe.default_rank_file())
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    df = texts(spark, ["it's 12,345 km", None, "", "a" * 3000, "日本語 текст 🙂\n\n  x ", " \t" * 50])
    rows = df.select("text", bpe.encode(ranks)("text").alias("ids")).withColumn("back", bpe.decode(ranks)("ids")).collect()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == public.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")


def test_personal_data_patterns_equal_plain_expressions():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    r = random.Random(3)
    bits = ["1", "23", "0", "256", ".", "@", "a", "b-", "_", "%", " ", "+", "(", ")", "-", "4111111111111111", "é"]
    for _ in range(20000):
        text = "".join(r.choices(bits, k=r.randint(0, 25)))
        want = [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text) if pii.holds(k, m[0])]
        assert pii.pattern_spans(text) == sorted(want, key=lambda s: (s[1], pii.KINDS.index(s[0])))


def test_model_adds_cards_that_a_pattern_loses(spark):
    # Test card numbers and addresses, made up for the test.
    known = [f"{sentence(i, 5)} 4111111111111111 or 5500005555555559, from 10.0.{i}.7 {sentence(i, 3)}" for i in range(40)]
    df = texts(spark, [*known, "pay 4111111111111111 4111111111111111 now", None, ""])
    found = df.select("doc_id", pii.find(pii.fit(df))("text").alias("x")).where("doc_id = 40").first().x
    assert found.base == [] and [(s.start, s.end) for s in found.spans] == [(4, 20), (21, 37)]
    clean = df.select(pii.redact(pii.fit(df))("text").alias("t")).where("t like 'pay%'").first().t
    assert clean == "pay [CARD] [CARD] now"


def test_a_match_reaches_all_mentions_of_its_value():
    # A test card number, made up for the test.
    text = " and ".join(["4111111111111111"] * 60)
    unary = np.zeros((pii.TOKEN_FEATURES, pii.LABELS))
    unary[0, 0] = 1
    crf = pii.Crf(unary, np.zeros((pii.LABELS, pii.LABELS)), 3 * np.eye(pii.LABELS))
    for start in (0, 59 * 21):
        found = crf.marginals(pii.build([text], [[("card", start, start + 16)]])).argmax(1)
        assert found.tolist() == [1 + pii.KINDS.index("card")] * 60


def test_tiles_find_whole_and_reordered_passages_only(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    words = passage.split()
    mixed = " ".join(words[20:] + ["between"] + words[:20])
    df = texts(spark, [f"before {passage.upper()}! after", mixed, " ".join(words[:25]), " ".join(reversed(words)), None, ""])
    items = spark.createDataFrame([(7, passage), (8, "too short"), (9, None)], "item_id long, text string")
    assert sorted((r.id, r.item_id) for r in tiling.leaks(df, items).collect()) == [(0, 7), (0, 7), (1, 7)]
    assert tiling.leaks(df, items.limit(0)).count() == 0


def test_comments_in_article_elements_are_left_out():
    text, comment = sentence(1, 80) + ".", f"<article class=comment><p>{sentence(2, 40)}</p></article>"
    assert html.main_text(f"<body><article><p>{text}</p></article>{comment}{comment}") == text
    assert html.main_text(f"<body><article><p>{text}</p>{comment}</article>") == text
    assert html.main_text(f"<body><article class=social><p>{text}</p></article>") == text


def test_passages_in_scripts_without_spaces_are_found():
    passage = "河水在冬天流得很慢，花园里的灯还亮着。"
    found = tiling.Passages([(1, passage), (2, "ฤดูหนาวแม่น้ำไหลช้า")]).matcher()
    assert found(f"Before. 昨天{passage}我们回家了 after") == [(1, 1.0)]
    assert found("冬天的花园很安静，河水很慢，灯亮着") == []
    assert found("ในฤดูหนาวแม่น้ำไหลช้ามาก") == [(2, 1.0)]


def test_masks_cover_every_close_pair():
    masks = [m & (1 << 64) - 1 for m in simhash.covering_masks(3)]
    for bits in itertools.combinations(range(64), 3):
        assert any(not m & sum(1 << b for b in bits) for m in masks)


def test_fingerprint_groups_equal_all_pairs(spark):
    r = random.Random(5)
    values = [None, "", "one", "One"]
    for i in range(12):
        words = sentence(i, 300).split()
        for _ in range(4):
            values.append(" ".join(words))
            words[r.randrange(300)] = "changed"
    rows = simhash.near_duplicates(texts(spark, values)).collect()
    prints = np.array([x.fingerprint for x in rows], np.int64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    label = np.array([1 << 60 if x.id is None else x.id for x in rows])
    for _ in rows:
        label = np.where(near, label, 1 << 60).min(1)
    assert [x.component_id for x in rows if x.id is not None] == label[[x.id is not None for x in rows]].tolist()
    kept = simhash.keep_first(texts(spark, values))
    assert kept.count() == len(set(label)) and kept.columns == ["doc_id", "text", "id", "score"]


def test_components_join_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    roots = dict(connected_components(edges).collect())
    assert {roots[i] for i in range(1, 61)} == {0} and roots[101] == 100


def test_quality_and_language_learn_from_few_texts(spark):
    alphabets = {"aa": "abcde", "bb": "vwxyz"}
    r = random.Random(6)
    word = lambda s: "".join(r.choices(s, k=5))
    rows = [(i, " ".join(word(alphabets[k]) for _ in range(40)), k) for i, k in enumerate(["aa", "bb"] * 100)]
    df = spark.createDataFrame([*rows, (900, None, None), (901, "12 34", None)], "doc_id long, text string, lang string")
    found = df.withColumn("x", langid.identify(langid.fit(df))("text")).select("lang", "x.lang_pred").collect()
    assert [f.lang_pred for f in found] == [f.lang or "und" for f in found]
    labels = df.select("doc_id", (F.col("lang") == "aa").cast("int").alias("quality"))
    scored = df.withColumn("s", quality.score(quality.fit(df, labels))("text")).collect()
    assert all((x.s > 0.5) == (x.lang == "aa") for x in scored if x.lang) and all(0 <= x.s <= 1 for x in scored)


def test_nothing_to_learn_from_gives_a_defined_result(spark, tmp_path):
    import corpus_pipeline

    df = spark.createDataFrame([(1, "some words", None), (2, "12", None)], "doc_id long, text string, lang string")
    for docs in (df, df.limit(0)):
        found = docs.select(langid.identify(langid.fit(docs))("text").alias("x")).select("x.*").collect()
        assert [tuple(x) for x in found] == [("und", 0.0)] * docs.count()
    assert [x.doc_id for x in corpus_pipeline.known_language(spark, df, str(tmp_path)).collect()] == [1]
    for kinds in ([], [(1, 1)], [(1, 0), (2, 0)]):
        labels = spark.createDataFrame(kinds, "doc_id long, quality int")
        scores = {x.s for x in df.select(quality.score(quality.fit(df, labels))("text").alias("s")).collect()}
        assert len(scores) == 1 and 0 <= scores.pop() <= 1


def test_neighbours_recall(spark):
    r = np.random.default_rng(8)
    vectors = r.normal(size=(1200, 16))
    vectors[5:9] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 20 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1200, 20):
        near = unit @ unit[q]
        near[q] = -2
        best = sorted(range(1200), key=lambda i: (-round(near[i], 12), i))[:5]
        hits += len({x.id for x in found if x.query_id == q} & set(best))
    assert len(found) == 300 and hits >= 285
    assert [x.id for x in sorted(found, key=lambda x: x["rank"]) if x.query_id == 0][:4] == [5, 6, 7, 8]


def test_pipeline_stages_keep_the_columns(spark, tmp_path):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        kept.write.parquet(f"{tmp_path}/{name}")
        docs, before = spark.read.parquet(f"{tmp_path}/{name}"), docs
        assert docs.dtypes == before.dtypes
        if name == "near_copies":
            groups = simhash.near_duplicates(before).select("component_id").distinct()
            assert docs.count() == groups.count() == docs.join(groups, docs.doc_id == groups.component_id).count()
        else:
            assert docs.count() > 0.9 * before.count()
    assert corpus_pipeline.token_ids(spark, docs, folder).where("not exact").isEmpty()

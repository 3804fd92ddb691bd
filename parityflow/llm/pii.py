"""Personal data: patterns for complete values, and a skip-chain CRF for those they miss."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parityflow.llm.batches import per_text

KINDS = ("email", "ip", "card", "phone")
#: Label 0 is no personal data; the others follow KINDS.
LABELS = len(KINDS) + 1
SPANS = "array<struct<kind string, start int, end int>>"

HINT = re.compile("[0-9@]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"\S+")
#: Where a value may begin and end inside a word, and what separates the words of one value.
EDGES = re.compile(r"[+(0-9](?:.*[0-9])?")
TOKEN_FEATURES = 20

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (d > "4") for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def holds(kind: str, value: str) -> bool:
    """Whether the numbers in a match are right for its kind."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Values of the four patterns, leftmost and without overlap for each kind, by start and kind.

    Each pattern takes time in proportion to the text, also on long runs of letters or digits.
    """
    found: list[Span] = []
    free = 0
    for m in DOMAIN.finditer(text):
        head = text[free : m.start()]
        if start := len(head) - len(head.rstrip(LOCAL)):
            found.append(("email", m.start() - start, m.end()))
            free = m.end()
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if holds(kind, m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def features(word: str) -> list[int]:
    """The indices of what is true of a word that holds a digit or an at sign."""
    core = EDGES.search(word)
    value = core[0] if core else ""
    digits = re.sub("[^0-9]", "", value)
    size = sum(len(digits) > n for n in (0, 2, 3, 4, 7, 9, 13, 19))
    true = [0, 1 + size]
    tests = (
        bool(DOMAIN.search(word)),
        bool(IP.fullmatch(value)) and holds("ip", value),
        bool(CARD.fullmatch(value)) and holds("card", value),
        "+" in word,
        "(" in word and ")" in word,
        "-" in value,
        value != digits,
        any(map(str.isalpha, value)),
        word[0].isalpha(),
    )
    return true + [10 + i for i, t in enumerate(tests) if t]


@dataclass
class Graph:
    """Words with digits or at signs, as nodes, and the pairs that share a potential.

    All other words can't be personal data, so they are left out: a fixed label sends the same
    message to each neighbour. ``chain`` links words that follow each other;
    ``skip`` links each word to the last one before it in the text with the same digits or letters.
    ``match`` links it to the first such word inside a base match, unless ``skip`` does so to any.
    """

    text_of: list[int]
    spans: list[tuple[int, int]]
    inputs: np.ndarray
    known: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    match: np.ndarray


def build(texts: list[str], bases: list[list[Span]]) -> Graph:
    text_of, spans, inputs, known, chain, skip, match = [], [], [], [], [], [], []
    for k, (text, base) in enumerate(zip(texts, bases)):
        if not HINT.search(text):
            continue
        mentions, last, at = {}, -2, 0
        for place, m in enumerate(WORD.finditer(text)):
            if not HINT.search(word := m[0]):
                continue
            node = len(spans)
            if last == place - 1:
                chain.append((node - 1, node))
            last = place
            key = word.lower() if "@" in word else re.sub("[^0-9]", "", word)
            same = mentions.setdefault(key, [])
            if same:
                skip.append((same[-1], node))
            same.append(node)
            while at < len(base) and base[at][2] <= m.start():
                at += 1
            label = next((1 + KINDS.index(s[0]) for s in base[at : at + 4] if s[1] < m.end() and s[2] > m.start()), 0)
            row = np.zeros(TOKEN_FEATURES, np.float32)
            row[features(word)] = 1
            text_of.append(k)
            spans.append(m.span())
            inputs.append(row)
            known.append(label)
        for same in mentions.values():
            sure = next((node for node in same if known[node]), None)
            for i, node in enumerate(same if sure is not None else []):
                if not any(known[near] for near in same[max(i - 1, 0) : i + 2]):
                    match.append((min(sure, node), max(sure, node)))
    pairs = [np.array(e, np.int64).reshape(-1, 2) for e in (chain, skip, match)]
    return Graph(text_of, spans, np.array(inputs).reshape(-1, TOKEN_FEATURES), np.array(known, np.int64), *pairs)


@dataclass
class Crf:
    """Log potentials: of a word's features, of neighbours, and of repeated words."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, graph: Graph, rounds: int = 8) -> np.ndarray:
        """Label probabilities by loopy sum-product, over the graphs of many texts at once.

        Words inside a base match keep its label, and every other mention of the same value
        in the text is linked to one of them, however far away it is.
        """
        scores = graph.inputs @ self.unary
        fixed = graph.known > 0
        scores[fixed] = -np.inf
        scores[fixed, graph.known[fixed]] = 0
        edges = [(graph.chain, self.chain), (graph.skip, self.skip), (graph.match, self.skip)]
        source = np.concatenate([x for pairs, _ in edges for x in (pairs[:, 0], pairs[:, 1])])
        target = np.concatenate([x for pairs, _ in edges for x in (pairs[:, 1], pairs[:, 0])])
        table = np.concatenate([np.broadcast_to(t, (len(p), LABELS, LABELS)) for p, w in edges for t in (w, w.T)])
        sizes = [len(pairs) for pairs, _ in edges for _ in range(2)]
        starts = np.cumsum([0, *sizes])
        back = np.concatenate([np.arange(n) + starts[i ^ 1] for i, n in enumerate(sizes)]).astype(np.int64)
        messages = np.zeros((len(source), LABELS))
        for _ in range(rounds):
            belief = scores.astype(np.float64)
            np.add.at(belief, target, messages)
            out = log_sum(table + (belief[source] - messages[back])[:, :, None], 1)
            messages = 0.5 * messages + 0.5 * (out - log_sum(out, 1)[:, None])
        belief = scores.astype(np.float64)
        np.add.at(belief, target, messages)
        return np.exp(belief - log_sum(belief, 1)[:, None])


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train(texts: list[str], steps: int = 300, rate: float = 0.5) -> Crf:
    """Fit the potentials by pseudo-likelihood to the labels that the patterns give."""
    graph = build(texts, [pattern_spans(t) for t in texts])
    crf = Crf(np.zeros((TOKEN_FEATURES, LABELS)), np.zeros((LABELS, LABELS)), np.eye(LABELS))
    y, n = graph.known, max(1, len(graph.known))
    truth = np.eye(LABELS)[y]
    for _ in range(steps):
        scores = graph.inputs @ crf.unary
        for pairs, table in ((graph.chain, crf.chain), (graph.skip, crf.skip)):
            np.add.at(scores, pairs[:, 1], table[y[pairs[:, 0]]])
            np.add.at(scores, pairs[:, 0], table.T[y[pairs[:, 1]]])
        gap = truth - np.exp(scores - log_sum(scores, 1)[:, None])
        crf.unary += rate * (graph.inputs.T @ gap / n - 1e-4 * crf.unary)
        for pairs, table in ((graph.chain, crf.chain), (graph.skip, crf.skip)):
            slope = np.zeros_like(table)
            np.add.at(slope, y[pairs[:, 0]], gap[pairs[:, 1]])
            np.add.at(slope.T, y[pairs[:, 1]], gap[pairs[:, 0]])
            table += rate * (slope / n - 1e-4 * table)
    return crf


def fit(df: DataFrame, text_col: str = "text", texts: int = 8000, longest: int = 20_000) -> Crf:
    """Train on a random sample of about ``texts`` rows, with a fixed seed.

    Of these, only texts of up to ``longest`` characters that hold digits or at signs come to
    the driver. Without any such text the model finds nothing beside the patterns.
    """
    text = F.col(text_col)
    sample = df.select(text.alias("text")).sample(min(1.0, texts / max(1, df.count())), seed=7)
    rows = sample.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= longest)).collect()
    return train([r.text for r in rows])


def added_spans(text: str, words: Iterator[tuple[tuple[int, int], int]], base: list[Span]) -> list[Span]:
    """Complete values in words that the model labels and no base match covers."""
    groups: list[list] = []
    for (start, end), label in words:
        kind = KINDS[label - 1]
        joined = groups and kind == "phone" == groups[-1][0] and "+" not in text[start:end]
        if joined and text[groups[-1][2] : start].isspace():
            groups[-1][2] = end
        else:
            groups.append([kind, start, end])
    found = []
    for kind, start, end in groups:
        part = text[start:end]
        if kind == "email":
            inner = [s[1:] for s in pattern_spans(part) if s[0] == "email"]
        else:
            inner = [m.span() for m in [EDGES.search(part)] if m and holds_alone(kind, m[0])]
        for a, b in inner:
            if not any(s[1] < start + b and s[2] > start + a for s in base):
                found.append((kind, start + a, start + b))
    return found


def holds_alone(kind: str, value: str) -> bool:
    shape = {"ip": IP, "card": CARD, "phone": re.compile("[ +().0-9-]+")}[kind]
    return bool(shape.fullmatch(value)) and holds(kind, value)


def span_finder(crf: Crf, sure: float = 0.5) -> Callable[[list[str]], list[tuple[list[Span], list[Span]]]]:
    """A function from texts to the patterns' matches and all spans of each."""

    def spans_of(texts):
        bases = [pattern_spans(t) if HINT.search(t) else [] for t in texts]
        graph = build(texts, bases)
        words: dict[int, list] = {}
        if graph.spans:
            p = crf.marginals(graph)
            best = p.argmax(1)
            for i in np.flatnonzero((best > 0) & (p.max(1) >= sure) & (graph.known == 0)):
                words.setdefault(graph.text_of[i], []).append((graph.spans[i], int(best[i])))
        return [
            (base, sorted(base + added_spans(t, words.get(k, ()), base), key=lambda s: (s[1], KINDS.index(s[0]))))
            for k, (t, base) in enumerate(zip(texts, bases))
        ]

    return spans_of


def find(crf: Crf) -> Callable[[Column], Column]:
    """A column function from whole texts to ``struct<base, spans>``.

    ``base`` has the patterns' matches; ``spans`` has these and what the model adds: complete
    values that a pattern lost, for instance a card number swallowed by the number next
    to it. Positions count characters, the end is exclusive, and both lists are
    ordered by start and kind. Null and empty texts have none.
    """
    return per_text(f"base {SPANS}, spans {SPANS}", lambda: span_finder(crf))


def redact(crf: Crf) -> Callable[[Column], Column]:
    """A column function that puts ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]`` for each span found."""

    def start():
        spans_of = span_finder(crf)

        def masked(texts):
            for text, (_, spans) in zip(texts, spans_of(texts)):
                parts, at = [], 0
                for kind, begin, end in spans:
                    if begin >= at:
                        parts += [text[at:begin], f"[{kind.upper()}]"]
                    at = max(at, end)
                yield "".join([*parts, text[at:]])

        return lambda texts: list(masked(texts))

    return per_text("string", start)

"""Text quality by a factorisation machine over hashed words and the text's make-up."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parityflow.llm.batches import per_text

#: Buckets for words, levels of each statistic, and factors for the interactions.
WORD_BUCKETS = 1 << 14
LEVELS = 12
FACTORS = 8
#: Distinct words whose buckets a task remembers.
CACHED_WORDS = 1_000_000
WHITE = np.array([9, 10, 11, 12, 13, 32])


def statistics(text: str, words: list[str]) -> list[float]:
    """Shares from 0 to 1 that tell how the text is made up."""
    data = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    solid = max(1, int(data.sum() - data[WHITE].sum()))
    count = Counter(words)
    lines = text.split("\n")
    upper, lower = data[65:91].sum(), data[97:123].sum() + data[128:].sum()
    return [
        upper / solid,
        lower / solid,
        data[48:58].sum() / solid,
        (solid - upper - lower - data[48:58].sum()) / solid,
        data[33:48].max() / solid,
        data[123:127].max() / solid,
        len(count) / max(1, len(words)),
        max(count.values(), default=0) / max(1, len(words)),
        len(set(lines)) / len(lines),
        min(1.0, solid / max(1, len(words)) / 20),
        min(1.0, len(words).bit_length() / LEVELS),
        min(1.0, len(words) / len(lines) / 200),
    ]


STATISTICS = 12
SIZE = WORD_BUCKETS + STATISTICS * LEVELS


def level(share: float) -> int:
    """Fine steps near 0, where most shares lie."""
    return min(LEVELS - 1, int((share**0.5) * LEVELS))


def extractor() -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """A function from a text to the indices and values of its features.

    The words' values have length 1 together, and so have those of the statistics.
    """
    known: dict[str, int] = {}

    def bucket(word: str) -> int:
        if len(known) >= CACHED_WORDS:
            known.clear()
        known[word] = k = crc32(word.lower().encode()) % WORD_BUCKETS
        return k

    def features(text: str) -> tuple[np.ndarray, np.ndarray]:
        words = text.split()
        found = np.array([known[w] if w in known else bucket(w) for w in words], np.int64)
        index, count = np.unique(found, return_counts=True)
        value = np.sqrt(count / max(1, len(words)))
        made = [WORD_BUCKETS + i * LEVELS + level(s) for i, s in enumerate(statistics(text, words))]
        return np.concatenate([index, made]), np.concatenate([value, np.full(STATISTICS, STATISTICS**-0.5)])

    return features


@dataclass
class Machine:
    bias: np.ndarray
    linear: np.ndarray
    factors: np.ndarray

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        """The probability of label 1.

        The interactions of all pairs cost one pass: half of the squared sum of the
        factors, less the sum of their squares.
        """
        part = self.factors[index] * value[:, None]
        pairs = 0.5 * float((part.sum(0) ** 2 - (part**2).sum(0)).sum())
        total = float(self.bias[0] + self.linear[index] @ value) + pairs
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train(texts: list[str], labels: list[int], epochs: int = 10, batch: int = 64, seed: int = 7) -> Machine:
    """Fit by Adagrad on the log loss, with both labels weighing the same."""
    features = extractor()
    rows = [features(t) for t in texts]
    y = np.array(labels, np.float64)
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    rng = np.random.default_rng(seed)
    machine = Machine(np.zeros(1), np.zeros(SIZE), rng.normal(0, 0.05, (SIZE, FACTORS)))
    sums = Machine(np.full(1, 1e-6), np.full(SIZE, 1e-6), np.full((SIZE, FACTORS), 1e-6))
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            index = np.concatenate([rows[k][0] for k in some])
            value = np.concatenate([rows[k][1] for k in some])
            owner = np.repeat(np.arange(len(some)), [len(rows[k][0]) for k in some])
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            part = machine.factors[index] * value[:, None]
            total = np.add.reduceat(part, starts)
            pairs = 0.5 * (total**2 - np.add.reduceat(part**2, starts)).sum(1)
            score = machine.bias[0] + np.add.reduceat(machine.linear[index] * value, starts) + pairs
            gap = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y[some]) * weight[some] / len(some)
            pull = gap[owner] * value
            used, place = np.unique(index, return_inverse=True)
            linear, factors = np.zeros(len(used)), np.zeros((len(used), FACTORS))
            np.add.at(linear, place, pull)
            np.add.at(factors, place, pull[:, None] * (total[owner] - part))
            linear += 1e-5 * machine.linear[used]
            factors += 1e-5 * machine.factors[used]
            for own, seen, at_, slope in (
                (machine.bias, sums.bias, slice(None), gap.sum()),
                (machine.linear, sums.linear, used, linear),
                (machine.factors, sums.factors, used, factors),
            ):
                seen[at_] += slope**2
                own[at_] -= 0.1 * slope / np.sqrt(seen[at_])
    return machine


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", rows: int = 4000, longest: int = 50_000,
) -> Machine:
    """Train on a random sample of about ``rows`` labelled texts of up to ``longest`` characters.

    Labels are sampled first, so only the chosen texts leave the scan. An id with labels
    that disagree counts with the larger one; null labels are left out. Without texts of both
    kinds there is nothing to tell apart, and every text scores 0.5.
    """
    known = labels.where(F.col(label_col).isNotNull())
    some = known.sample(min(1.0, rows / max(1, known.count())), seed=7)
    chosen = some.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        F.length("text").between(1, longest)
    )
    sample = texts.join(chosen, "id").select("id", "text", "label").toPandas().sort_values(["id", "text"])
    if sample.label.nunique() < 2:
        return Machine(np.zeros(1), np.zeros(SIZE), np.zeros((SIZE, FACTORS)))
    return train(sample.text.tolist(), sample.label.tolist())


def score(machine: Machine) -> Callable[[Column], Column]:
    """A column function from a whole text to its quality from 0 to 1; null counts as empty."""

    def start():
        features = extractor()
        return lambda texts: [machine.score(*features(t)) for t in texts]

    return per_text("double", start)

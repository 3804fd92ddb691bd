"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parityflow.llm.batches import per_text

#: Bytes in a window, and the filter widths with the number of filters of each.
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Windows that go through the network at once; their activations stay in the CPU's cache.
TOGETHER = 16


@dataclass
class ByteNet:
    """Weights: for each shift, a row of filter responses per byte; then the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Filter responses (window, position, filter); wider filters come first."""
        span = windows.shape[1] - len(self.tables) + 1
        out = self.tables[0][windows[:, :span]]
        for shift, table in enumerate(self.tables[1:], 1):
            out[:, :, : table.shape[1]] += table[windows[:, shift : shift + span]]
        return out

    def logits(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self.responses(windows).max(1) + self.bias, 0)
        return pooled @ self.dense + self.offset

    def predict(self, text: str) -> tuple[str, float]:
        """The language and its probability, from the mean over all windows of the text."""
        if not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        windows = cut(text)
        total = sum(self.logits(windows[i : i + TOGETHER]).sum(0) for i in range(0, len(windows), TOGETHER))
        p = softmax(total[None] / len(windows))[0]
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def cut(text: str) -> np.ndarray:
    """The text's bytes in lower case as windows that overlap by a filter; zeros fill the last."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    step = WINDOW - max(WIDTHS) + 1
    count = max(1, -(-(len(data) - max(WIDTHS) + 1) // step))
    padded = np.zeros((count - 1) * step + WINDOW, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]


def train(windows: np.ndarray, labels: list[str], steps: int = 450, batch: int = 64, seed: int = 7) -> ByteNet:
    """Fit the network with Adam; gradients flow through the position that won each pooling.

    The number of steps is the same for few windows and for many, so a small sample doesn't leave
    the network unsure.
    """
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    total = FILTERS * len(WIDTHS)
    reach = [FILTERS * sum(w > shift for w in WIDTHS) for shift in range(max(WIDTHS))]
    weights = [rng.normal(0, 0.1, (256, n)).astype(np.float32) for n in reach]
    weights += [np.zeros(total, np.float32), rng.normal(0, 0.1, (total, len(languages))).astype(np.float32)]
    weights += [np.zeros(len(languages), np.float32)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    order = np.concatenate([rng.permutation(len(windows)) for _ in range(1 + steps * batch // len(windows))])
    for step in range(1, steps + 1):
        rows = order[(step - 1) * batch : step * batch]
        x, y = windows[rows], target[rows]
        net = ByteNet(languages, weights[:-3], *weights[-3:])
        response = net.responses(x)
        place = response.argmax(1)
        pooled = np.maximum(np.take_along_axis(response, place[:, None], 1)[:, 0] + net.bias, 0)
        slope = softmax(pooled @ net.dense + net.offset)
        slope[np.arange(len(y)), y] -= 1
        slope /= len(y)
        back = (slope @ net.dense.T) * (pooled > 0)
        gradients = []
        for shift, n in enumerate(reach):
            table = np.zeros((256, n), np.float32)
            seen = np.take_along_axis(x, place[:, :n] + shift, 1)
            np.add.at(table, (seen, np.arange(n)[None]), back[:, :n])
            gradients.append(table)
        gradients += [back.sum(0), pooled.T @ slope, slope.sum(0)]
        for w, g, m, v in zip(weights, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return ByteNet(languages, weights[:-3], *weights[-3:])


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 1200) -> ByteNet:
    """Train on one window from each of about ``per_language`` texts of every language.

    The texts are a random sample with a fixed seed, and the window starts at a place that
    the text's hash gives, so what comes to the driver is about 300 kB for each language,
    whatever the size of the table. Rows without a language or without text are left out; if
    no others are there, the network knows no language and finds ``und`` everywhere.
    """
    text, lang = F.col(text_col), F.col(lang_col)
    rows = labelled.where(lang.isNotNull() & (F.trim(text) != "")).select(lang.alias("lang"), text.alias("text"))
    shares = {r.lang: min(1.0, per_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    if not shares:
        return ByteNet([], [], *[np.zeros(0, np.float32)] * 3)
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW + 1, F.lit(1))).cast("int") + 1
    part = F.substring(F.col("text"), start, F.lit(WINDOW)).alias("part")
    sample = rows.sampleBy("lang", shares, seed=7).select("lang", part).toPandas().sort_values(["lang", "part"])
    return train(np.stack([cut(t)[0] for t in sample.part]), sample.lang.tolist())


def identify(net: ByteNet) -> Callable[[Column], Column]:
    """A column function from a whole text to ``struct<lang_pred, score>``, by all its windows.

    Texts that are null or have no letter get ``und`` with score 0.
    """
    return per_text("lang_pred string, score double", lambda: lambda texts: [net.predict(t) for t in texts])

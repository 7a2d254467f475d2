"""Text quality by gradient-boosted trees over document statistics.

Trees grow level by level on histograms of binned statistics. All trees share one depth, so the
model is three arrays, and scoring walks every document through a tree with array operations.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.llm.labelled import id_remainder, labelled_sample
from cardspend.llm.tables import documents, labels, texts

MAX_SAMPLE = 10_000
NOT_SYMBOLS = (string.ascii_letters + string.digits + string.whitespace).encode() + bytes(range(128, 256))
NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)
NOT_DIGITS = bytes(b for b in range(256) if not 48 <= b <= 57)


def statistics(text: str | None) -> tuple[float, ...]:
    """Statistics of one text: size, word lengths, repetition, symbols, case, digits and lines.

    Null and empty texts give zeros.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return (0.0,) * 12
    n, size = len(words), len(raw)
    lines = [x for x in raw.split(b"\n") if x]
    distinct = len(set(words))
    letters = sum(map(len, words))
    repeats = sum(map(operator.eq, words, words[1:]))
    ends = raw.count(b". ") + raw.count(b".\n") + raw.endswith(b".")
    return (
        float(np.log1p(n)),
        letters / n,
        distinct / n,
        distinct / np.sqrt(n),
        repeats / n,
        len(raw.translate(None, NOT_SYMBOLS)) / size,
        len(raw.translate(None, NOT_UPPER)) / size,
        len(raw.translate(None, NOT_DIGITS)) / size,
        len(lines) / n,
        len(set(lines)) / max(len(lines), 1),
        ends / n,
        sum(map(raw.count, (b"http", b"@", b"<", b"{"))) / n,
    )


class Trees(NamedTuple):
    """Trees of one depth in heap order: split feature, split value, and leaf values."""

    feature: np.ndarray
    split: np.ndarray
    leaf: np.ndarray
    start: float


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15
) -> Trees:
    """Boost logistic loss with Newton leaf values. Labels of one kind give their rate everywhere."""
    n, width = x.shape
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.column_stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)])
    inner = (1 << depth) - 1
    feature = np.zeros((trees, inner), np.int64)
    split = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    p = (y.sum() + 0.5) / (n + 1)
    start = float(np.log(p / (1 - p)))
    z = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-z))
        g, h = p - y, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            gain = np.full((count, width, bins), -np.inf)
            for f in range(width):
                cell = (node - first) * bins + binned[:, f]
                gl = np.bincount(cell, g, count * bins).reshape(count, bins).cumsum(1)
                hl = np.bincount(cell, h, count * bins).reshape(count, bins).cumsum(1)
                gr, hr = gl[:, -1:] - gl, hl[:, -1:] - hl
                value = gl**2 / (hl + 1) + gr**2 / (hr + 1) - gl[:, -1:] ** 2 / (hl[:, -1:] + 1)
                usable = (hl > 1) & (hr > 1) & (np.arange(bins) < len(edges[f]))
                gain[:, f] = np.where(usable, value, -np.inf)
            best = gain.reshape(count, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(count, -1).max(1) > 1e-9):
                feature[t, first + k] = f = best[k] // bins
                split[t, first + k] = edges[f][best[k] % bins]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > split[t, node])
        node -= inner
        leaf[t] = -rate * np.bincount(node, g, inner + 1) / (np.bincount(node, h, inner + 1) + 1)
        z += leaf[t, node]
    return Trees(feature, split, leaf, start)


def predict(model: Trees, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of ``x``."""
    rows, inner = np.arange(len(x)), model.feature.shape[1]
    z = np.full(len(x), model.start)
    for feature, split, leaf in zip(model.feature, model.split, model.leaf):
        node = np.zeros(len(x), np.int64)
        while len(node) and node[0] < inner:
            node = 2 * node + 1 + (x[rows, feature[node]] > split[node])
        z += leaf[node - inner]
    return 1 / (1 + np.exp(-z))


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts], float).reshape(len(texts), -1)


def train(docs: DataFrame, marks: DataFrame, max_sample: int = MAX_SAMPLE) -> Trees:
    """Fit on at most about ``max_sample`` labelled documents outside the held-out fold."""
    sample = labelled_sample(docs, marks.where(id_remainder("doc_id", 4) != 2), "quality", max_sample)
    if sample.empty:
        sample = pd.DataFrame({"text": ["", ""], "label": [0, 1]})
    return fit_trees(_table(sample.text), sample.label.to_numpy(float))


def score_documents(docs: DataFrame, model: Trees) -> DataFrame:
    """``doc_id`` and quality ``score`` (0 to 1) of every whole text; null texts score as empty."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch.doc_id, "score": predict(model, _table(batch.text))})

    return texts(docs).mapInPandas(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out of training."""
    docs = documents(spark, data_dir)
    return score_documents(docs, train(docs, labels(spark, data_dir))).select(
        "doc_id",
        (id_remainder("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )

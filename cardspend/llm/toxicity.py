"""Toxicity by multiple-instance learning: labels mark documents, the model finds the sentences.

A document is toxic when any of its sentences is. Each sentence has a probability from a logistic
model over its words, and a document's probability is their noisy-or, ``1 - prod(1 - p)``.
Training pushes the document label through the noisy-or, so weight gathers on the sentences that
explain it. Words also count by their first four and last three letters, which catches inflected
and disguised forms.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from cardspend.llm.labelled import id_remainder, labelled_sample
from cardspend.llm.tables import documents, labels, texts

# Sentence ends are tokens of their own.
TOKENS = re.compile(r"\w+|[.!?\n]")
SENTENCE_ENDS = ".!?\n"
DIMENSIONS = 1 << 20
MAX_SAMPLE = 10_000
CACHED_WORDS = 300_000


def _features(word: str) -> tuple[int, int, int]:
    return tuple(xxh32_intdigest(x) % DIMENSIONS for x in (word, "^" + word[:4], word[-3:] + "$"))


def _sentence_words(texts: pd.Series) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, the word and sentence of every place, and the document of each sentence."""
    known: dict[str, int] = {}
    words, sentence_of, document_of = array("i"), array("i"), array("i")
    for doc, text in enumerate(texts):
        document_of.append(doc)
        for token in TOKENS.findall(text.lower()):
            if token in SENTENCE_ENDS:
                document_of.append(doc)
            else:
                words.append(known.setdefault(token, len(known)))
                sentence_of.append(len(document_of) - 1)
    return list(known), *(np.frombuffer(x, np.int32) if x else np.zeros(0, np.int32) for x in (words, sentence_of, document_of))


def fit(sample: pd.DataFrame, rounds: int = 120, min_documents: int = 4) -> tuple[np.ndarray, float]:
    """Feature weights and bias that maximize the likelihood of the document labels.

    A sample without both labels gives zero weights and a bias that scores its label rate.
    """
    y = sample.label.to_numpy(float)
    weights = np.zeros(DIMENSIONS, np.float32)
    rate = (y.sum() + 0.5) / (len(y) + 1)
    if len(np.unique(y)) < 2:
        return weights, float(np.log(rate / (1 - rate)))
    names, word, sentence, document = _sentence_words(sample.text)
    features = np.array([_features(name) for name in names], np.int64).reshape(-1, 3)
    holders = np.zeros(DIMENSIONS, np.int64)
    for own in np.split(word, np.searchsorted(document[sentence], np.arange(1, len(y)))):
        holders[np.unique(features[np.unique(own)])] += 1
    names = np.flatnonzero(holders >= min_documents)
    # Rare features share a last place that stays at zero.
    place = np.full(DIMENSIONS, len(names))
    place[names] = np.arange(len(names))
    features = place[features]

    w = np.zeros(len(names) + 1)
    w[-1] = -6.0
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        of_word = np.append(w[:-1], 0)[features].sum(1)
        z = np.bincount(sentence, of_word[word], len(document)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), len(y)))
        toxic = np.maximum(1 - clean, 1e-12)
        slope = p * ((toxic - y) / toxic)[document]
        of_word = np.bincount(word, slope[sentence], len(features))
        of_feature = np.bincount(features.ravel(), np.repeat(of_word, 3), len(names) + 1)
        grad = np.append(of_feature[:-1], slope.sum()) / len(y)
        grad[:-1] += 1e-5 * w[:-1]
        mean = 0.9 * mean + 0.1 * grad
        spread = 0.99 * spread + 0.01 * grad**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    weights[names] = w[:-1]
    return weights, float(w[-1])


class _WordWeights(dict):
    """Weight of each word, worked out once; sentence ends are infinite."""

    def __init__(self, weights: np.ndarray):
        super().__init__((c, np.inf) for c in SENTENCE_ENDS)
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > CACHED_WORDS:
            self.clear()
            self.update((c, np.inf) for c in SENTENCE_ENDS)
        self[word] = value = float(sum(self.weights[f] for f in _features(word)))
        return value


def _sentence_scores(text: str, words: _WordWeights, bias: float) -> np.ndarray:
    tokens = TOKENS.findall(text.lower())
    value = np.fromiter(map(words.__getitem__, tokens), float, len(tokens))
    ends = np.isinf(value)
    z = np.bincount(np.cumsum(ends), np.where(ends, 0, value), 1) + bias
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def score_documents(docs: DataFrame, model: tuple[np.ndarray, float], threshold: float = 0.5) -> DataFrame:
    """``doc_id``, toxicity ``score`` and ``sentences``, the places of the offending ones.

    Whole texts are scored. Sentences count from 0 and are split at ``. ! ?`` and line ends, empty
    ones included. Null and empty texts score as one empty sentence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, bias = shared.value
        words = _WordWeights(weights)
        for batch in batches:
            scores, offending = [], []
            for text in batch.text:
                p = _sentence_scores(text or "", words, bias)
                scores.append(float(-np.expm1(np.log1p(-p).sum())))
                offending.append(np.flatnonzero(p >= threshold).astype(np.int32))
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": scores, "sentences": offending})

    return texts(docs).mapInPandas(score, "doc_id long, score double, sentences array<int>")


def train(docs: DataFrame, marks: DataFrame, max_sample: int = MAX_SAMPLE) -> tuple[np.ndarray, float]:
    """Fit on at most about ``max_sample`` labelled documents outside the held-out fold."""
    return fit(labelled_sample(docs, marks.where(id_remainder("doc_id", 5) != 0), "toxic", max_sample))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out of training."""
    docs = documents(spark, data_dir)
    scored = score_documents(docs, train(docs, labels(spark, data_dir)))
    return scored.select(
        "doc_id",
        (id_remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "sentences",
    )

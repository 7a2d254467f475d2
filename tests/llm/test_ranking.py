"""Ranked lexical search against a plain version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cardspend.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, k=10):
    counts = {i: Counter(split(t)) for i, t in docs}
    n_docs, n_terms = sum(map(bool, counts.values())), sum(sum(c.values()) for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 100 - 75 + 75 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in split(text) if c[t]
            )
            scores += [(-score, i)] if score else []
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize(("postings", "items"), [(2_000_000, 5_000), (700, 7)])
def test_ranks_match_a_plain_version(spark, monkeypatch, postings, items):
    monkeypatch.setattr(ranking, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(ranking, "BLOCK_ITEMS", items)
    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["Éa", "éa", "ÀB", "x y", "a-b", "日本"]
    common = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return " ".join(draw.choices(words, common, k=n))

    docs = [(i, text(draw.randint(1, 60))) for i in range(400)] + [(400, None), (401, ""), (402, "--- ,"), (403, text(4000))]
    docs += [(i, docs[7][1]) for i in range(500, 520)]
    asked = [(i, text(draw.randint(1, 40))) for i in range(30)] + [(30, None), (31, "unknown"), (32, docs[7][1])]
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs] + [(None, "w1", "x", 1)], "doc_id long, text string, terms string, length int")
    found = ranking.rank_documents(rows, spark.createDataFrame(asked + asked[:3], "item_id long, text string")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(docs, asked)


def test_accumulators_stop_without_changing_the_best():
    draw = np.random.default_rng(5)
    rows = pd.DataFrame({"doc_id": range(2000), "length": draw.integers(5, 50, 2000)})
    rows["terms"] = [np.unique(draw.zipf(1.3, 30) % 500) for _ in range(2000)]
    rows["counts"] = [draw.integers(1, 5, len(t)) for t in rows.terms]
    shard = ranking.Shard(rows, 2000, int(rows.length.sum()))
    spread = np.diff(shard.bounds)
    for _ in range(50):
        term = draw.choice(shard.terms, 12, replace=False)
        term = term[np.argsort(spread[np.searchsorted(shard.terms, term)], kind="stable")]
        weight = np.sort(draw.integers(1, 9000, 12))[::-1]
        score = np.zeros(2000, np.int64)
        for t, w in zip(term, weight):
            i = np.searchsorted(shard.terms, t)
            own = slice(shard.bounds[i], shard.bounds[i + 1])
            score[shard.docs[own]] += w * shard.parts[own]
        order = np.lexsort((np.arange(2000), -score))[:10]
        ids, scores = shard.best(term, weight, 10)
        assert ids.tolist() == order.tolist() and scores.tolist() == score[order].tolist()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert ranking.rank_documents(none, items).count() == 0
    some = spark.createDataFrame([(1, "w1 w2")], "doc_id long, text string")
    assert ranking.rank_documents(some, items.limit(0)).count() == 0

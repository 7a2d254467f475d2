"""Benchmark passages in documents, found by their rarest shingles and verified exactly.

A stretch of text as similar to a benchmark item as asked for can miss only a small part of the
item's weight in 5-word shingles. The rarest shingles that together weigh more than this part are
looked up at every place of every document, so no such stretch escapes. Where one occurs, all
stretches of the item's length around it are compared by the weighted similarity of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.llm.tables import benchmark, documents, texts
from cardspend.llm.words import SHINGLE_WORDS, shingle_hashes, word_hashes

SIMILARITY = 0.8
ROUNDING = 1e-9  # relative error allowed for in sums of weights
CHUNK_WORDS = 1 << 16
ITEMS_AT_ONCE = 20_000


class Lookup(NamedTuple):
    """Rare shingles of ``size`` words in order, with an item that each belongs to."""

    size: int
    shingles: np.ndarray
    item: np.ndarray


class Items(NamedTuple):
    """Benchmark items with their words, distinct shingles, shingle weights and lookups."""

    ids: np.ndarray
    words: list[np.ndarray]
    shingles: list[np.ndarray]
    weight: dict[int, float]
    unseen: float
    lookups: list[Lookup]


def index_items(items: pd.DataFrame) -> Items:
    """Index ``item_id`` and ``text``; items without words are left out."""
    words = [word_hashes(t or "") for t in items.text]
    ids = items.item_id.to_numpy()[[len(w) > 0 for w in words]]
    words = [w for w in words if len(w)]
    shingles = [np.unique(shingle_hashes(w)) for w in words]
    names, count = np.unique(np.concatenate([*shingles, np.empty(0, np.uint64)]), return_counts=True)
    weight = dict(zip(names.tolist(), np.log1p(len(ids) / count).tolist()))
    rare: dict[int, list[tuple[np.ndarray, int]]] = {}
    for i, own in enumerate(shingles):
        weights = np.array([weight[s] for s in own.tolist()])
        order = np.argsort(-weights, kind="stable")
        total = np.cumsum(weights[order])
        enough = np.searchsorted(total, (1 - SIMILARITY + ROUNDING) * total[-1], side="right") + 1
        rare.setdefault(min(len(words[i]), SHINGLE_WORDS), []).append((own[order[:enough]], i))
    lookups = []
    for size, rows in sorted(rare.items()):
        keys, item = np.concatenate([k for k, _ in rows]), np.repeat([i for _, i in rows], [len(k) for k, _ in rows])
        order = np.argsort(keys, kind="stable")
        lookups.append(Lookup(size, keys[order], item[order]))
    return Items(ids, words, shingles, weight, float(np.log1p(len(ids))), lookups)


def rare_places(lookup: Lookup, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (place in ``run``, item) where a rare shingle of the item begins."""
    own = shingle_hashes(run, lookup.size)
    first = np.searchsorted(lookup.shingles, own)
    hit = np.flatnonzero(lookup.shingles[np.minimum(first, len(lookup.shingles) - 1)] == own)
    first = first[hit]
    count = np.searchsorted(lookup.shingles, own[hit], side="right") - first
    nth = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(hit, count), lookup.item[np.repeat(first, count) + nth]


def weighted_similarity(items: Items, a: np.ndarray, b: np.ndarray) -> float:
    """Weight of the common shingles of two word runs over that of all; rare shingles weigh more."""
    a, b = set(shingle_hashes(a).tolist()), set(shingle_hashes(b).tolist())
    total = [sum(items.weight.get(s, items.unseen) for s in x) for x in (a & b, a | b)]
    return total[0] / total[1]


def best_stretch(items: Items, item: int, text: np.ndarray, places: np.ndarray) -> tuple[float, int, int, int] | None:
    """Similarity, words in place, negative start and length of the stretch of ``text`` most like an item.

    ``places`` are those of the item's rare shingles in ``text``, in order. Stretches have the
    item's length, or less at the ends of the text. None is returned if no stretch is similar.
    """
    words, names = items.words[item], items.shingles[item]
    weights = np.array([items.weight[s] for s in names.tolist()])
    length, size, best = len(words), min(len(words), SHINGLE_WORDS), None
    for near in np.split(places, np.flatnonzero(np.diff(places) > length) + 1):
        starts = np.arange(near[0] - length + size, near[-1] + 1)
        low, high = max(int(starts[0]), 0), min(int(starts[-1]) + length, len(text))
        own = shingle_hashes(text[low:high], size)
        at = np.minimum(np.searchsorted(names, own), len(names) - 1)
        total = np.append(0, np.cumsum(np.where(names[at] == own, weights[at], 0)))
        firsts, ends = np.maximum(starts, 0), np.minimum(starts + length, len(text))
        # Repeated shingles count each time, so this is the most that a stretch can share.
        most = (total[np.maximum(ends - size + 1, firsts) - low] - total[firsts - low]) / weights.sum() + ROUNDING
        for k in np.argsort(-most, kind="stable"):
            if most[k] < (best[0] if best else SIMILARITY):
                break
            start, first, end = int(starts[k]), int(firsts[k]), int(ends[k])
            similarity = weighted_similarity(items, text[first:end], words)
            if similarity >= SIMILARITY:
                in_place = int((text[first:end] == words[first - start : end - start]).sum())
                row = (similarity, in_place, -first, end - first)
                best = max(best or row, row)
    return best


def passages(items: Items, doc_ids: list[int], words: list[np.ndarray]) -> list[tuple[int, int, int, int, float]]:
    """``(doc_id, item_id, start, words, similarity)`` of the items found in some documents."""
    ends = np.cumsum([len(w) for w in words])
    run = np.concatenate(words)
    found = []
    for lookup in items.lookups:
        place, item = rare_places(lookup, run)
        doc = np.searchsorted(ends, place, side="right")
        inside = place + lookup.size <= ends[doc]
        place, item, doc = place[inside], item[inside], doc[inside]
        order = np.lexsort((place, item, doc))
        place, item, doc = place[order], item[order], doc[order]
        cuts = np.flatnonzero((np.diff(item) != 0) | (np.diff(doc) != 0)) + 1
        for rows in np.split(np.arange(len(place)), cuts) if len(place) else []:
            i, d = int(item[rows[0]]), int(doc[rows[0]])
            best = best_stretch(items, i, words[d], place[rows] - (ends[d] - len(words[d])))
            if best:
                similarity, _, start, size = best
                found.append((doc_ids[d], int(items.ids[i]), -start, size, similarity))
    return found


def benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, words, similarity``: the best match of each item in each document.

    ``start`` counts words from 0. Only documents with matches are returned. Texts of any length
    are searched whole. The benchmark is indexed in parts of bounded size, one pass over the
    documents for each.
    """
    spark = docs.sparkSession
    parts = -(-max(items.count(), 1) // ITEMS_AT_ONCE)
    schema = "doc_id long, item_id long, start long, words long, similarity double"

    def search(part: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).where("item_id is not null")
        shared = spark.sparkContext.broadcast(index_items(own.select("item_id", "text").toPandas()))

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names = [x.split()[0] for x in schema.split(", ")]
            for batch in batches:
                rows, ids, words, size = [], [], [], 0
                for doc_id, text in zip(batch.doc_id, batch.text):
                    ids.append(doc_id)
                    words.append(word_hashes(text))
                    size += len(words[-1])
                    if size >= CHUNK_WORDS:
                        rows += passages(shared.value, ids, words)
                        ids, words, size = [], [], 0
                if size:
                    rows += passages(shared.value, ids, words)
                yield pd.DataFrame(rows, columns=names)

        return texts(docs).mapInPandas(find, schema)

    found = search(0)
    for part in range(1, parts):
        found = found.union(search(part))
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_passages(documents(spark, data_dir), benchmark(spark, data_dir))

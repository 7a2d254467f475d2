"""Ranked lexical search of a table of documents for every item of a query set.

Documents become postings, the terms they share with the queries and their counts. Postings are
dealt into shards that fit in memory, and every query meets every shard. Within a shard a query
works term at a time, rarest first. Each document found gets an accumulator, until what the
remaining terms can add is below the k-th partial score. From then on only documents that have an
accumulator go on, and those that can no longer reach the k-th score leave. Scores are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cardspend.llm.tables import benchmark, documents, texts
from cardspend.operators.ranking import top_k_per_group
from cardspend.settings import materialize

# Letters and digits of ASCII, in lower case, and all other characters make terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
SHARD_POSTINGS = 2_000_000
BLOCK_ITEMS = 5_000
FILTER_BITS = 1 << 22


def terms(text: str) -> list[bytes]:
    """Terms of a text in order, repeats included."""
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split()


def term_hashes(counts: Counter[bytes]) -> np.ndarray:
    """Signed 64-bit hashes of the terms; at this width two terms of a corpus hardly ever meet."""
    return np.fromiter(map(xxh3_64_intdigest, counts), np.uint64, len(counts)).view(np.int64)


def term_counts(rows: DataFrame, key: str) -> DataFrame:
    """``key``, ``term`` and ``n``, how often the term occurs in the row's text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for value, text in zip(batch[key], batch.text):
                found = Counter(terms(text or ""))
                yield pd.DataFrame({key: value, "term": term_hashes(found), "n": list(found.values())})

    return rows.select(key, "text").mapInPandas(count, f"{key} {rows.schema[key].dataType.simpleString()}, term long, n long")


def postings(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``doc_id``, ``length`` in terms, and the document's ``terms`` and ``counts``.

    ``wanted`` is a bit array: terms whose place in it is not set are left out, but count in ``length``.
    """
    last = np.int64(len(wanted) - 1)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                found = Counter(terms(text))
                hashes = term_hashes(found)
                counts = np.fromiter(found.values(), np.int64, len(found))
                kept = wanted[hashes & last]
                rows.append((doc_id, int(counts.sum()), hashes[kept], counts[kept]))
            yield pd.DataFrame(rows, columns=["doc_id", "length", "terms", "counts"])

    return texts(docs).mapInPandas(read, "doc_id long, length long, terms array<long>, counts array<long>")


class Shard:
    """Postings of some documents by term, with the weight-free part of each score."""

    def __init__(self, rows: pd.DataFrame, n_docs: int, n_terms: int):
        rows = rows.sort_values("doc_id", kind="stable")
        self.ids = rows.doc_id.to_numpy(np.int64)
        sizes = rows.terms.map(len).to_numpy(np.int64)
        doc = np.repeat(np.arange(len(rows)), sizes)
        term = np.concatenate([np.zeros(0, np.int64), *rows.terms])
        count = np.concatenate([np.zeros(0, np.int64), *rows.counts])
        length = 25 + (75 * rows.length.to_numpy(np.int64) * n_docs) // max(n_terms, 1)
        part = (1_000_000_000 * count) // (1000 * count + 8 * length[doc])
        order = np.argsort(term, kind="stable")
        self.terms, first = np.unique(term[order], return_index=True)
        self.bounds = np.append(first, len(order))
        self.docs, self.parts = doc[order], part[order]

    def best(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents; ``term`` is in order of rarity."""
        at = np.searchsorted(self.terms, term)
        held = (at < len(self.terms)) & (self.terms[np.minimum(at, len(self.terms) - 1)] == term) & (weight > 0)
        lists = [(self.docs[self.bounds[i] : self.bounds[i + 1]], self.parts[self.bounds[i] : self.bounds[i + 1]]) for i in at[held]]
        weight = weight[held]
        most = np.array([w * parts.max() for w, (_, parts) in zip(weight, lists)], np.int64)
        remaining = np.append(np.cumsum(most[::-1])[::-1], 0)
        score = np.zeros(len(self.ids), np.int64)
        alive = None  # documents with an accumulator, once no more are created
        for i, (doc, part) in enumerate(lists):
            if alive is None:
                score[doc] += weight[i] * part
                found = np.flatnonzero(score)
            else:
                own = alive[doc]
                score[doc[own]] += weight[i] * part[own]
                found = found[alive[found]]
            if len(found) >= k:
                kth = np.partition(score[found], -k)[-k]
                if remaining[i + 1] < kth:
                    alive = np.zeros(len(score), bool)
                    alive[found[score[found] + remaining[i + 1] >= kth]] = True
        found = np.flatnonzero(score if alive is None else score * alive)
        found = found[np.lexsort((found, -score[found]))[:k]]
        return self.ids[found], score[found]


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents with a score for every item.

    ``items`` holds ``item_id`` and ``text``. Equal rows count once, and different texts under one id,
    null included, make one query of all their terms. Equal scores go by ``doc_id``. Documents without
    an id are left out, and texts without terms are never found.
    """
    asked = materialize(
        term_counts(items.select("item_id", "text").distinct(), "item_id").groupBy("item_id", "term").agg(F.sum("n").alias("n"))
    )
    # Its size is fixed, however many items there are. Terms that pass by chance meet no query.
    wanted = np.zeros(FILTER_BITS, bool)
    places = asked.select(F.col("term").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("place")).distinct().toPandas().place
    wanted[places.to_numpy(np.int64)] = True
    held = materialize(postings(docs, wanted))
    n_docs, n_terms, n_postings = held.agg(F.count_if(F.col("length") > 0), F.sum("length"), F.sum(F.size("terms"))).first()
    found_in = held.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    rarity = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    queries = (
        asked.join(found_in, "term")
        .select("item_id", F.struct("df", "term", (F.col("n") * rarity).alias("weight")).alias("entry"))
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select("item_id", F.col("entries.term").alias("terms"), F.col("entries.weight").alias("weights"))
    )
    shards = -(-(n_postings or 1) // SHARD_POSTINGS)
    blocks = -(-max(asked.select("item_id").distinct().count(), 1) // BLOCK_ITEMS)

    def draw(column: str, n: int):
        return F.pmod(F.xxhash64(column), F.lit(n))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = queries.withColumn("block", draw("item_id", blocks)).withColumn("shard", every(shards))
    right = held.where(F.size("terms") > 0).withColumn("shard", draw("doc_id", shards)).withColumn("block", every(blocks))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            shard = Shard(rows, n_docs, n_terms)
            for item_id, term, weight in zip(queries.item_id, queries.terms, queries.weights):
                ids, scores = shard.best(term, weight, k)
                out.append(pd.DataFrame({"item_id": item_id, "doc_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"item_id": [], "doc_id": [], "score": []})

    kind = items.schema["item_id"].dataType.simpleString()
    found = (
        left.groupBy("shard", "block")
        .cogroup(right.groupBy("shard", "block"))
        .applyInPandas(search, f"item_id {kind}, doc_id long, score long")
    )
    best = top_k_per_group(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], k)
    return best.select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return rank_documents(documents(spark, data_dir), benchmark(spark, data_dir))

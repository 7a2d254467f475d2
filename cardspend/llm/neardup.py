"""Near-duplicate documents by MinHash with fast similarity sketching.

A sketch has one coordinate per bin. In each round every shingle is thrown into one bin with one
hash value, bins keep their smallest, and rounds go on until no bin is empty; the last rounds
visit the bins in turn, so all fill. This costs a few hashes per shingle instead of one per
coordinate, and sketches agree in a share of coordinates concentrated around the true similarity.

Documents that agree on a whole band of coordinates are candidates. Their full shingle sets are
then compared, and links join documents to groups:

1. Documents with equal shingle sets form a class, and only its smallest document goes on.
2. Candidates connected through bands form loose groups, which no true link leaves.
3. Loose groups are compared in blocks of bounded size. All blocks of a large group also hold the
   same pivots, so near copies of one text join without comparing every pair of blocks.
4. In large groups, documents that have not joined the main component are compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cardspend.llm.tables import documents, texts
from cardspend.llm.words import mix, shingle_hashes, word_hashes
from cardspend.operators.components import connected_components
from cardspend.settings import materialize

# At a similarity of 0.85, two documents share no band with a probability under 1e-8.
BANDS, BAND_ROWS = 40, 6
SIMILARITY_PERCENT = 85
BLOCK_DOCUMENTS = 500
PIVOTS = 32
COLUMNS = 4096
LIST_BITS = 1 << 23


def similarity_sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Smallest (round, hash) of each bin for a non-empty set of shingles."""
    sketch = np.full(bins, np.iinfo(np.uint64).max)
    done, together = 0, max(1, 7 * bins // len(shingles))
    while done < 2 * bins and sketch.max() == np.iinfo(np.uint64).max:
        # Later rounds have larger values, so running some together changes nothing.
        rounds = np.arange(done, min(done + together, 2 * bins), dtype=np.uint64)[:, None]
        h = mix(shingles + mix(rounds + np.uint64(1)))
        thrown = ((h & np.uint64(0xFFFFFFFF)) * np.uint64(bins)) >> np.uint64(32)
        place = np.where(rounds < bins, thrown, rounds - np.uint64(bins) * (rounds >= bins))
        value = (rounds << np.uint64(50)) | (h >> np.uint64(14))
        np.minimum.at(sketch, place.astype(np.int64).ravel(), value.ravel())
        done += together
    return sketch


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of the sketch, different for equal values in different bands."""
    keys = np.arange(bands, dtype=np.uint64)
    for column in sketch.reshape(bands, -1).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def document_sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the shingle set and its band keys.

    Documents without words have no band keys and a digest of their own.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                own = np.unique(shingle_hashes(word_hashes(text)))
                if len(own):
                    keys = band_keys(similarity_sketch(own, BANDS * BAND_ROWS), BANDS)
                    rows.append((doc_id, len(own), xxh3_128_digest(own.tobytes()), keys))
                else:
                    rows.append((doc_id, 0, b"none" + str(doc_id).encode(), None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "bands"])

    return texts(docs).mapInPandas(sketch, "doc_id long, n_shingles long, digest binary, bands array<long>")


def linked_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Index of the first set that each set is linked with, directly or through others.

    Sets are linked when their intersection has at least ``percent`` hundredths of their union.
    """
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n))
    for start in range(0, int((count > 1).sum()), COLUMNS):
        run = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        part = np.zeros((n, COLUMNS), np.float32)
        part[owner[run], column[run] - start] = 1
        common += part @ part.T
    size = np.array([len(s) for s in sets], float)
    union = size[:, None] + size - common
    linked = (100 * common >= percent * union) | np.eye(n, dtype=bool)
    labels = np.arange(n)
    while True:
        lower = np.where(linked, labels, n).min(1)
        if (lower == labels).all():
            return labels
        labels = lower


def listed_documents(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """The documents whose id is in ``listed``, and few others.

    The ids set bits in a table of fixed size, 64 to a row, which is small enough to send to every
    document, however long the list is. The texts of the other documents need not move.
    """
    place = f"pmod(xxhash64(doc_id), {LIST_BITS}L)"
    row, mask = F.expr(f"{place} div 64"), F.expr(f"shiftleft(1L, cast({place} % 64 as int))")
    bits = listed.select(row.alias("row"), mask.alias("mask")).groupBy("row").agg(F.bit_or("mask").alias("bits"))
    found = docs.withColumn("row", row).join(F.broadcast(bits), "row").where(F.col("bits").bitwiseAND(mask) != 0)
    return found.select(*docs.columns)


def _links(docs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that span the components of each group of documents.

    ``groups`` has ``doc_id`` and the keys ``loose, block, chunk`` of the groups it belongs to.
    """

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id").sort_values("doc_id")
        ids = group.doc_id.to_numpy()
        labels = linked_labels([np.unique(shingle_hashes(word_hashes(t))) for t in group.text], percent)
        return pd.DataFrame({"a": ids, "b": ids[labels]})[labels < np.arange(len(ids))]

    return (
        groups.join(listed_documents(texts(docs), groups).hint("merge"), "doc_id")
        .groupBy("loose", "block", "chunk")
        .applyInPandas(link, "a long, b long")
    )


def _draw(n: Column, salt: str) -> Column:
    """A number from 0 to n - 1 by a hash of the document's id."""
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), n)


def _every(n: Column) -> Column:
    """A row for each number from 0 to n - 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))


def verified_components(docs: DataFrame, loose: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Components of the exact links within loose groups ``(node, component)`` of documents."""
    size = loose.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    members = materialize(
        loose.join(size, "component")
        .select(F.col("node").alias("doc_id"), F.col("component").alias("loose"), "blocks")
        .withColumn("block", _draw(F.col("blocks"), "block"))
    )
    large = members.where("blocks > 1")
    pivots = large.where(_draw(F.col("blocks") * (BLOCK_DOCUMENTS // PIVOTS), "pivot") == 0).select(
        "doc_id", "loose", _every(F.col("blocks")).alias("block")
    )
    first = members.select("doc_id", "loose", "block").union(pivots).withColumn("chunk", F.lit(0).cast("long"))
    links = materialize(_links(docs, first, percent))
    found = connected_components(links, "a", "b")
    if large.isEmpty():
        return found
    joined = large.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "loose", "blocks", "block", F.coalesce("component", "doc_id").alias("component")
    )
    counts = joined.groupBy("loose", "component").count()
    main = counts.groupBy("loose").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    rest = joined.join(main, "loose").where("component != main")
    chunks = rest.groupBy("loose").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("chunks"))
    everyone = large.join(chunks, "loose").select("doc_id", "loose", "block", _every(F.col("chunks")).alias("chunk"))
    others = rest.join(chunks, "loose").select(
        "doc_id", "loose", _every(F.col("blocks")).alias("block"), _draw(F.col("chunks"), "chunk").alias("chunk")
    )
    second = materialize(everyone.union(others))
    return connected_components(links.union(_links(docs, second, percent)), "a", "b")


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document that has an id.

    Documents are linked when their sets of distinct 5-word shingles have a Jaccard similarity of
    ``percent`` hundredths or more; ``component_id`` is the smallest id that links lead to.
    Documents with fewer than five words have one shingle; those without words stand alone.
    """
    sketches = materialize(document_sketches(docs))
    classes = sketches.groupBy("digest").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    classes = materialize(classes)
    banded = classes.select(F.col("first").alias("doc"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    candidates = banded.join(shared, "band").select("doc", "low").distinct()
    found = verified_components(docs, connected_components(candidates, "doc", "low"), percent)
    grouped = classes.join(found, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first").alias("component_id")
    )
    return sketches.join(grouped, "digest").select("doc_id", "n_shingles", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the smallest id of each group is kept."""
    groups = near_duplicate_groups(documents(spark, data_dir))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))

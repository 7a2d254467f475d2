"""Repeated byte strings across documents by a depth-limited radix sort of suffixes.

Only the first ``length`` bytes of a suffix matter, so suffixes are sorted no deeper, a digit at a
time from the most significant one, and those alone in their group leave. Groups that are equal to
the full depth are exactly the repeated strings.

The first digit is the smallest ``SEED_BYTES``-byte string inside the window, by a hash order.
Neighbouring windows mostly share it, so they travel as one run of text instead of ``length`` bytes
each. Runs are dealt into buckets of bounded size by this digit, in a few passes over the texts
that keep the stored shuffle small. Equal runs are merged where they are found and again in
their bucket; what is left of a bucket is sorted by its bytes.

A digit shared by a large part of all documents would fill one bucket. Such digits are found in a
sample, and their windows are dealt one by one by a hash of all their bytes. The sample decides
only where windows meet, never which are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.llm.tables import documents, texts
from cardspend.llm.words import FACTOR, mix
from cardspend.settings import materialize

REPEAT_BYTES = 50
SEED_BYTES = 20
RUN_WINDOWS = 32
CHUNK_BYTES = 1 << 21
BUCKET_TEXT_BYTES = 1 << 19
PASSES = 4
SAMPLE_DOCUMENTS = 1000
COMMON_SHARE = 0.02

# Windows ``place`` to ``place + windows`` of a document. ``place`` holds a hash of the text in its
# upper half, which tells documents of the same id apart. Runs of equal ``seed`` and ``content`` are
# equal texts.
RUN = np.dtype([("seed", "u8"), ("content", "u8"), ("doc", "i8"), ("place", "u8"), ("windows", "u1")])
BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))


def string_hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of the strings of each size that start at every byte."""
    power = {1 << bit: np.uint64(pow(int(FACTOR), 1 << bit, 1 << 64)) for bit in range(max(sizes).bit_length())}
    totals = {size: np.uint64(0) for size in sizes}
    part, done = BYTE_HASHES[data], dict.fromkeys(sizes, 0)
    for width in power:
        for size in sizes:
            if size & width:
                own = part[done[size] : done[size] + len(data) - size + 1]
                totals[size] = totals[size] * power[width] + own
                done[size] += width
        if 2 * width in power:
            part = part[:-width] * power[width] + part[width:]
    return [mix(totals[size]) for size in sizes]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def text_runs(texts: list[bytes], length: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of the windows of all texts, with the text and the place in their concatenation of each."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return np.zeros(0, RUN), np.zeros(0, np.int64), np.zeros(0, np.int64)
    seeds, windows = string_hashes(data, (SEED_BYTES, length))
    seeds = _smallest(seeds, length - SEED_BYTES + 1)
    firsts = np.cumsum(sizes) - sizes
    lasts = firsts + np.maximum(sizes - length + 1, 0)
    cuts = np.concatenate([np.flatnonzero(seeds[1:] != seeds[:-1]) + 1, firsts, lasts])
    cuts = np.unique(np.append(cuts[cuts < len(seeds)], [0, len(seeds)]))
    start, count = cuts[:-1], np.diff(cuts)
    owner = np.searchsorted(firsts, start, side="right") - 1
    inside = start < lasts[owner]
    start, count, owner = start[inside], count[inside], owner[inside]

    one_by_one = np.isin(seeds[start], common)
    step = np.where(one_by_one, 1, RUN_WINDOWS)
    parts = -(-count // step)
    run = np.repeat(np.arange(len(start)), parts)
    skipped = (np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts)) * step[run]
    runs = np.zeros(len(run), RUN)
    start = start[run] + skipped
    runs["windows"] = np.minimum(step[run], count[run] - skipped)
    runs["seed"] = np.where(one_by_one[run], windows[start], seeds[start])
    ends = mix(windows[start] * FACTOR + windows[start + runs["windows"] - 1])
    runs["content"] = mix(ends + runs["windows"])  # periodic texts of different length have equal ends
    runs["place"] = start - firsts[owner[run]]
    return runs, owner[run], start


def merge_equal(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the run of smallest document for each content, and of those it makes repeats.

    Equal runs of the same document are all kept.
    """
    order = np.lexsort((runs["doc"], runs["content"], runs["seed"]))
    own = runs[order]
    new = np.ones(len(own), bool)
    new[1:] = (own["content"][1:] != own["content"][:-1]) | (own["seed"][1:] != own["seed"][:-1])
    first = own["doc"][np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))]
    return order[own["doc"] == first], order[own["doc"] != first]


def _shared(groups: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted groups: whether each row's group has several documents, and the smallest one."""
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    sizes = np.diff(np.append(starts, len(groups)))
    low, high = np.minimum.reduceat(docs, starts), np.maximum.reduceat(docs, starts)
    return np.repeat(low < high, sizes), np.repeat(low, sizes)


def repeated_windows(runs: np.ndarray, data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs and offsets in them of the windows that a smaller document has too, by radix sort.

    The text of run ``i`` begins at ``data[starts[i]]``.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(runs):
        return none
    order = np.argsort(runs["seed"], kind="stable")
    order = order[_shared(runs["seed"][order], runs["doc"][order])[0]]
    windows = runs["windows"][order].astype(np.int64)
    run = np.repeat(order, windows)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    group, doc = runs["seed"][run], runs["doc"][run]
    for depth in [*range(0, length - 8, 8), length - 8]:
        if not len(run):
            return none
        place = starts[run] + offset + depth
        digit = np.zeros(len(run), np.uint64)
        for i in range(8):
            digit = (digit << np.uint64(8)) | data[place + i]
        order = np.lexsort((digit, group))
        run, offset, doc, group, digit = (x[order] for x in (run, offset, doc, group, digit))
        group = np.cumsum(np.append(True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])))
        several, low = _shared(group, doc)
        run, offset, doc, group, low = (x[several] for x in (run, offset, doc, group, low))
    return run[doc > low], offset[doc > low]


def _by_document(doc: np.ndarray, place: np.ndarray, windows: np.ndarray) -> pd.DataFrame:
    """One row per document with its repeated windows, as pairs of place and number."""
    order = np.argsort(doc, kind="stable")
    doc = doc[order]
    pairs = np.stack([place[order], windows[order].astype(np.uint64)], axis=1)
    starts = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])) if len(doc) else []
    return pd.DataFrame(
        {"doc_id": doc[starts] if len(doc) else [], "found": [p.tobytes() for p in np.split(pairs, starts[1:])] if len(doc) else []}
    )


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``data`` laid end to end."""
    before = np.cumsum(sizes) - sizes
    return data[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def _text_hash(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=4).digest())


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Ids and texts in UTF-8, about ``CHUNK_BYTES`` at a time."""
    ids, found, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.doc_id, batch.text):
            ids.append(doc_id)
            found.append(text.encode("utf-8", "replace"))
            size += len(found[-1])
            if size >= CHUNK_BYTES:
                yield ids, found
                ids, found, size = [], [], 0
    if ids:
        yield ids, found


def common_seeds(docs: DataFrame, count: int, length: int) -> np.ndarray:
    """First digits that many of about ``SAMPLE_DOCUMENTS`` documents hold."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(count, 1))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("seeds")), F.lit(1_000_000)) < share * 1_000_000)

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, chunk in _chunks(batches):
            runs, owner, _ = text_runs(chunk, length, np.zeros(0, np.uint64))
            held = np.unique(np.stack([owner.astype(np.uint64), runs["seed"]]), axis=1)[1]
            names, n = np.unique(held, return_counts=True)
            yield pd.DataFrame({"seed": names.view(np.int64), "n": n})

    least = max(3, COMMON_SHARE * min(count, SAMPLE_DOCUMENTS))
    found = drawn.mapInPandas(seeds, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= least).toPandas().seed.to_numpy(np.int64).view(np.uint64)


def _sorted_pass(docs: DataFrame, number: int, buckets: int, length: int, common: np.ndarray) -> DataFrame:
    """``doc_id, found``: the repeated windows whose first digit falls into this pass."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, chunk in _chunks(batches):
            runs, owner, start = text_runs(chunk, length, shared.value)
            own = np.flatnonzero(mix(runs["seed"]) % np.uint64(PASSES) == number)
            runs, owner, start = runs[own], owner[own], start[own]
            if not len(runs):
                continue
            hashes = np.array([_text_hash(t) for t in chunk], np.uint64)
            runs["doc"] = np.array(ids, np.int64)[owner]
            runs["place"] |= hashes[owner] << np.uint64(32)
            kept, repeats = merge_equal(runs)
            out = _by_document(*(runs[repeats][c] for c in ("doc", "place", "windows")))
            # Finished rows travel along, spread over buckets of their own.
            yield out.assign(bucket=-1 - out.doc_id.astype("int64") % buckets, runs=None, text=None)
            bucket = (mix(runs["seed"][kept]) // np.uint64(PASSES) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            kept, bucket = kept[order], bucket[order]
            data = np.frombuffer(b"".join(chunk), np.uint8)
            sizes = runs["windows"][kept].astype(np.int64) + length - 1
            text, ends = _gather(data, start[kept], sizes), np.append(0, np.cumsum(sizes))
            cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            spans = list(zip(cuts, np.append(cuts[1:], len(kept))))
            yield pd.DataFrame(
                {
                    "doc_id": None,
                    "found": None,
                    "bucket": bucket[cuts],
                    "runs": [runs[kept[a:b]].tobytes() for a, b in spans],
                    "text": [text[ends[a] : ends[b]].tobytes() for a, b in spans],
                }
            )

    def sort(bucket: pd.DataFrame) -> pd.DataFrame:
        if bucket.runs.isna().all():
            return bucket[["doc_id", "found"]]
        runs = np.frombuffer(b"".join(bucket.runs), RUN)
        data = np.frombuffer(b"".join(bucket.text), np.uint8)
        sizes = runs["windows"].astype(np.int64) + length - 1
        kept, repeats = merge_equal(runs)
        run, offset = repeated_windows(runs[kept], data, (np.cumsum(sizes) - sizes)[kept], length)
        again = runs[kept[run]]
        return _by_document(
            np.append(runs["doc"][repeats], again["doc"]),
            np.append(runs["place"][repeats], again["place"] + offset.astype(np.uint64)),
            np.append(runs["windows"][repeats], np.ones(len(run), np.uint8)),
        )

    dealt = docs.mapInPandas(deal, "doc_id long, found binary, bucket long, runs binary, text binary")
    return dealt.groupBy("bucket").applyInPandas(sort, "doc_id long, found binary")


def _spans(found: list[bytes], text: bytes, length: int) -> np.ndarray:
    """Begins and ends of the bytes that the windows found in this text cover, merged where they meet."""
    pairs = np.frombuffer(b"".join(found), np.uint64).reshape(-1, 2)
    pairs = pairs[pairs[:, 0] >> np.uint64(32) == _text_hash(text)].astype(np.int64) & 0xFFFFFFFF
    if not len(pairs):
        return np.zeros((0, 2), np.int64)
    pairs = pairs[np.argsort(pairs[:, 0])]
    ends = np.maximum.accumulate(pairs.sum(1) + length - 1)
    new = np.append(True, pairs[1:, 0] > ends[:-1])
    return np.stack([pairs[new, 0], ends[np.append(new[1:], True)]], axis=1)


def repeated_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``doc_id``, ``text`` and ``spans``, the byte ranges that repeat from documents of smaller id.

    Texts count as UTF-8. A byte belongs to a span when it lies in a string of ``length`` bytes
    that a document of smaller id holds anywhere. Spans ``(start, end)`` are sorted and apart.
    Every row that has an id is returned; null texts are empty. Rows that share an id never
    repeat from each other. ``length`` must be at least 28.
    """
    docs = texts(docs)
    count, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    buckets = -(-(size or 1) // (BUCKET_TEXT_BYTES * PASSES))
    common = common_seeds(docs, count, length)
    passes = [materialize(_sorted_pass(docs, n, buckets, length, common)) for n in range(PASSES)]
    found = reduce(DataFrame.union, passes).groupBy("doc_id").agg(F.collect_list("found").alias("found"))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [
                [] if f is None else [{"start": a, "end": b} for a, b in _spans(list(f), t.encode("utf-8", "replace"), length).tolist()]
                for f, t in zip(batch.found, batch.text)
            ]
            yield pd.DataFrame({"doc_id": batch.doc_id, "text": batch.text, "spans": spans})

    joined = docs.join(found, "doc_id", "left")
    return joined.mapInPandas(merge, "doc_id long, text string, spans array<struct<start:long,end:long>>")


def without_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """:func:`repeated_spans` with ``kept``, the remaining bytes of each text."""
    raw = F.col("text").cast("binary")
    gaps = F.transform(
        F.sequence(F.lit(0), F.size("spans")),
        lambda i: F.struct(
            F.when(i == 0, 0).otherwise(F.get("spans", i - 1)["end"]).alias("start"),
            F.coalesce(F.get("spans", i)["start"], F.octet_length("text")).alias("end"),
        ),
    )
    pieces = F.transform(gaps, lambda g: F.hex(F.substring(raw, g["start"] + 1, g["end"] - g["start"])))
    return repeated_spans(docs, length).withColumn("kept", F.unhex(F.array_join(pieces, "")))


def deduplicated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document, what repeats in it, and a checksum of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(documents(spark, data_dir)).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )

"""Removal of lines that documents share in the same order.

Shared lines lead to overlapping documents. The lines of both are aligned by patience diff, and
each aligned block is deleted from the later document (the one of larger id), so the first holder
of a passage keeps it.

Documents are paired through the shortest runs of lines that are long enough to be deleted. Each run
first pairs its document with the first holder of the run. A run that this leaves in place, because
the two have their lines in another order, is tried with the next earlier holders, each time with
more of them, until one aligns or none is left. Few runs need this, so a line in a million documents
makes about a million pairs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cardspend.llm.tables import documents, texts
from cardspend.operators.ranking import top_k_per_group
from cardspend.settings import materialize

MORE_HOLDERS = 4  # times as many holders tried in each further round
MIN_BLOCK_WORDS = 5


def _rising(places: Sequence[int]) -> list[int]:
    """Indices of a longest rising subsequence."""
    ends, tops, back = [], [], []
    for i, place in enumerate(places):
        k = bisect_left(tops, place)
        back.append(ends[k - 1] if k else -1)
        if k == len(tops):
            tops.append(place)
            ends.append(i)
        else:
            tops[k], ends[k] = place, i
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(i)
        i = back[i]
    return out[::-1]


def longest_matches(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence, by rows of bits."""
    places: dict[int, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows = [full]
    for x in a:
        same = rows[-1] & places.get(x, 0)
        rows.append(((rows[-1] + same) | (rows[-1] - same)) & full)
    # A bit is 0 where one more element of b adds a match to those of the row's part of a.
    matches, i, j = [], len(a), len(b)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif rows[i - 1] >> (j - 1) & 1:
            i, j = i - 1, j - 1
            matches.append((i, j))
        else:
            i -= 1
    return matches[::-1]


def patience_matches(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of equal elements of ``a`` and ``b``, rising in both.

    Equal ends are matched first. Between them, elements that occur once on each side anchor the
    alignment, and the stretches between anchors are aligned in the same way. A stretch without
    anchors is aligned by a longest common subsequence.
    """
    matches, open_ranges = [], [(0, len(a), 0, len(b))]
    while open_ranges:
        i, i_end, j, j_end = open_ranges.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {x: k for k, x in enumerate(b[j:j_end], j) if in_b[x] == 1}
        anchors = [(k, place[x]) for k, x in enumerate(a[i:i_end], i) if in_a[x] == 1 and x in place]
        anchors = [anchors[k] for k in _rising([y for _, y in anchors])]
        for x, y in anchors:
            open_ranges.append((i, x, j, y))
            matches.append((x, y))
            i, j = x + 1, y + 1
        if anchors:
            open_ranges.append((i, i_end, j, j_end))
        elif in_a.keys() & in_b.keys():
            matches += [(i + x, j + y) for x, y in longest_matches(a[i:i_end], b[j:j_end])]
    return sorted(matches)


def common_blocks(a: Sequence[int], b: Sequence[int], words: Sequence[int], least: int) -> list[int]:
    """Positions in ``a`` of aligned blocks that have at least ``least`` words."""
    out, block, total, last = [], [], 0, None
    for i, j in [*patience_matches(a, b), (-1, -1)]:
        if last != (i - 1, j - 1) or i < 0:
            out += block if total >= least else []
            block, total = [], 0
        block.append(i)
        total += words[i]
        last = (i, j)
    return out


def line_runs(lines: np.ndarray, words: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Hash, first place and end of the shortest runs of at least ``least`` words from or to each line.

    Every block of so many words consists of such runs. None begins or ends with an empty line.
    """
    total = np.append(0, np.cumsum(words))
    own = np.flatnonzero(words)
    ends = np.searchsorted(total, total[own] + least)
    starts = np.searchsorted(total, total[own + 1] - least, side="right") - 1
    runs = {*zip(own.tolist(), ends.tolist()), *zip(starts.tolist(), (own + 1).tolist())}
    data = np.ascontiguousarray(lines, np.int64)
    return [(xxh3_64_intdigest(data[i:j]) - (1 << 63), i, j) for i, j in runs if 0 <= i and j <= len(lines)]


def repeated_lines(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``doc_id`` and ``lines``, the places (from 0) of lines repeated from earlier documents.

    Only documents with such lines are returned. Lines are compared without outer spaces.
    """
    line = F.split("text", "\n")
    lines = materialize(
        texts(docs).select(
            "doc_id",
            F.transform(line, lambda x: F.xxhash64(F.trim(x))).alias("hashes"),
            F.transform(line, lambda x: F.size(F.split(F.trim(x), " ")) * (F.trim(x) != "").cast("int")).alias("words"),
        )
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = zip(batch.doc_id, batch.hashes, batch.words)
            rows = [(i, *run) for i, own, words in columns for run in line_runs(own, words, max(min_words, 1))]
            yield pd.DataFrame(rows, columns=["doc_id", "run", "start", "end"])

    runs = lines.mapInPandas(cut, "doc_id long, run long, start int, end int")
    shared = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    held = materialize(runs.join(shared.where("first < last").drop("last"), "run"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = (batch[c] for c in ("hashes", "other_hashes", "words"))
            found = [common_blocks(a.tolist(), b.tolist(), w.tolist(), min_words) for a, b, w in zip(*columns)]
            yield pd.DataFrame({"doc_id": batch.doc_id, "lines": found})

    others = lines.select(F.col("doc_id").alias("other"), F.col("hashes").alias("other_hashes"))

    def aligned(pairs: DataFrame) -> DataFrame:
        both = pairs.select("doc_id", "other").distinct().join(lines, "doc_id").join(others, "other")
        found = both.select("doc_id", "hashes", "other_hashes", "words").mapInPandas(align, "doc_id long, lines array<int>")
        return materialize(found.where(F.size("lines") > 0))

    def by_document(found: DataFrame) -> DataFrame:
        places = F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines"))))
        return found.groupBy("doc_id").agg(places.alias("lines"))

    def left_in_place(runs: DataFrame, found: DataFrame) -> DataFrame:
        left = F.exists(F.sequence("start", F.col("end") - 1), lambda i: ~F.array_contains("lines", i))
        runs = runs.select("doc_id", "run", "start", "end").join(by_document(found), "doc_id", "left")
        return materialize(runs.where(F.col("lines").isNull() | left).drop("lines"))

    later = held.where("first < doc_id")
    found = aligned(later.withColumnRenamed("first", "other"))
    left, tried = left_in_place(later, found), 1
    while not left.isEmpty():
        last = left.groupBy("run").agg(F.max("doc_id").alias("last"))
        holders = held.join(last, "run").where("doc_id < last").select("run", F.col("doc_id").alias("other")).distinct()
        most = MORE_HOLDERS * tried
        holders = top_k_per_group(holders, ["run"], [F.col("other")], most).where(F.col("rank") > tried)
        pairs = materialize(left.join(holders, "run").where("other < doc_id"))
        found = found.union(aligned(pairs))
        left, tried = left_in_place(pairs.where(F.col("rank") == most), found), most
    return by_document(found)


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and ``deleted_lines``, their places.

    All documents stay, even those left without text. Columns of the input named
    ``deleted_lines`` are replaced; documents without an id or text are unchanged.
    """
    kept = [c for c in docs.columns if c.lower() != "deleted_lines"]
    found = repeated_lines(docs, min_words).select(
        F.col("doc_id").alias("_document"), F.col("lines").alias("deleted_lines")
    )
    line = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(line) - 1), "deleted_lines")
    edited = F.array_join(F.transform(left, lambda i: F.get(line, i)), "\n")
    text = F.when(F.col("deleted_lines").isNull(), F.col("text")).otherwise(edited)
    return (
        docs.select(*kept)
        .join(found, F.col("doc_id") == F.col("_document"), "left")
        .withColumn("text", text)
        .select(*kept, F.coalesce("deleted_lines", F.array().cast("array<int>")).alias("deleted_lines"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that it repeats from earlier documents."""
    return without_repeated_lines(documents(spark, data_dir)).select("doc_id", "deleted_lines", "text")

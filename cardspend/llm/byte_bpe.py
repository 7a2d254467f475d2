"""Byte-level BPE: texts to token ids and back.

A text is cut into words by a split pattern. Each word starts as single bytes, and the neighbouring
pieces whose union has the lowest rank merge until no union has one. Words repeat, so each process
keeps the ids of those it has seen. Decoding joins the byte strings of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.llm.tables import documents, in_parts, texts

# The split pattern that the ranks were made for.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_WORDS = 400_000
LONG_WORD = 200
NO_RANK = 1 << 32


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: the neighbours of lowest rank merge first, the leftmost of equal ones."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return merge_long(word, ranks)
    pieces = [word[i : i + 1] for i in range(len(word))]
    merged = [ranks.get(a + b, NO_RANK) for a, b in zip(pieces, pieces[1:])]
    while merged and (lowest := min(merged)) < NO_RANK:
        i = merged.index(lowest)
        pieces[i] += pieces.pop(i + 1)
        del merged[i]
        if i:
            merged[i - 1] = ranks.get(pieces[i - 1] + pieces[i], NO_RANK)
        if i < len(merged):
            merged[i] = ranks.get(pieces[i] + pieces[i + 1], NO_RANK)
    return [ranks[piece] for piece in pieces]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges from a heap of ``(rank, start, end)``, in time that grows with n log n."""
    n = len(word)
    ends = list(range(1, n + 1))  # where the piece from each start ends; n for starts merged away
    before = list(range(-1, n - 1))
    merges = [(ranks[word[i : i + 2]], i, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
    heapify(merges)
    while merges:
        _, start, end = heappop(merges)
        middle = ends[start]
        if middle == n or ends[middle] != end:
            continue  # one of the two pieces has merged with another since
        ends[start], ends[middle] = end, n
        if end < n:
            before[end] = start
            rank = ranks.get(word[start : ends[end]])
            if rank is not None:
                heappush(merges, (rank, start, ends[end]))
        if start:
            rank = ranks.get(word[before[start] : end])
            if rank is not None:
                heappush(merges, (rank, before[start], end))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return ids


class WordIds(dict):
    """Ids of each word as little-endian 32-bit bytes, worked out when first asked for.

    When ``KEPT_WORDS`` are held, they become the old words. Old words that are asked for again
    come back, the others go at the next change, so that common words stay.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.old: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        data = self.old.get(word)
        if data is None:
            data = np.array(merge_bytes(word.encode(), self.ranks), "<u4").tobytes()
        if len(self) >= KEPT_WORDS:
            self.old = dict(self)
            self.clear()
        self[word] = data
        return data


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from lines of a Base64 byte string and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The words known to this process; Python workers serve many tasks and keep them."""
    return WordIds(read_ranks(path))


def encode_texts(docs: DataFrame, ranks: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids``, the text's token ids as little-endian 32-bit bytes.

    ``ranks`` is the path of the rank file. Strings of special tokens are ordinary text. Null and
    empty texts have no ids. Documents without an id are left out; repeated ones each give a row.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, words = word_ids(ranks), regex.compile(pattern)
        for batch in in_parts(batches):
            ids = [b"".join(map(known.__getitem__, words.findall(text))) for text in batch.text]
            yield pd.DataFrame({"doc_id": batch.doc_id, "ids": ids})

    return texts(docs).mapInPandas(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the ids stand for. Null ids give null."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = {rank: piece for piece, rank in read_ranks(ranks).items()}
        for batch in in_parts(batches):
            decoded = [
                None if ids is None else b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                for ids in batch.ids
            ]
            yield batch.assign(decoded=decoded)

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, ids binary, decoded binary")


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of the text they decode to."""
    ranks = default_ranks()
    return decode_ids(encode_texts(documents(spark, data_dir), ranks), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

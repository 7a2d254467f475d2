"""Packing of tokenized documents into training sequences by cutting-stock column generation.

Documents are cut into full sequences and one remainder each. Remainders are grouped into length
classes, and a linear program over packing patterns finds how many sequences of each pattern hold
them all with the fewest sequences. Its columns come from a knapsack problem priced by the
program's dual values. The patterns are rounded to whole sequences, and the ranked pieces of each
class take their places in them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import digits, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardspend.llm.tables import documents, in_parts, texts
from cardspend.settings import materialize

SEQUENCE_TOKENS = 2048
CLASS_WIDTH = 16
END_OF_DOCUMENT = 1
CACHED_WORDS = 500_000
LEARNED_BYTES = 4_000_000


class PieceTokens(dict):
    """Token ids of each piece of a word as little-endian 32-bit bytes, worked out once."""

    def __init__(self, model):
        super().__init__()
        self.model = model

    def __missing__(self, piece: str) -> bytes:
        self[piece] = data = np.array([token.id for token in self.model.tokenize(piece)], "<u4").tobytes()
        return data


class WordTokens:
    """Token ids of each word, worked out once.

    For tokenizers whose words end at white space, so that a text's ids are its words' ids in turn.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.words: dict[str, bytes] = {"": b""}
        self.old: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}
        self.tails: dict[str, bytes | None] = {}
        self.pieces = PieceTokens(self.tokenizer.model)
        self.folds_case = self.tokenizer.normalizer.normalize_str("A") == "a"
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.ends_piece = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_piece[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _learn_stems(self, stems: list[str]) -> None:
        """Take up words of letters alone, encoded in one call.

        Each ends with its piece, whose last token the vocabulary marks. Nothing is taken up where the
        tokenizer cuts the words otherwise.
        """
        if stems:
            (encoded,) = self.tokenizer.encode_batch_fast([" ".join(stems)], add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4")
            ends = np.flatnonzero(self.ends_piece[ids]) + 1
            if len(ends) == len(stems) and ends[-1] == len(ids):
                data, bounds = ids.tobytes(), [0, *(4 * ends).tolist()]
                self.stems.update(zip(stems, map(data.__getitem__, map(slice, bounds, bounds[1:]))))

    def _tail(self, tail: str) -> bytes | None:
        """Ids of the punctuation and digits after a word's letters, if the tokenizer cuts them off."""
        if tail not in self.tails:
            t = self.tokenizer
            first, *others = t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str("a" + tail))
            ids = np.array([token.id for piece, _ in others for token in t.model.tokenize(piece)], "<u4")
            self.tails[tail] = ids.tobytes() if first[1] == (0, 1) else None
        return self.tails[tail]

    def _learn(self, words: list[str]) -> None:
        """Take up new words. Most are letters with some punctuation after them, and share the letters' ids.

        The others are normalized and cut into pieces in one call, with spaces between.
        """
        t = self.tokenizer
        if self.old:
            known = list(map(self.old.get, words))
            self.words.update((word, data) for word, data in zip(words, known) if data is not None)
            words = [word for word, data in zip(words, known) if data is None]
        line = " ".join(words)
        if not any(a in line for a in self.added):
            # Python alone writes a sigma at the end of a word in another way.
            folded = line.lower().split(" ") if words and self.folds_case and "\u03a3" not in line else words
            stems = [text.rstrip(punctuation + digits) for text in folded]
            self._learn_stems([stem for stem in set(stems).difference(self.stems) if stem.isalpha()])
            others = []
            for word, whole, stem in zip(words, folded, stems):
                data = self.stems.get(stem)
                if data is not None and len(stem) < len(whole):
                    tail = self._tail(whole[len(stem) :])
                    data = None if tail is None else data + tail
                if data is None:
                    others.append(word)
                else:
                    self.words[word] = data
            words = others
        line = " ".join(words)
        if len(line.split()) != len(words) or any(a in line for a in self.added):
            # Words with other kinds of white space, or with an added token, go one by one.
            odd = {word for word in words if word.split() != [word] or any(a in word for a in self.added)}
            for word in odd:
                self.words[word] = np.array(t.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
            words = [word for word in words if word not in odd]
            line = " ".join(words)
        line = t.normalizer.normalize_str(line)
        ends = np.cumsum([len(text) + 1 for text in line.split(" ")])
        pieces = t.pre_tokenizer.pre_tokenize_str(line)
        owner = np.searchsorted(ends, [start for _, (start, _) in pieces], side="right")
        data = [self.pieces[piece] for piece, _ in pieces]
        bounds = np.searchsorted(owner, np.arange(len(words) + 1)).tolist()
        self.words.update((word, b"".join(data[i:j])) for word, i, j in zip(words, bounds, bounds[1:]))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each whole text and the end-of-document id; the words of many texts are looked up together."""
        waiting, size = [], 0
        for i, text in enumerate(texts, 1):
            waiting.append((text or "").encode("utf-8", "replace"))
            size += len(waiting[-1])
            if size >= LEARNED_BYTES or i == len(texts):
                yield from self._encode(waiting)
                waiting, size = [], 0

    def _encode(self, texts: list[bytes]) -> Iterator[bytes]:
        if len(self.words) > CACHED_WORDS:  # common words soon come back from the old ones
            self.old, self.words, self.pieces = self.words, {"": b""}, PieceTokens(self.tokenizer.model)
            self.tails = {}
        if len(self.stems) > CACHED_WORDS:
            self.stems = {}
        # White space at either end of a text gives an empty word, which has no ids.
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        coded = split.values.dictionary_encode()
        distinct, which = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        data = list(map(self.words.get, distinct))
        new = [i for i, ids in enumerate(data) if ids is None]
        self._learn([distinct[i] for i in new])
        for i in new:
            data[i] = self.words[distinct[i]]
        sizes = np.fromiter(map(len, data), np.int64, len(data)) // 4
        firsts, each = np.cumsum(sizes) - sizes, sizes[which]
        ends = np.append(0, np.cumsum(each))
        places = np.repeat(firsts[which] - ends[:-1], each) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(data), "<u4")[places].tobytes()
        bounds = (4 * ends[split.offsets.to_numpy()]).tolist()
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for start, stop in zip(bounds, bounds[1:]):
            yield ids[start:stop] + end


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """The words known to this process; Python workers serve many tasks and keep them."""
    # Tasks already keep every core busy, so the tokenizer starts no threads of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokens(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Cut every document's tokens into pieces of ``length`` and one remainder.

    Gives ``doc_id, start, length, ids_crc32, doc_tokens`` and the piece's length class with its
    rank among the pieces of that class in the same task. ``keep_ids`` adds ``ids``, the piece's
    token ids as little-endian 32-bit bytes. Null texts are empty and give the end id alone.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokens(tokenizer)
        part = TaskContext.get().partitionId()
        ranks = np.zeros(-(-length // CLASS_WIDTH) + 1, np.int64)
        for batch in in_parts(batches):
            rows = []
            for doc_id, data in zip(batch.doc_id, words.encode(batch.text.tolist())):
                for start in range(0, len(data), 4 * length):
                    piece = data[start : start + 4 * length]
                    size = len(piece) // 4
                    kind = -(-size // CLASS_WIDTH)
                    row = (doc_id, start // 4, size, zlib.crc32(piece), len(data) // 4, kind, part, ranks[kind])
                    rows.append(row + (piece,) if keep_ids else row)
                    ranks[kind] += 1
            yield pd.DataFrame(rows, columns=names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, kind long, part long, rank long"
    schema += ", ids binary" if keep_ids else ""
    names = [x.split()[0] for x in schema.split(", ")]
    return texts(docs).mapInPandas(cut, schema)


def _best_pattern(value: np.ndarray, size: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Knapsack: the most valuable multiset of classes that fits, and its value."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = size <= room
        worth = np.where(fits, value + best[np.where(fits, room - size, 0)], 0)
        k = int(worth.argmax()) if len(worth) else 0
        if worth[k] > best[room - 1] + 1e-12:
            best[room], choice[room] = worth[k], k
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(size), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= size[choice[room]]
    return best[capacity], pattern


def packing_patterns(
    size: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 2e-3
) -> list[tuple[np.ndarray, int]]:
    """Patterns and their numbers of sequences that together hold ``demand[i]`` pieces of ``size[i]``.

    The linear program is solved by the revised simplex method from one-class patterns, until at
    most the share ``gap`` of the sequences could still be saved. Rounding down leaves few pieces,
    which go largest first into the fullest sequence with room.
    """
    m = len(size)
    columns = np.diag(capacity // size).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    # Small distinct additions keep the method from circling among equal solutions.
    amount = inverse @ (demand + 1e-6 * np.arange(1, m + 1))
    least = size @ demand / capacity
    while amount.sum() > (1 + gap) * least:
        value, pattern = _best_pattern(inverse.sum(0), size, capacity)
        if value <= 1 + gap:
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, amount / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        amount -= ratio[out] * step
        amount[out] = ratio[out]
        columns[:, out] = pattern
        inverse[out] /= step[out]
        step[out] = 0
        inverse -= np.outer(step, inverse[out])
    plan, left = [], demand.astype(np.int64).copy()
    for k in np.argsort(-amount):
        pattern = columns[:, k].astype(np.int64)
        used = pattern > 0
        count = min(int(amount[k] + 1e-6), int((left[used] // pattern[used]).min()))
        if count > 0:
            plan.append((pattern, count))
            left -= count * pattern
    room, open_patterns = [], []
    for k in np.argsort(-size):
        for _ in range(left[k]):
            fitting = [i for i, r in enumerate(room) if r >= size[k]]
            i = min(fitting, key=room.__getitem__, default=len(room))
            if i == len(room):
                room.append(capacity)
                open_patterns.append(np.zeros(m, np.int64))
            room[i] -= size[k]
            open_patterns[i][k] += 1
    return plan + [(p, 1) for p in open_patterns]


def _places(kinds: np.ndarray, plan: list[tuple[np.ndarray, int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each class, runs of ranks: last rank + 1, pieces a sequence, first sequence, first slot."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {int(k): [] for k in kinds}
    sequence = 0
    for pattern, count in plan:
        slot = 0
        for k in np.flatnonzero(pattern):
            own = runs[int(kinds[k])]
            own.append(((own[-1][0] if own else 0) + count * int(pattern[k]), int(pattern[k]), sequence, slot))
            slot += int(pattern[k])
        sequence += count
    return {k: tuple(np.array(x, np.int64) for x in zip(*own)) for k, own in runs.items()}


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece of :func:`token_pieces` its ``sequence_id`` and ``offset`` in the sequence.

    ``pieces`` must be stored, not recomputed. Sequence numbers start at 0 without gaps.
    """
    counts = pieces.groupBy("kind", "part").agg((F.max("rank") + 1).alias("n"))
    before = Window.partitionBy("kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("kind", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    demand = counts.groupBy("kind").agg(F.sum("n").alias("n")).orderBy("kind").toPandas()
    kinds = demand.kind.to_numpy(np.int64)
    plan = packing_patterns(kinds, demand.n.to_numpy(np.int64), length // CLASS_WIDTH) if len(kinds) else []
    runs = _places(kinds, plan)

    @F.pandas_udf("struct<sequence_id:long, slot:long>")
    def place(kind: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(kind), 2), np.int64)
        for k in kind.unique():
            rows = np.flatnonzero(kind == k)
            ends, each, sequence, slot = runs[int(k)]
            r = rank.to_numpy()[rows]
            run = np.searchsorted(ends, r, side="right")
            r = r - np.where(run > 0, ends[run - 1], 0)
            out[rows, 0] = sequence[run] + r // each[run]
            out[rows, 1] = slot[run] + r % each[run]
        return pd.DataFrame(out, columns=["sequence_id", "slot"])

    filled = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    kept = [c for c in pieces.columns if c not in ("kind", "part", "rank")]
    return (
        pieces.join(firsts, ["kind", "part"])
        .withColumn("place", place("kind", F.col("rank") + F.col("first")))
        .select(*kept, "place.sequence_id", "place.slot")
        .select(*kept, "sequence_id", F.coalesce(F.sum("length").over(filled), F.lit(0)).alias("offset"))
    )


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences; one row per piece."""
    return pack_pieces(materialize(token_pieces(docs, tokenizer or default_tokenizer(), keep_ids=keep_ids)))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return pack_documents(documents(spark, data_dir))

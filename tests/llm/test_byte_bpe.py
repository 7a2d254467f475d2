"""Byte-level BPE against a library encoder and an exact round trip."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd
import pytest
import tiktoken

from cardspend.llm import byte_bpe, packing

SCHEMA = "doc_id long, text string, ids string, decoded int"


def library():
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    return tiktoken.Encoding("own", pat_str=byte_bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_texts_get_the_library_ids_and_decode_to_themselves(spark):
    # Made up for the test: odd spaces, other scripts, a special token's name and very long words.
    texts = [
        None, "", " ", "\n\n  It's we'll  DON'T\t 　x ", "<|endoftext|> 12345 ²³ Ⅷ", "a" * 5000,
        "é" * 700 + "😀👍🏽", "日本語のテキスト、句読点。", "\x00\x01\x7f\u0085", "naïve café " * 3000,
    ]
    rows = [(i, t, "other", 1) for i, t in enumerate([*texts, *texts])] + [(None, "no id", None, None)]
    ranks = byte_bpe.default_ranks()
    encoded = byte_bpe.encode_texts(spark.createDataFrame(rows, SCHEMA), ranks)
    found = {r.doc_id: r for r in byte_bpe.decode_ids(encoded, ranks).collect()}
    assert set(found) == set(range(len(rows) - 1))
    for i, text, *_ in rows[:-1]:
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library().encode_ordinary(text or "")
        assert bytes(found[i].decoded).decode() == (text or "")
    assert byte_bpe.encode_texts(spark.createDataFrame([], SCHEMA), ranks).count() == 0


def test_random_words_merge_like_the_library():
    draw, encoder = random.Random(4), library()
    for _ in range(3000):
        word = "".join(draw.choices("abcdeiounstrléñ", k=draw.randint(1, 60)))
        expected = encoder.encode_ordinary(word)
        assert byte_bpe.merge_bytes(word.encode(), encoder._mergeable_ranks) == expected
        assert byte_bpe.merge_long(word.encode(), encoder._mergeable_ranks) == expected


def test_known_words_stay_bounded(monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_WORDS", 10)
    known = byte_bpe.WordIds(byte_bpe.read_ranks(byte_bpe.default_ranks()))
    expected = known["common"]
    for i in range(100):
        assert known[f"word{i}"] and known["common"] == expected
    assert len(known) <= 10 and len(known.old) <= 10


def test_every_document_of_a_folder_is_digested(spark, sf0001):
    found = {r.doc_id: r for r in byte_bpe.document_tokens(spark, sf0001).collect()}
    encoder = library()
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        ids = np.array(encoder.encode_ordinary(r.text or ""), "<u4")
        assert found.pop(r.doc_id)[1:] == (
            len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((r.text or "").encode()).hexdigest()
        )
    assert not found


class OneTask:
    """Stands for a table whose rows all reach one task in one batch."""

    def __init__(self, batch):
        self.batch = batch

    def select(self, *columns):
        return self

    def mapInPandas(self, function, schema):
        return list(function(iter([self.batch])))


@pytest.mark.parametrize("module", [byte_bpe, packing])
def test_tasks_make_few_rows_at_once(monkeypatch, module):
    monkeypatch.setattr(module, "texts", lambda docs: docs)
    monkeypatch.setattr("pyspark.TaskContext.get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    batch = pd.DataFrame({"doc_id": range(2500), "text": "some words"})
    if module is packing:
        found = packing.token_pieces(OneTask(batch), packing.default_tokenizer())
    else:
        found = byte_bpe.encode_texts(OneTask(batch), byte_bpe.default_ranks())
        decoded = byte_bpe.decode_ids(OneTask(pd.concat(found)), byte_bpe.default_ranks())
        assert max(map(len, decoded)) <= 1000 and set(pd.concat(decoded).decoded) == {b"some words"}
    assert max(map(len, found)) <= 1000 and list(pd.concat(found).doc_id) == list(range(2500))

"""Corpus operators against brute-force versions, round trips and held-out accuracy, on small rows."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from cardspend.llm import decontamination, linededup, neardup, packing, quality, repeats, sharding, topk, toxicity
from cardspend.llm.words import shingle_hashes, word_hashes

SCHEMA = "doc_id long, text string, lang string, shard string"
random.seed(5)
WORDS = ["".join(random.choices("abcdefghij", k=random.randint(2, 7))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(random.choices(WORDS, k=n))


PASSAGE = prose(70)
BASE = prose(150)
NEAR = " ".join(w if i != 75 else "changed" for i, w in enumerate(BASE.split()))
# Made up for the tests: copies, near copies, a shared passage, and null, empty, short and long texts.
ROWS = [
    (1, BASE, "en", "x"),
    (2, NEAR, None, None),
    (3, BASE, "en", None),
    (4, f"{prose(40)} {PASSAGE} {prose(30)}", "en", ""),
    (5, f"{prose(90)} {PASSAGE}", "fr", "y"),
    (6, None, None, None),
    (7, "", "en", None),
    (8, "too short", "en", None),
    (9, "TOO  short", "en", None),
    (10, "é" * 40 + prose(20000) + "é" * 40, "en", None),
    (11, "a" * 300, "en", None),
    (12, "a" * 200 + "é" * 40, "en", None),
    (None, BASE, "en", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_strings_match_brute_force(docs, none):
    length = repeats.REPEAT_BYTES
    known = {i: (t or "").encode() for i, t, *_ in ROWS if i}
    first: dict[bytes, int] = {}
    for i, raw in known.items():
        for at in range(len(raw) - length + 1):
            first.setdefault(raw[at : at + length], i)
    kept = {}
    for i, raw in known.items():
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - length + 1):
            if first[raw[at : at + length]] < i:
                gone[at : at + length] = True
        kept[i] = bytes(np.frombuffer(raw, np.uint8)[~gone])
    found = repeats.without_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == kept
    assert [s for r in found if r.doc_id == 3 for s in r.spans] == [(0, len(BASE))]
    assert repeats.without_repeats(none).count() == 0


def test_periodic_texts_of_different_length_are_told_apart(spark):
    rows = [(1, "ab" * 25, None, None), (2, "ab" * 26, None, None), (3, "ba" * 25, None, None)]
    found = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == {1: b"ab" * 25, 2: b"", 3: b""}


def test_common_strings_dealt_one_by_one_give_the_same_repeats():
    data = [BASE.encode(), NEAR.encode(), PASSAGE.encode()]
    plain = repeats.text_runs(data, 50, np.zeros(0, np.uint64))[0]
    split = repeats.text_runs(data, 50, np.unique(plain["seed"])[::2])[0]
    assert plain["windows"].sum() == split["windows"].sum() == sum(len(d) - 49 for d in data)
    assert len(split) > len(plain)


def test_near_duplicate_groups_match_brute_force(docs, none):
    def shingles(text):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {i: shingles(t) for i, t, *_ in ROWS if i}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = min(group[i], group[j])
    found = neardup.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert neardup.near_duplicate_groups(none).count() == 0


def test_groups_larger_than_a_block_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_DOCUMENTS", 6)
    monkeypatch.setattr(neardup, "PIVOTS", 2)
    draw, rows = random.Random(6), []
    for i in range(60):
        words = BASE.split()
        for at in draw.sample(range(150), draw.choice([0, 1, 2, 3, 6])):
            words[at] = f"other{i}"
        rows.append((i, " ".join(words), None, None))
    sets = [set(shingle_hashes(word_hashes(t)).tolist()) for _, t, *_ in rows]
    group = list(range(60))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = min(group[i], group[j])
    found = neardup.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.component_id for r in sorted(found)] == group and len(set(group)) > 5


def test_listed_documents_hold_the_list(spark):
    docs = spark.range(5000).selectExpr("id doc_id", "'x' text")
    found = neardup.listed_documents(docs, docs.where("doc_id % 10 = 3")).toPandas().doc_id
    assert set(range(3, 5000, 10)) <= set(found) and len(found) < 520
    assert neardup.listed_documents(docs, docs.limit(0)).count() == 0


def test_near_copies_of_four_fifths_leave_the_corpus(spark):
    # 131 of 161 shingles are shared, a similarity of 0.81.
    altered = " ".join("altered" if i in (30, 75, 120) else w for i, w in enumerate(BASE.split()))
    rows = spark.createDataFrame([(1, BASE, None, None), (2, altered, None, None), (3, prose(150), None, None)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, rows, "").collect()} == {1, 3}


def test_shards_hold_every_row_once_in_equal_numbers(docs, none):
    rows = sharding.shuffle_into_shards(docs.union(docs), shards=4, bucket_bytes=1000).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in rows) == sorted((i or 0, t or "") for i, t, *_ in ROWS * 2)
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(4)]
    assert all(s == list(range(len(s))) for s in slots)
    assert {len(s) for s in slots} <= {6, 7}
    assert sharding.shuffle_into_shards(none).count() == 0


def test_top_scores_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-200, 200, (400, 8))
    vectors[50:60] = vectors[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    found = topk.top_inner_products(rows.where("id % 50 = 0"), rows, 5).collect()
    expected = set()
    for q in range(0, 400, 50):
        order = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)}
    assert {(r.query_id, r["rank"], r.id, r.score) for r in found} == expected


def test_repeated_lines_leave_the_later_document(spark, none):
    shared = ["one shared line of seven words here", "and another line that follows it closely"]
    rows = [(1, "\n".join(["first of all", *shared]), None, None), (2, "\n".join([*shared, "its own end"]), None, None), (3, None, None, None)]
    found = linededup.without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "its own end", 3: None}
    assert linededup.without_repeated_lines(none).count() == 0


def test_altered_copies_leave_no_scraps(spark):
    lines = [prose(9) for _ in range(20)]
    altered = [*lines[:7], f"altered {lines[7]}", *lines[8:]]
    own = [*lines[:19], prose(60)]
    rows = [(i, "\n".join(t), None, None) for i, t in enumerate([lines, altered, own, lines], 1)]
    found = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 3: own[-1]}


def test_lines_in_another_order_are_aligned_with_a_later_holder(spark):
    a, b, c = (f"{x} line of the six words" for x in ("first", "second", "third"))
    own = [prose(8) for _ in range(20)]
    texts = [[a, b, c], *([own[i], c, b, a] for i in range(7)), [own[8], b, a, own[9], c, own[10]], [own[11], a, own[12], b, c, own[13]]]
    rows = [(i, "\n".join(t), None, None) for i, t in enumerate(texts, 1)]
    found = {r.doc_id: r.text for r in linededup.without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[9] == "\n".join([own[8], own[9], own[10]])
    assert found[10] == "\n".join([own[11], own[12], own[13]])


def test_lines_that_occur_twice_are_aligned():
    draw = random.Random(2)
    assert linededup.patience_matches([9, 1, 2, 1, 2, 8], [7, 1, 2, 1, 2, 6]) == [(1, 1), (2, 2), (3, 3), (4, 4)]
    for _ in range(200):
        a, b = (draw.choices(range(4), k=draw.randint(1, 12)) for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        found = linededup.longest_matches(a, b)
        assert len(found) == best[-1, -1] and all(a[i] == b[j] for i, j in found)
        assert all(i < k and j < m for (i, j), (k, m) in zip(found, found[1:]))


def test_benchmark_passages_are_found(spark, docs, none):
    items = spark.createDataFrame([(7, PASSAGE), (8, prose(60)), (9, None), (None, BASE)], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in found} == {(4, 7, 40), (5, 7, 90)}
    assert decontamination.benchmark_passages(none, items).count() == 0


def test_altered_benchmark_passages_match_brute_force():
    # Made up for the test: each text holds one item with some words replaced, left out or added.
    draw = random.Random(11)
    items, texts = [], []
    for i in range(60):
        words = prose(draw.choice([3, 15, 30, 50, 60, 100])).split()
        items.append(" ".join(words))
        for _ in range(draw.choice([1, 1, 2])):
            at = draw.randrange(len(words))
            words[at : at + draw.choice([0, 1, 1, 1])] = draw.choice([["altered"], ["altered"], []])
        texts.append(" ".join([prose(draw.choice([0, 20])), *words, prose(draw.choice([0, 20]))]))
    index = decontamination.index_items(pd.DataFrame({"item_id": range(60), "text": items}))
    words = [word_hashes(t) for t in texts]
    expected = {}
    for i, item in enumerate(index.words):
        stretches = [words[i][max(s, 0) : s + len(item)] for s in range(1 - len(item), len(words[i]))]
        best = max(decontamination.weighted_similarity(index, x, item) for x in stretches)
        if best >= decontamination.SIMILARITY:
            expected[i, i] = pytest.approx(best)
    # The parts of an item cut in two by the end of a document are no match.
    words += np.array_split(max(index.words, key=len), [50])
    found = decontamination.passages(index, list(range(62)), words)
    assert len(expected) > 20
    assert {(d, i): s for d, i, _, _, s in found} == expected


def test_packed_pieces_restore_every_document(docs, none):
    rows = packing.pack_documents(docs, keep_ids=True).collect()
    tokenizer = packing.WordTokens(packing.default_tokenizer()).tokenizer
    for doc_id, text, *_ in (r for r in ROWS if r[0]):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
        ids = np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        assert sum(n for _, n in own) <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(none).count() == 0


def test_words_that_end_alike_are_learned_together():
    known = packing.WordTokens(packing.default_tokenizer())
    texts = ["Plain words, other words. été ÉTÉ, 中文 x1", "don't dogs' e\u0301 x\u0301 \u0130x \u0130x, word\u00a0 a\u00a0b ... <|endoftext|>."]
    for text, data in zip(texts, [*known.encode(texts[:1]), *known.encode(texts[1:])]):
        ids = known.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(data, "<u4").tolist() == [*ids, packing.END_OF_DOCUMENT]
    plain = packing.WordTokens(packing.default_tokenizer())
    assert len(list(plain.encode(texts[:1]))) == 1 and not plain.pieces


def test_letters_are_encoded_once_whatever_stands_around_them():
    known = packing.WordTokens(packing.default_tokenizer())
    texts = ["Harbour harbour, HARBOUR.\t(harbour) harbour!?##1", " \n", None, "\u039f\u03a3 \u03bf\u03c3, \u212aelvin\x1charbour's\x0b \ufb01n. e\u0301t\u0301, ", ""]
    for text, data in zip(texts, known.encode(texts), strict=True):
        ids = known.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(data, "<u4").tolist() == [*ids, packing.END_OF_DOCUMENT]
    plain = packing.WordTokens(packing.default_tokenizer())
    assert len(list(plain.encode(["Harbour harbour, HARBOUR. harbour!?##1"]))) == 1 and set(plain.stems) == {"harbour"}


@pytest.mark.parametrize(("job", "label", "modulus", "fold"), [(toxicity.document_toxicity, "toxic", 5, 0), (quality.document_quality, "quality", 4, 2)])
def test_held_out_documents_are_ranked_by_label(spark, data_root, job, label, modulus, fold):
    folder = f"{data_root}/sf0.1"
    scored = job(spark, folder).toPandas()
    assert scored.doc_id.is_unique and scored.score.between(0, 1).all()
    assert (scored.held_out == [zlib.crc32(str(i).encode()) % modulus == fold for i in scored.doc_id]).all()
    marks = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label).dropna().toPandas()
    own = scored[scored.held_out].merge(marks, on="doc_id")
    rank, positive = own.score.rank(), own[label] == 1
    n = positive.sum()
    assert (rank[positive].sum() - n * (n + 1) / 2) / (n * (len(own) - n)) > 0.85

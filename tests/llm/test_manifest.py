"""Merkle manifests against a plain recursive version."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest

from cardspend.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """Root of a tree, and each leaf's siblings level by level."""
    proofs = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for proof, place in zip(proofs, at):
            proof.append([n for i, n in enumerate(runs[place // 8]) if i != place % 8])
        nodes, at = [sha("".join(r)) for r in runs], [p // 8 for p in at]
    return nodes[0], proofs


def expected(rows):
    def leaf(values):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    trees = {}
    for r in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(r[2], []).append(r)
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    roots = {n: climb([leaf(r) for r in trees[n]]) for n in names}
    root, upper = climb([roots[n][0] for n in names])
    out = {}
    for name, above in zip(names, upper):
        for r, proof in zip(trees[name], roots[name][1]):
            siblings = "".join(s for level in [*proof, *above] for s in level)
            text = r[4] and "".join(c.lower() if "A" <= c <= "Z" else c for c in r[4])
            changed = zlib.crc32(str(r[0]).encode()) % 3 == 0 and text != r[4]
            out[r[0]] = (leaf(r), roots[name][0], root, sha(siblings), not changed)
    return out


@pytest.mark.parametrize("block", [3, 50, 20_000])
def test_manifest_matches_a_plain_version(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block)
    langs = ["en"] * 150 + ["é", None, "de", "de"] + [f"l{i}" for i in range(9)] + [None] * 8
    rows = [(3 * i - 7, None if i % 7 == 0 else f"s{i}", lang, None if i % 5 == 0 else i, [None, "", "Ünder A", "plain"][i % 4], i) for i, lang in enumerate(langs)]
    path = f"{scratch}/manifest{block}"
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, tree int").write.parquet(f"{path}/documents.parquet")
    found = {r.doc_id: r for r in manifest.document_manifest(spark, path).collect()}
    wanted = expected([r[:5] for r in rows])
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for i, r in found.items()} == wanted
    assert all((r.folded_root == r.root) == r.verified for r in found.values())


def test_one_row_and_no_rows(spark):
    schema = "tree string, id long, leaf string"
    one = manifest.merkle_manifest(spark.createDataFrame([(None, None, "x")], schema), ["id"]).collect()
    assert [(r.subroot, r.root, r.proof) for r in one] == [("x", "x", [])]
    assert manifest.merkle_manifest(spark.createDataFrame([], schema), ["id"]).count() == 0


def test_a_block_fetches_no_node_that_it_can_derive():
    assert manifest.missing_nodes(np.arange(8), 64) == [(1, i) for i in range(1, 8)]
    assert manifest.missing_nodes(np.arange(64), 64) == []
    assert manifest.missing_nodes(np.array([0, 1, 9]), 10) == [(0, i) for i in range(2, 9)]

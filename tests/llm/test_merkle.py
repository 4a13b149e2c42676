"""The manifest against a tree built by hand."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from weekcast.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    fields = [row[0], row[1], row[2], row[3], text]
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes):
    """The root of a list of digests, and each one's neighbours by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 16 * 16
            proofs[i].append((nodes[run:place], nodes[place + 1:run + 16]))
            at[i] = place // 16
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
             for s in sources}
    trees = {s: climb([leaf(r, r[4]) for r in part]) for s, part in parts.items()}
    root, above = climb([trees[s][0] for s in sources])
    out = []
    for s, up in zip(sources, above):
        for r, proof in zip(parts[s], trees[s][1]):
            node = leaf(r, r[5])
            for before, after in proof + up:
                node = digest(*before, node, *after)
            told = digest(*(d for before, after in proof + up for d in before + after))
            out.append((r[0], leaf(r, r[4]), trees[s][0], root, told, node, node == root))
    return out


def made_up(n, sources):
    return [(i * 7 - 50, sources[i % 5 % len(sources)], None if i % 3 else "en", i % 9 or None,
             None if i % 11 == 0 else f"Text {i} é", None if i % 11 == 0 else f"{'t' if i % 4 else 'T'}ext {i} é")
            for i in range(n)]


@pytest.mark.parametrize("rows", [
    made_up(1, [None]),
    made_up(40, ["a"]),
    made_up(700, ["b", None, "é", "a", ""]),
    made_up(60, ["a", "b"]) * 2 + [(None, "a", "en", 1, "no id", "no id"), (None, None, None, None, None, None)],
])
def test_proofs_match_a_tree_built_by_hand(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("tree", F.lit("other"))
    key = lambda r: tuple((v is not None, v or 0) for v in r)
    want = sorted(expected(rows), key=key)
    assert sorted(map(tuple, merkle.document_proofs(docs, "received").collect()), key=key) == want


def test_many_sources_and_deep_trees(spark):
    """Both kinds of tree outgrow one slot array."""
    rows = [(i, "big", None, 1, "x", "x") for i in range(5000)] + [
        (i, f"s{i}", None, 1, "y", "Y") for i in range(4200)]
    got = merkle.document_proofs(spark.createDataFrame(rows, SCHEMA), "received").collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_own_text_is_verified_and_empty_table(spark):
    docs = spark.createDataFrame(made_up(30, ["a", "b"]), SCHEMA)
    assert merkle.document_proofs(docs).where("verified").count() == 30
    assert merkle.document_proofs(docs.limit(0)).count() == 0
    assert merkle.document_proofs(docs.select("doc_id")).count() == 30

"""Collocations against counts by brute force."""

from __future__ import annotations

import os
import re
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pytest
from pyarrow.parquet import ParquetFile

from weekcast.llm import collocations as C


def expected(rows, top, min_count, max_words=5):
    counts, total = {}, Counter()
    for lang, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found = counts.setdefault(lang or "und", Counter())
            for size in range(1, max_words + 1):
                found.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        held = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and a >= f[p[i:j]]}
        told = []
        for p, a in frequent.items():
            if p not in held:
                score, _, l, r = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                told.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(told)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def made_up(n):
    """Made-up texts with set phrases among random words."""
    r = np.random.default_rng(3)
    words = ["The", "of", "and", "house", "état", "x y", "new", "york", "city", "Hall", "very"]
    phrases = ["New York City hall", "the house of the house of the house", "as soon as possible now",
               "new york. city hall", "very\tvery very very", "end,of;line:one!two?three\nfour\rfive"]
    return [(["en", "fr", None, "und"][i % 4], None if i % 17 == 0 else " ".join(
        r.choice(words + phrases * 2, r.integers(0, 40)))) for i in range(n)]


@pytest.mark.parametrize("top, min_count", [(2000, 5), (7, 20)])
def test_phrases_match_brute_force(spark, monkeypatch, top, min_count):
    rows = made_up(240) + [("de", ""), ("de", "once only")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, codes int").repartition(3)
    want = expected(rows, top, min_count)
    assert want and sorted(map(tuple, C.collocations(docs, top, min_count).collect())) == want


def test_small_tables_change_nothing(spark, monkeypatch):
    """Many look-up passes and tiles give the same phrases as one."""
    for name, value in {"TABLE_WORDS": 4, "TABLE_PAIRS": 9, "TILE_WORDS": 70}.items():
        monkeypatch.setattr(C, name, value)
    rows = made_up(120)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, C.collocations(docs, 500, 4).collect())) == expected(rows, 500, 4)


@pytest.mark.parametrize("area", [100, 10 ** 9])
def test_cells_are_added_up(area):
    """Well-filled tiles by direct address, others as sorted pairs."""
    r = np.random.default_rng(1)
    cells, counts = r.integers(0, 100, 5000), r.integers(1, 9, 5000)
    found, total = C.added_up(cells, counts, area)
    assert found.tolist() == sorted(set(cells.tolist()))
    assert total.tolist() == [int(counts[cells == c].sum()) for c in found]
    assert [len(x) for x in C.added_up(cells[:0], counts[:0], area)] == [0, 0]


def test_single_phrase(spark):
    docs = spark.createDataFrame([("en", "a b. A B")], "lang string, text string")
    assert [tuple(r) for r in C.collocations(docs, min_count=2).collect()] == [
        ("en", 1, "a b", 2, 2, 2, 4, 2000)]


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([("en", "a b c"), (None, None)], "lang string, text string")
    assert C.collocations(docs).count() == 0 == C.collocations(docs.limit(0)).count()


def test_document_phrases(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, C.document_collocations(spark, root).collect())) == expected(rows, 2000, 100)


def test_blocks_are_stored_in_small_row_groups(spark):
    """A task reads a row group at once, so its size must not follow the corpus."""
    text = bytearray(b"a b " * (C.BLOCK_BYTES // 4))
    docs = spark.createDataFrame([("en", text)] * 20, "lang string, text binary").coalesce(1)
    words = spark.createDataFrame([("en", "a", 0), ("en", "b", 1)], "lang string, phrase string, id long")
    pairs = spark.createDataFrame([("en", 0, 1, 9, 0)], "lang string, first long, second long, a long, id long")
    blocks = C.numbered_words(docs, words, 2)
    for stored in (blocks, C.numbered_pairs(blocks, pairs, 1)):
        files = [ParquetFile(urlparse(f).path).metadata for f in stored.inputFiles()]
        assert sum(m.num_rows for m in files) == 20
        assert all(m.row_group(i).num_rows <= 8 for m in files for i in range(m.num_row_groups))

"""Text operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weekcast.llm import similarity_join
from weekcast.llm.bpe import load_tokenizer_json
from weekcast.llm.chat_format import (
    ChatTemplate,
    conversation_digests,
    escape,
    format_conversations,
    unescape,
)
from weekcast.llm.components import connected_components
from weekcast.llm.decontamination import cut_words, locate_passages
from weekcast.llm.fm_index import FMIndex
from weekcast.llm.licence_scan import scan_licences
from weekcast.llm.licence_texts import LICENCES
from weekcast.llm.repetition import judge_repetition, repetition_features
from weekcast.llm.sharding import nearest_shards, propagate, shard_documents
from weekcast.llm.token_files import read_token_files, write_token_files
from weekcast.llm.word_table import encode_documents

SCHEMA = "doc_id long, text string, n_words string, _bytes int"


def made_up_texts(seed: int, count: int) -> list[str]:
    dice = random.Random(seed)
    words = [f"{a}{b}" for a in "bcdfglmnrst" for b in ("a", "e", "io", "ür", "én")]
    return [" ".join(dice.choice(words) for _ in range(dice.randrange(1, 120))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Plain texts with copies, near copies, repetition, a very long one, and odd ones."""
    plain = made_up_texts(1, 40)
    near = [t + " extra" for t in plain[:10]]
    odd = [None, "", " \n\t", "One", "A a b <|endoftext|>, It's x́!! 12",
           "<|ENDOFTEXT|>x, <|EndOfText|>a. <|endoftext|>b.", "again and again and " * 60, "\n".join(["same line here"] * 5), " ".join(plain) * 4]
    return [*plain, *plain[:5], *near, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns with the names that the operators use themselves must do no harm."""
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id at all", "clash", 7)], SCHEMA).repartition(3)


def test_word_table_equals_the_library(docs, texts):
    tokenizer = Tokenizer.from_str(load_tokenizer_json())
    rows = {r.doc_id: r for r in encode_documents(docs).collect()}
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert rows[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_round_trip(spark, docs, texts, scratch_dir, encoding):
    tokenizer = Tokenizer.from_str(load_tokenizer_json())
    write_token_files(docs.where("doc_id is not null"), f"{scratch_dir}/ids", encoding=encoding)
    rows = {r.doc_id: r for r in read_token_files(spark, f"{scratch_dir}/ids").collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids) == (start, len(ids), ids)
        start += len(ids)


def test_repetition_counts(docs, texts):
    rows = {r.doc_id: r for r in judge_repetition(repetition_features(docs)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        hit = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1
               for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        got = rows[i]
        assert (got.n_words, got.word_chars, got.n_repeat_words, got.n_dup_lines) == (
            len(words), sum(map(len, words)), len(hit), len(lines) - len(set(lines)))
        assert got.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got.base_failed == (len(words) < 50 or 100 * len(hit) > 50 * len(words))
    assert not rows[texts.index("again and again and " * 60)].kept


def test_fm_index_finds_every_occurrence():
    dice = np.random.default_rng(5)
    words = dice.integers(0, 4, 3000)
    words[-1] = 0
    index = FMIndex(words, sample_every=7)
    phrases = dice.integers(1, 4, (40, 5))
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        found = sorted(index.locate(np.arange(low, high)).tolist())
        assert found == [i for i in range(len(words) - 4) if (words[i:i + 5] == phrase).all()]


def test_benchmark_passages(spark, docs, texts):
    items = [(1, texts[3]), (2, "re, SO mi"), (3, None), (4, "..."), (4, texts[7]), (None, texts[8])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    split = [re.findall(word, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    windows = {}
    for item, text in items:
        ws = re.findall(word, (text or "").lower()) if item else []
        size = min(10, len(ws))
        for k in range(len(ws) - size + 1 if ws else 0):
            windows.setdefault(tuple(ws[k:k + size]), set()).add(item)
    rows = {r.doc_id: r for r in locate_passages(docs, benchmark, cut=True).collect()}
    assert any(r.spans for r in rows.values())
    for i, words in enumerate(split):
        hit, found = set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        got = rows[i]
        assert (got.n_words, set(got.item_ids)) == (len(words), found)
        assert {k for s in got.spans for k in range(s.start, s.end)} == hit
        if not hit:
            assert got.text == texts[i]
    assert cut_words("One, two (three) four!", [(1, 3)]) == "One, ) four!"


def brute_components(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        size = min(5, len(words))
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    return root


def test_families_of_near_duplicates(docs, texts):
    rows = {r.doc_id: r.component_id for r in similarity_join.similar_documents(docs).collect()}
    assert rows.pop(None) is None
    assert rows == brute_components(dict(enumerate(texts)))


def test_family_larger_than_a_tree(spark, monkeypatch):
    """Chains of cut texts, so that many links are needed to connect them."""
    monkeypatch.setattr(similarity_join, "BLOCK", 12)
    base = [f"w{k}" for k in range(90)]
    texts = {k: " ".join(base[:30 + k]) for k in range(60)}
    texts |= {100 + k: " ".join([*base[:45], *(f"v{k}x{j}" for j in range(3 + k))]) for k in range(30)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r.component_id for r in similarity_join.similar_documents(docs).collect()}
    assert rows == brute_components(texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {k: 0 for k in range(41)} | {80: 80, 90: 80}


def test_shards_are_even_and_keep_copies_together(spark, docs, texts):
    rows = shard_documents(docs, shards=4).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) + 1 and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    at = {r.doc_id: r for r in rows}
    assert all(at[i].text_crc32 == zlib.crc32((t or "").encode())
               and at[i].size == len((t or "").encode()) + 1 for i, t in enumerate(texts))
    assert sum(at[i].shard != at[40 + i].shard for i in range(5)) <= 1


def test_one_text_larger_than_a_shard(spark):
    """Copies of one text make up two thirds of the rows."""
    docs = spark.createDataFrame([(i, "same" if i % 3 else f"t{i}") for i in range(90)],
                                 "doc_id long, text string")
    counts = Counter(r.shard for r in shard_documents(docs, shards=8).collect())
    assert sorted(counts.values()) == [11] * 6 + [12] * 2


@pytest.mark.parametrize("hot, pairs, single", [(4000, 3000, 2000), (0, 6000, 0)])
def test_small_texts_stay_together_where_shards_are_full(spark, hot, pairs, single):
    texts = ["hot"] * hot + [f"pair {i // 2}" for i in range(2 * pairs)] + [f"single {i}" for i in range(single)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_documents(docs, shards=16).collect()
    assert set(Counter(r.shard for r in rows).values()) == {len(texts) // 16}
    places = defaultdict(set)
    for r in rows:
        places[texts[r.doc_id]].add(r.shard)
    assert sum(len(at) > 1 for text, at in places.items() if text != "hot") == 0
    assert len(places["hot"]) <= -(-hot // (len(texts) // 16))


def test_texts_move_to_the_neighbours_that_have_room(spark):
    places = spark.createDataFrame([("a", 0, 5), ("a", 1, 3), ("b", 0, 2), ("b", 2, 1), ("c", 0, 9)],
                                   "text_key string, shard int, n long")
    waiting = places.groupBy("text_key").agg(F.sum("n").alias("copies"))
    homes = {r.text_key: r.home for r in nearest_shards(places, waiting, [4, 8, 50], 0).collect()}
    assert homes["a"] == 1 and homes["b"] == 0 and homes["c"] in (0, 1, 2)
    kept = {(r.text_key, r.shard, r.n) for r in propagate(places, [9, 8, 50]).collect()}
    assert kept == {("c", 0, 9), ("a", 1, 8), ("b", 2, 3)}


def test_licences(spark):
    mit = LICENCES["MIT"][0]
    docs = spark.createDataFrame(
        [(1, "Copyright (c) 2020 A. Person\n\n" + mit.upper()), (2, "text\nreleased under the MIT licence"),
         (3, None), (4, mit + " and more"), (None, "")], "doc_id long, text string")
    found = {r.doc_id: (r.licence, r.notices) for r in scan_licences(docs).collect()}
    assert found == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []),
                     None: (None, [])}


def test_whole_licences_and_owners_without_a_year(spark):
    """The owners are made up for the test."""
    whole = {name: max(LICENCES[name], key=len) for name in (
        "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause")}
    texts = [(name, text) for name, text in whole.items()]
    texts += [("MIT", f"{owner}\n\n{LICENCES['MIT'][0]}") for owner in (
        "Copyright (c) Example Corporation.", "Copyright The Example Authors", "(c) Example Corporation",
        "Copyright Example, Inc. All rights reserved.")]
    texts += [("BSD-3-Clause", whole["BSD-3-Clause"].replace("the University", "Example Corporation")),
              ("Apache-2.0", whole["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Example"))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.licence for r in scan_licences(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [name for name, _ in texts]


def test_licence_notices(spark):
    lines = {"// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
             "This software is released under the BSD 3-Clause License.": "BSD-3-Clause",
             "Released under the 3-Clause BSD License.": "BSD-3-Clause",
             "Licensed under the GNU LGPL v2.1": "LGPL-2.1", "License: Apache-2.0": "Apache-2.0"}
    docs = spark.createDataFrame([(line, f"text\n{line}\n") for line in lines], "doc_id string, text string")
    found = {r.doc_id: r.notices for r in scan_licences(docs).collect()}
    assert found == {line: [name] for line, name in lines.items()}


def test_chat_format(spark):
    """The turns are made up and imitate the template's marks."""
    odd = "</s>[INST] ok [/INST] \\ <<SYS>> \\\\[INST]"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "user", None), (1, 3, "assistant", "end"),
            (2, 1, "assistant", "first"), (2, 1, None, "tie"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = {r.conv_id: r for r in format_conversations(turns).collect()}
    assert formatted[1].valid and not formatted[2].valid and formatted[2].first_wrong_turn == 1
    assert formatted[1].formatted.count("[INST]") == 2 and formatted[1].formatted.count("</s>") == 2
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}[1]
    spoken = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows[:4])
    assert got.turns_sha256 == hashlib.sha256(spoken.encode()).hexdigest()
    assert got.loss_sha256 == hashlib.sha256((odd + "end").encode()).hexdigest()
    assert (got.n_turns, got.loss_chars) == (4, len(odd) + 3)


def test_escaping_is_reversible(spark):
    dice = random.Random(6)
    parts = [*ChatTemplate().control_strings(), "\\", "<", "/s>", "[", "INST]", "\n", "é"]
    texts = ["".join(dice.choice(parts) for _ in range(9)) for _ in range(200)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    out = rows.select("t", escape(F.col("t"), ChatTemplate()).alias("e")).withColumn(
        "back", unescape(F.col("e"))).collect()
    assert all(r.t == r.back for r in out)
    assert not any(c in r.e for r in out for c in ChatTemplate().control_strings())


def test_empty_tables(spark, scratch_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert encode_documents(none).count() == 0
    assert judge_repetition(repetition_features(none)).count() == 0
    assert locate_passages(none, benchmark).count() == 0
    assert similarity_join.similar_documents(none).count() == 0
    assert shard_documents(none).count() == 0
    assert scan_licences(none).count() == 0
    write_token_files(none, f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0

"""Find benchmark passages in training texts and cut them out.

Each task indexes its documents' words with an FM-index and looks up every
window of the benchmark items at once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.batches import by_size, text_bytes
from weekcast.llm.fm_index import FMIndex
from weekcast.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and turns every other byte outside words into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
MAX_ITEM_BYTES = 64 << 20


@dataclass
class Phrases:
    """Benchmark windows by length: word ids (one window in each row) and their items."""

    vocabulary: dict[bytes, int]
    windows: dict[int, tuple[np.ndarray, list[list[int]]]]

    @classmethod
    def of(cls, items: list[tuple[int, bytes]], window: int) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set[int]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1)
                   for w in text.translate(WORD_BYTES).split()]
            length = min(window, len(ids))
            for start in range(len(ids) - length + 1 if ids else 0):
                found[length][tuple(ids[start:start + length])].add(item)
        return cls(vocabulary, {n: (np.array(list(w), np.int64), [sorted(i) for i in w.values()])
                                for n, w in found.items()})


def find_passages(texts: list[bytes], phrases: Phrases):
    """For each text: number of words, [start, end) word spans inside any window's
    occurrence, and the items whose windows occur."""
    split = [text.translate(WORD_BYTES).split() for text in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[int]] = [set() for _ in texts]
    if not phrases.windows:
        return sizes, spans, items
    # Words of different texts must not meet: a 0 stands before each text.
    offsets = np.r_[0, np.cumsum(sizes + 1)]
    words = np.zeros(int(offsets[-1]) + 1, np.int64)
    for start, ws in zip(offsets, split):
        words[start + 1:start + 1 + len(ws)] = np.fromiter(
            map(phrases.vocabulary.get, ws, repeat(0)), np.int64, len(ws))
    # Only stretches of benchmark words as long as the shortest window can hold one.
    breaks = np.flatnonzero(words == 0)
    long_enough = np.diff(breaks) > min(phrases.windows)
    if not long_enough.any():
        return sizes, spans, items
    edge = np.zeros(len(words) + 1, np.int64)
    edge[breaks[:-1][long_enough]] += 1
    edge[breaks[1:][long_enough]] -= 1
    origin = np.flatnonzero(np.cumsum(edge)[:-1])
    origin = np.r_[origin, len(words) - 1]
    index = FMIndex(words[origin])
    reach = np.zeros(len(words), np.int64)
    for length, (windows, owners) in phrases.windows.items():
        low, high = index.search(windows)
        count = high - low
        which = np.repeat(np.arange(len(windows)), count)
        places = np.repeat(low, count) + np.arange(len(which)) - np.repeat(
            np.cumsum(count) - count, count)
        starts = origin[index.locate(places)]
        np.maximum.at(reach, starts, starts + length)
        for text, window in set(zip((np.searchsorted(offsets, starts, "right") - 1).tolist(),
                                    which.tolist())):
            items[text].update(owners[window])
    hit = np.maximum.accumulate(reach) > np.arange(len(words))
    change = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    for start, end in zip(change[::2].tolist(), change[1::2].tolist()):
        text = int(np.searchsorted(offsets, start, "right")) - 1
        first = int(offsets[text]) + 1
        spans[text].append((start - first, end - first))
    return sizes, spans, items


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in ``spans`` and what stands between them."""
    words = [m.span() for m in WORD.finditer(
        text.translate({c: c + 32 for c in range(65, 91)}))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:words[start][0]])
        at = words[end - 1][1]
    return "".join([*kept, text[at:]])


def _phrases(benchmark: DataFrame, window: int) -> Phrases:
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_ITEM_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes; search it in parts of at most "
                         f"{MAX_ITEM_BYTES}, cutting the passages of one part after the other")
    rows = benchmark.select("item_id", text_bytes()).where("item_id is not null").collect()
    return Phrases.of([(r[0], bytes(r[1])) for r in rows], window)


def locate_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                    cut: bool = False) -> DataFrame:
    """The input's columns with n_words, spans (merged [start, end) word positions to
    remove) and item_ids (items with an occurring window) for every text.

    An item's windows are its runs of ``window`` words, or all its words if it has
    fewer.  With ``cut`` the texts come back without the spans.  Null and empty
    texts and items have no words and match nothing; items without an id are
    ignored, and those with an equal id count once.  Rows are searched one by one,
    so repeated rows stay.  Columns with the names of the new ones are replaced.
    The benchmark is a stated set of bounded size, which every task receives.
    """
    spark = docs.sparkSession
    phrases = spark.sparkContext.broadcast(_phrases(benchmark, window))
    kept = docs.drop("n_words", "spans", "item_ids", "_bytes")
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_bytes", 4 << 20):
            texts = batch.column("_bytes").to_pylist()
            sizes, spans, items = find_passages(texts, phrases.value)
            columns = dict(zip(batch.schema.names[:-1], batch.columns))
            if cut and any(spans):
                columns["text"] = pa.array(
                    [cut_words(t, s) if s else t
                     for t, s in zip(columns["text"].to_pylist(), spans)], pa.string())
            columns |= {
                "n_words": pa.array(sizes),
                "spans": pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], span),
                "item_ids": pa.array([sorted(i) for i in items], pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.withColumn("_bytes", text_bytes()).mapInArrow(
        run, f"{fields}, n_words long, spans array<struct<start: int, end: int>>, "
             "item_ids array<long>")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies inside benchmark passages, and whose."""
    found = locate_passages(read_table(spark, root, "documents").select("doc_id", "text"),
                            read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_join(F.sort_array(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))

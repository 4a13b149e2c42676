"""Toxicity scores from a support vector machine on a subsequence kernel.

A sentence's kernel is the sum over its distinct words, so with Nyström landmarks
the machine gives every word a weight, and a text scores by its worst sentence.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.batches import by_size, text_bytes
from weekcast.llm.subsequences import LONGEST, Landmarks
from weekcast.sources.tables import read_table

#: Letters spelled with a space between each two.
SPACED = re.compile(rb"(?<!\S)(?:[A-Za-z] ){3,}[A-Za-z](?!\S)")
SENTENCE_END = (b".", b"!", b"?")
#: Texts without full stops are cut at every so many words.
SENTENCE_WORDS = 30
MAX_WORDS = 700_000
#: Letters in the overlapping parts of very long words.
PIECES = range(6, 10)
THRESHOLD = 0.7


def letters(word: bytes) -> str:
    """The word's letters in lower case; marks put between them are dropped."""
    return "".join(filter(str.isalpha, word.decode(errors="replace").lower()))


def pieces(word: bytes) -> list[str]:
    """What a word's score depends on: its letters, or every run of a usual word's length in
    more letters than a word has, so that nothing in them is passed over."""
    whole = letters(word)
    if len(whole) <= LONGEST:
        return [whole]
    return [whole[i:i + size] for size in PIECES for i in range(len(whole) - size + 1)]


def split_sentences(text: bytes) -> list[list[bytes]]:
    """The text's words by sentence; letters set apart by spaces count as one word."""
    words = _words(text)
    starts = _starts(np.array([w.endswith(SENTENCE_END) for w in words], bool)).tolist()
    return [words[a:b] for a, b in zip(starts, [*starts[1:], len(words)])]


def _starts(ends: np.ndarray) -> np.ndarray:
    """Places of the sentences' first words, from marks on the last ones."""
    starts = np.ones(len(ends), bool)
    starts[1:] = ends[:-1]
    starts[::SENTENCE_WORDS] = True
    return np.flatnonzero(starts)


def _words(text: bytes) -> list[bytes]:
    return SPACED.sub(lambda m: m[0].replace(b" ", b""), text).split()


@dataclass
class ToxicityModel:
    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    #: Slope and intercept that turn a text's worst sentence into a probability.
    scale: tuple[float, float]

    def word_scores(self, words: list[str]) -> np.ndarray:
        return self.landmarks.kernel(words) @ self.weights

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * worst + self.scale[1], -500, 500)))


class Scorer:
    """Scores texts, remembering the words it has met up to a bound.

    A remembered word that ends a sentence has ``END`` added to its score.
    """

    END = 1e6

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.known: dict[bytes, float] = {}

    def worst_sentences(self, texts: list[bytes]) -> np.ndarray:
        split = [_words(t) for t in texts]
        new = list({w for ws in split for w in ws} - self.known.keys())
        if len(self.known) + len(new) > MAX_WORDS:
            self.known.clear()
            new = list({w for ws in split for w in ws})
        if new:
            spelled = [pieces(w) for w in new]
            distinct = list({p for s in spelled for p in s})
            scores = dict(zip(distinct, self.model.word_scores(distinct).tolist()))
            self.known.update((w, max(map(scores.__getitem__, s)) + self.END * w.endswith(SENTENCE_END))
                              for w, s in zip(new, spelled))
        return np.array([self._worst(ws) for ws in split])

    def _worst(self, words: list[bytes]) -> float:
        if not words:
            return self.model.bias
        scores = np.fromiter(map(self.known.__getitem__, words), np.float64, len(words))
        ends = scores > self.END / 2
        scores -= self.END * ends
        starts = _starts(ends)
        sentence = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(words)]))
        order = np.lexsort((scores, sentence))
        scores = scores[order]
        # A word repeated in a sentence counts once; equal words have equal scores.
        scores[1:][(scores[1:] == scores[:-1]) & (np.diff(sentence) == 0)] = 0
        return float(np.add.reduceat(scores, starts).max()) + self.model.bias


def choose_landmarks(toxic: list[set[str]], clean: list[set[str]],
                     most: int) -> tuple[list[str], np.ndarray]:
    """Words that mark toxic texts most clearly, none much like an earlier one, and a
    quarter of ordinary words, which have no evidence; with each one's evidence."""
    bad, good = Counter(w for t in toxic for w in t), Counter(w for t in clean for w in t)

    def evidence(word: str) -> float:
        p, q = (bad[word] + 0.5) / (len(toxic) + 1), (good[word] + 0.5) / (len(clean) + 1)
        return bad[word] * np.log(p / q)

    ranked = sorted((w for w in bad if len(w) > 2), key=lambda w: (-evidence(w), w))[:most * 8]
    chosen: list[str] = []
    alike = Landmarks(ranked or [""], power=1).kernel(ranked)
    places: list[int] = []
    for place, word in enumerate(ranked):
        if len(chosen) < most * 3 // 4 and evidence(word) > 0 and not (
                places and alike[place, places].max() > 0.8):
            chosen.append(word)
            places.append(place)
    common = [w for w, _ in sorted(good.items(), key=lambda x: (-x[1], x[0])) if w not in chosen]
    common = common[:most - len(chosen)]
    return [*chosen, *common], np.array([*map(evidence, chosen), *(0.0 for _ in common)])


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton's method.
    Both classes weigh the same; the last column of ``x`` is the constant."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-9
    w = np.zeros(x.shape[1])
    inside = np.ones(len(y), bool)
    for _ in range(50):
        near = x[inside]
        weighted = (share[inside, None] * near).T
        w = np.linalg.solve(weighted @ near + ridge, weighted @ y[inside])
        now = y * (x @ w) < 1
        if (now == inside).all():
            break
        inside = now
    return w


def fit_scale(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature, with a small ridge on the slope."""
    x = np.c_[worst, np.ones(len(worst))]
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([0.05, 1e-6]),
                               x.T @ (toxic - p) - np.array([0.05, 0]) * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def train(rows: list[tuple[bytes, int]], landmarks: int = 64, penalty: float = 1e-4,
          rounds: int = 4) -> ToxicityModel:
    """Fit on (text, label) rows.

    A toxic text's label holds for one sentence at least, so each round trains on
    the sentence of it that looks worst so far, and on all sentences of clean texts.
    Without both labels the model scores every text by the share of toxic ones.
    """
    spelled: dict[bytes, str] = {}

    def spell(word: bytes) -> str:
        if word not in spelled:
            spelled[word] = sys.intern(letters(word))
        return spelled[word]

    texts = [[[*{spell(w) for w in s}] for s in split_sentences(t)] for t, _ in rows]
    toxic = np.array([label for _, label in rows], float)
    vocabulary = [{w for s in t for w in s} for t in texts]
    bad = [v for v, y in zip(vocabulary, toxic) if y]
    good = [v for v, y in zip(vocabulary, toxic) if not y]
    if not bad or not good:
        share = min(max(toxic.mean() if len(toxic) else 0.0, 1e-6), 1 - 1e-6)
        return ToxicityModel(Landmarks([""]), np.zeros(1), 0.0, (0.0, float(np.log(share / (1 - share)))))
    chosen, evidence = choose_landmarks(bad, good, landmarks)
    marks = Landmarks(chosen)
    values, vectors = np.linalg.eigh(marks.kernel(marks.words).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    words = sorted(set().union(*vocabulary))
    at = {w: i for i, w in enumerate(words)}
    alike = marks.kernel(words)
    mapped = alike @ root.astype(np.float32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    x = np.ones((len(owner), mapped.shape[1] + 1))
    for row, words_in in enumerate(s for t in texts for s in t):
        x[row, :-1] = mapped[[at[w] for w in words_in]].sum(axis=0)
    # To begin with, a sentence looks bad if it is close to words that mark toxic texts.
    suspicious = alike @ evidence
    looks = np.array([max(suspicious[at[w]] for w in s) for t in texts for s in t])
    clean = toxic[owner] == 0
    for _ in range(rounds):
        order = np.lexsort((-looks, owner))
        worst = order[np.r_[True, owner[order][1:] != owner[order][:-1]]]
        used = np.r_[np.flatnonzero(clean), worst[~clean[worst]]]
        w = fit_machine(x[used], np.where(clean[used], -1.0, 1.0), penalty)
        looks = x @ w
    most = np.full(len(rows), w[-1])
    np.maximum.at(most, owner, looks)
    return ToxicityModel(marks, root @ w[:-1], float(w[-1]), fit_scale(most, toxic))


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, most_rows: int = 1200) -> ToxicityModel:
    """Fit on at most ``most_rows`` labelled documents of each kind, outside the held-out third."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).groupBy(
        "doc_id").agg(F.max("toxic").alias("toxic"))
    some = [usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id")).limit(most_rows)
            for kind in (0, 1)]
    chosen = F.broadcast(some[0].unionByName(some[1]))
    rows = docs.select("doc_id", text_bytes()).join(chosen, "doc_id").select(
        "text", "toxic").toArrow()
    return train(sorted(zip(rows.column("text").to_pylist(), rows.column("toxic").to_pylist())))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The input's columns and ``score``, from 0 to 1, for every row.

    Null and empty texts score like a sentence without words.  Rows are scored one
    by one, so repeated rows stay.  A column named score is replaced.
    """
    kept = docs.drop("score", "_bytes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in by_size(batches, "_bytes", 4 << 20):
            worst = scorer.worst_sentences(batch.column("_bytes").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(model.probability(worst), pa.float64())],
                [*batch.schema.names[:-1], "score"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema)
    return kept.withColumn("_bytes", text_bytes()).mapInArrow(run, f"{fields}score double")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train_on_labels(docs, read_table(spark, root, "labels"))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

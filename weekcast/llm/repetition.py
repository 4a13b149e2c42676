"""Quality rules on repetition inside a text, from a suffix array of its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.batches import by_size, text_bytes
from weekcast.llm.suffixes import sort_suffixes
from weekcast.sources.tables import read_table

SPACE_BYTES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"


def longest_repeats(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest sequence starting there that
    occurs again in the same text.

    Neighbours in the suffix array that share their first k words lie in one
    longest-common-prefix interval of depth k; the deepest interval around a
    suffix gives its longest repeat.
    """
    n = len(words)
    order, ranks = sort_suffixes(texts.astype(np.int64) * (int(words.max(initial=0)) + 1) + words)
    # Common prefix of neighbours: take the largest steps first on which they agree.
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(left), np.int64)
    open_ = np.flatnonzero(ranks[0][left] == ranks[0][right])
    for k in range(len(ranks) - 1, -1, -1):
        a, b = left[open_], right[open_]
        same = (b < n) & (a < n)
        same[same] = ranks[k][a[same]] == ranks[k][b[same]]
        hit = open_[same]
        common[hit] += 1 << k
        left[hit] += 1 << k
        right[hit] += 1 << k
    longest = np.zeros(n, np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Marks the words inside the union of repeated sequences of ``least`` words or more."""
    at = np.arange(len(longest))
    return np.maximum.accumulate(np.where(longest >= least, at + longest, 0)) > at


def measure(texts: list[bytes], least_words: int) -> dict[str, np.ndarray]:
    """Counts for each text; see ``repetition_features``."""
    ids: dict[bytes, int] = {}
    split = [text.split() for text in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    words = np.fromiter((ids.setdefault(w, len(ids)) for ws in split for w in ws), np.int64,
                        int(sizes.sum()))
    owner = np.repeat(np.arange(len(texts)), sizes)
    longest = longest_repeats(words, owner) if len(words) else np.zeros(0, np.int64)

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.bincount(owner[marks], minlength=len(texts)).astype(np.int64)

    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, owner, longest)
    return {
        "n_words": sizes,
        "word_chars": np.array([len(t.translate(None, SPACE_BYTES).decode(errors="replace"))
                                for t in texts], np.int64),
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array([_repeated_lines(t) for t in texts], np.int64),
        "n_repeat_words": per_text(covered(longest, 3)),
        "n_covered_words": per_text(covered(longest, least_words)),
        "longest_repeat": most,
    }


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def repetition_features(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """The input's columns and, for each text: n_words, word_chars (code points in
    words), n_symbols, n_dup_lines, n_repeat_words (words in repeated three-word
    windows), n_covered_words (words in repeats of ``least_words`` or more) and
    longest_repeat (in words).

    Null and empty texts have zero of everything.  Rows are measured one by one,
    so repeated rows and equal doc_ids stay apart.  Columns with the names of
    the new ones are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "n_covered_words", "longest_repeat"]
    kept = docs.drop(*names, "_bytes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_bytes", 1 << 20):
            found = measure(batch.column("_bytes").to_pylist(), least_words)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(found[n]) for n in names)],
                [*batch.schema.names[:-1], *names])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.withColumn("_bytes", text_bytes()).mapInArrow(
        run, ", ".join([fields, *(f"{n} long" for n in names)]))


def judge_repetition(features: DataFrame, max_covered: float = 0.4,
                     max_longest: int = 40) -> DataFrame:
    """Add ``base_failed`` (under 50 words, or most of them in repeated windows) and
    ``kept``: at most ``max_covered`` of the words repeated, no repeat over ``max_longest``."""
    base_failed = (F.col("n_words") < 50) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return features.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed")
        & (F.col("n_covered_words") <= max_covered * F.col("n_words"))
        & (F.col("longest_repeat") <= max_longest))


def repetition_report(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of every document, and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return judge_repetition(repetition_features(docs)).drop("text")

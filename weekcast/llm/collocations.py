"""Phrases whose words belong together, from exact counts of all phrases of 2 to 5 words.

A phrase is frequent only if both of its halves that lack one word are.  So words are
numbered by frequency, and each step pairs the numbers of neighbours: pairs of frequent
words, pairs of frequent pairs that overlap, and so on.  The frequent pairs are numbered
by frequency in turn, and take the words' place in the texts.

Pairs are counted by tiles of the square that the numbers span.  A tile takes every n-th
cell of each row, shifted from row to row, so that common words spread over all tiles; n
grows with the corpus.  Each block of texts sends a tile its sorted pairs.  The tile's task
adds them up by direct address if they fill it well, and as sorted pairs otherwise.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.batches import by_size, text_bytes
from weekcast.llm.numbering import number_rows
from weekcast.plans.stores import fresh_store
from weekcast.sources.tables import read_table

#: Ends of pieces become full stops with spaces around, so that one split finds both.
_FOLD = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"." * 9 + b" ")
BLOCK_BYTES = 2 << 20
#: Words of the largest language for each tile, and cells for each pair up to which a tile
#: is counted by direct address.
TILE_WORDS, CELLS = 1_000_000, 8
#: Words, and pairs of numbers, that a task looks up at a time.
TABLE_WORDS, TABLE_PAIRS = 500_000, 4_000_000


def _tokens(text: bytes) -> list[bytes]:
    """The words in lower case, with a full stop between pieces."""
    return text.lower().translate(_FOLD).replace(b".", b" . ").split()


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers by byte place, which compresses well: high bytes are mostly equal."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _pack_long(numbers: np.ndarray) -> bytes:
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_long(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _written(df: DataFrame, name: str, **options: int) -> DataFrame:
    path = fresh_store(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Parquet looks at sizes only after 100 rows, and its reader takes in 4,096 at once.  Rows
#: that hold blocks are large, so each has a page of its own, and few of them share a group.
BLOCK_FILES = {"parquet.page.row.count.limit": 1, "parquet.page.size.row.check.min": 1,
               "parquet.block.row.count.limit": 8}


# ----------------------------------------------------------------- words


def word_counts(texts: DataFrame, tokens: Callable[[bytes], list[bytes]] = _tokens,
                skip: bytes | None = b".") -> DataFrame:
    """(lang, word, a): how often each word occurs in each language.  ``tokens`` splits a
    text; ``skip`` isn't counted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in by_size([batch], "text", 2 * BLOCK_BYTES):
                counts: dict[str, Counter] = {}
                for lang, text in zip(piece.column("lang"), piece.column("text")):
                    counts.setdefault(lang.as_py(), Counter()).update(tokens(text.as_py()))
                for lang, found in counts.items():
                    found.pop(skip, None)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang]).take(pa.array(np.zeros(len(found), np.int32))),
                         pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                        ["lang", "word", "n"])

    return texts.mapInArrow(count, "lang string, word binary, n long").groupBy(
        "lang", "word").agg(F.sum("n").alias("a"))


def numbered_words(texts: DataFrame, words: DataFrame, n_words: int,
                   tokens: Callable[[bytes], list[bytes]] = _tokens) -> DataFrame:
    """(lang, codes): the texts of each language in blocks, as numbers of frequent words;
    -1 stands for other words, ends of pieces and ends of texts."""
    texts = texts.withColumn("codes", F.lit(None).cast("binary"))
    for start in range(0, max(n_words, 1), TABLE_WORDS):
        rows = words.where(F.col("id").between(start, start + TABLE_WORDS - 1)).select(
            "lang", F.col("phrase").cast("binary").alias("word"), "id").toArrow()
        tables: dict[str, dict[bytes, int]] = {}
        for lang, word, number in zip(*(rows.column(c).to_pylist() for c in ("lang", "word", "id"))):
            tables.setdefault(lang, {})[word] = number
        shared = texts.sparkSession.sparkContext.broadcast(tables)

        def numbers_of(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
            for lang, text, known in zip(*(batch.column(c) for c in ("lang", "text", "codes"))):
                lang, split = lang.as_py(), tokens(text.as_py())
                get = shared.value.get(lang, {}).get
                numbers = np.fromiter((get(t, -1) for t in split), np.int32, len(split))
                yield lang, np.maximum(numbers, _unpack(known.as_py())) if known.is_valid else numbers

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in by_size(batches, "text", BLOCK_BYTES):
                codes = pa.array([_pack(numbers) for _, numbers in numbers_of(batch)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("text"), codes],
                                                 batch.schema.names)

        def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in by_size(batches, "text", BLOCK_BYTES):
                parts: dict[str, list[np.ndarray]] = {}
                for lang, numbers in numbers_of(batch):
                    parts.setdefault(lang, []).extend([numbers, np.array([-1], np.int32)])
                blocks = [_pack(np.concatenate(p)) for p in parts.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(parts), pa.string()), pa.array(blocks, pa.binary())], ["lang", "codes"])

        if start + TABLE_WORDS < n_words:
            texts = _written(texts.mapInArrow(look_up, texts.schema), "numbered-texts")
    return _written(texts.mapInArrow(join, "lang string, codes binary"), "phrase-codes", **BLOCK_FILES)


# ----------------------------------------------------------------- pairs


def neighbours(codes: np.ndarray) -> np.ndarray:
    """Places where a numbered phrase is followed by another."""
    return np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))


def added_up(cells: np.ndarray, counts: np.ndarray, area: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells of a tile in ascending order, and the sum of their counts."""
    if area <= CELLS * len(cells):
        total = np.bincount(cells, weights=counts, minlength=area)
        found = np.flatnonzero(total)
        return found, total[found].astype(np.int64)
    order = np.argsort(cells)
    cells, counts = cells[order], counts[order]
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]][:len(cells)])
    return cells[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def frequent_pairs(blocks: DataFrame, min_count: int, size: int, n_tiles: int) -> DataFrame:
    """(lang, first, second, a, id): the pairs of neighbours that occur often enough,
    numbered from the most frequent.  The blocks use numbers below ``size``."""
    width = -(-size // n_tiles)
    area = size * width

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, packed in zip(batch.column("lang").to_pylist(), batch.column("codes")):
                codes = _unpack(packed.as_py())
                at = neighbours(codes)
                first, second = codes[at].astype(np.int64), codes[at + 1].astype(np.int64)
                found, counts = np.unique((first + second) % n_tiles * area + first * width + second // n_tiles,
                                          return_counts=True)
                tiles, starts = np.unique(found // area, return_index=True)
                ends = [*starts[1:], len(found)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(tiles), pa.string()), pa.array(tiles, pa.int64()),
                    # Steps between sorted cells are small numbers, which compress well.
                    pa.array([_pack_long(np.diff(found[i:j], prepend=tile * area))
                              for tile, i, j in zip(tiles, starts, ends)], pa.binary()),
                    pa.array([_pack(counts[i:j]) for i, j in zip(starts, ends)], pa.binary())],
                    ["lang", "tile", "steps", "counts"])

    def add(table: pa.Table) -> pa.Table:
        cells = np.concatenate([np.cumsum(_unpack_long(s.as_py())) for s in table.column("steps")])
        counts = np.concatenate([_unpack(c.as_py()) for c in table.column("counts")])
        cells, counts = added_up(cells, counts.astype(np.int64), area)
        often = counts >= min_count
        first, tile = cells[often] // width, table.column("tile")[0].as_py()
        second = cells[often] % width * n_tiles + (tile - first) % n_tiles
        lang = pa.array([table.column("lang")[0].as_py()] * len(first), pa.string())
        return pa.table({"lang": lang, "first": first, "second": second, "a": counts[often]})

    pairs = _written(blocks.mapInArrow(deal, "lang string, tile long, steps binary, counts binary")
                     .groupBy("lang", "tile").applyInArrow(add, "lang string, first long, second long, a long"),
                     "pair-counts")
    return _written(number_rows(pairs, ["lang"], [F.desc("a"), "first", "second"], "id"), "frequent-pairs")


def numbered_pairs(blocks: DataFrame, pairs: DataFrame, n_pairs: int) -> DataFrame:
    """The blocks with the numbers of frequent pairs in place of those of their first parts."""
    blocks = blocks.withColumn("next", F.lit(None).cast("binary"))
    for start in range(0, n_pairs, TABLE_PAIRS):
        rows = pairs.where(F.col("id").between(start, start + TABLE_PAIRS - 1)).select(
            "lang", (F.shiftleft("first", 32) + F.col("second")).alias("pair"), "id").toPandas()
        tables = {}
        for lang, part in rows.groupby("lang"):
            part = part.sort_values("pair")
            tables[lang] = part["pair"].to_numpy(), part["id"].to_numpy(np.int32)
        shared = blocks.sparkSession.sparkContext.broadcast(tables)

        last = start + TABLE_PAIRS >= n_pairs

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    row = batch.slice(i, 1)
                    lang, packed, known = (row.column(c)[0].as_py() for c in ("lang", "codes", "next"))
                    codes = _unpack(packed)
                    found = np.full(len(codes), -1, np.int32) if known is None else _unpack(known)
                    if lang in shared.value:
                        keys, numbers = shared.value[lang]
                        at = neighbours(codes)
                        wanted = codes[at].astype(np.int64) << 32 | codes[at + 1]
                        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                        hit = keys[place] == wanted
                        found[at[hit]] = numbers[place[hit]]
                    columns = [pa.array([_pack(found)], pa.binary())]
                    if not last:
                        columns.insert(0, row.column("codes"))
                    yield pa.RecordBatch.from_arrays([row.column("lang"), *columns], names)

        names = ["lang", "codes"] if last else ["lang", "codes", "next"]
        blocks = _written(blocks.mapInArrow(look_up, ", ".join(
            f"{c} {'string' if c == 'lang' else 'binary'}" for c in names)), "phrase-codes", **BLOCK_FILES)
    return blocks


# --------------------------------------------------------------- phrases


def _largest(phrases: DataFrame) -> int:
    """How many numbers the language with most phrases uses."""
    return phrases.agg(F.coalesce(F.max("id") + 1, F.lit(0))).first()[0]


def frequent_phrases(texts: DataFrame, min_count: int, max_words: int) -> tuple[DataFrame, DataFrame]:
    """All frequent phrases of two words or more, and (lang, n) with the number of words.

    A phrase has its count ``a``; the counts ``lefts`` and ``rights`` of its parts when cut
    after 1, 2, ... words; and ``held``: it is part of a longer one that is as frequent.
    """
    counted = _written(word_counts(texts), "word-counts")
    words = number_rows(counted.where(F.col("a") >= min_count), ["lang"], [F.desc("a"), "word"], "id")
    none = F.array().cast("array<long>")
    level = _written(words.select("lang", "id", F.col("word").cast("string").alias("phrase"),
                                  F.col("word").cast("string").alias("last"), "a",
                                  none.alias("lefts"), none.alias("rights")), "phrases")
    size = _largest(level)
    sizes = counted.groupBy("lang").agg(F.sum("a").alias("n"))
    n_tiles = 1 + (sizes.agg(F.max("n")).first()[0] or 0) // TILE_WORDS
    blocks, found = numbered_words(texts, level, size), []
    for length in range(2, max_words + 1):
        pairs = frequent_pairs(blocks, min_count, size, n_tiles)
        size = _largest(pairs)
        first = level.select("lang", F.col("id").alias("first"), "phrase", "lefts", F.col("a").alias("left"))
        second = level.select("lang", F.col("id").alias("second"), "last", "rights", F.col("a").alias("right"))
        longer = _written(pairs.join(first, ["lang", "first"]).join(second, ["lang", "second"]).select(
            "lang", "id", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "a",
            F.array_append("lefts", F.col("left")).alias("lefts"),
            F.array_prepend("rights", F.col("right")).alias("rights"),
            "first", "second", "left", "right"), "phrases")
        if length > 2:
            part = longer.where("a = left").select("lang", F.col("first").alias("id")).union(
                longer.where("a = right").select("lang", F.col("second").alias("id"))).distinct()
            found.append(level.join(part.withColumn("held", F.lit(True)), ["lang", "id"], "left"))
        level = longer.drop("first", "second", "left", "right")
        if not size:
            break
        if length < max_words:
            blocks = numbered_pairs(blocks, pairs, size)
    found.append(level.withColumn("held", F.lit(None).cast("boolean")))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return phrases, sizes


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 100, max_words: int = 5) -> DataFrame:
    """Each language's phrases that occur far more often than their parts would by chance.

    The score of a cut is floor(1000 * a * n / (l * r)): a, l and r count the phrase and
    both parts, n all words of the language.  A phrase has the score of its weakest cut.
    Phrases that occur only inside one longer phrase are left out.  Returns the best
    ``top`` of each language: lang, rank, phrase, a, l, r, n and score.

    Texts in A-Z lower case are split at ``.,;:!?`` and line ends, then at spaces and tabs.
    Null texts are empty, null languages are ``und``, repeated rows count again, other
    columns are ignored.  Without frequent phrases there are no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text_bytes())
    phrases, sizes = frequent_phrases(texts, min_count, max_words)
    a, n, l, r = (f"CAST({c} AS DECIMAL(16, 0))" for c in ("a", "n", "x.l", "x.r"))
    cuts = F.transform(F.arrays_zip(F.col("lefts").alias("l"), F.col("rights").alias("r")),
                       lambda x, i: F.struct(x["l"], x["r"], i.alias("cut")))
    score = F.expr(f"array_min(transform(cuts, x -> struct({a} * {n} * 1000 DIV ({l} * {r}) AS score,"
                   " x.cut AS cut, x.l AS l, x.r AS r)))")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (phrases.where("held IS NULL").join(F.broadcast(sizes), "lang").withColumn("cuts", cuts)
            .withColumn("best", score).select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, root, "documents"))

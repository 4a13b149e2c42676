"""Encode and decode a corpus through a table of its distinct words.

Spark splits the texts into words and counts them.  Every word frequent enough
for the table is encoded once, its ids are joined to the vocabulary's pieces
for decoding, and the table's entries are put back at the words' positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weekcast.llm.batches import by_size, text_bytes
from weekcast.llm.bpe import load_tokenizer_json, word_encoder
from weekcast.plans.stores import fresh_store
from weekcast.sources.tables import read_table

SPACES = r"[ \t\n\x0B\f\r]+"


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each white-space separated word occurs."""
    return (docs.select(F.explode(F.split(F.col("text").cast("string"), SPACES)).alias("word"))
            .where("word != ''").groupBy("word").agg(F.count("*").alias("n")))


def encode_words(words: DataFrame, tokenizer_json: str) -> DataFrame:
    """(word, ids, decoded): each word's ids, and their pieces joined by spaces."""
    spark = words.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        for batch in batches:
            ids = [np.frombuffer(encoder[w.encode()], "<u4").tolist()
                   for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array(ids, pa.list_(pa.int32()))], ["word", "ids"])

    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True)
    pieces = spark.createDataFrame([(i, p) for p, i in vocabulary.items()], "id int, piece string")
    table = words.select("word").mapInArrow(encode, "word string, ids array<int>")
    return (table.select("word", "ids", F.posexplode("ids").alias("at", "id"))
            .join(F.broadcast(pieces), "id")
            .groupBy("word").agg(F.first("ids").alias("ids"),
                                 F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("p"))
            .select("word", "ids", F.array_join("p.piece", " ").alias("decoded")))


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None,
                     max_table_words: int = 1_000_000) -> DataFrame:
    """One row per input row: doc_id, ids (little-endian 32-bit integers) and
    decoded (the ids' pieces, joined by spaces).

    The table holds the words that make up at least one in ``max_table_words``
    of all words, so it has at most that many rows and is safe to broadcast.
    Rarer words are encoded by the task that meets them.  A null or empty text
    has no ids and decodes to the empty text; repeated rows and null doc_ids
    stay as they are; other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = load_tokenizer_json(tokenizer_path)
    store = fresh_store(spark, "word-counts")
    word_counts(docs).where("n > 1").write.parquet(store)
    counts = spark.read.parquet(store)
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") * max_table_words >= total)
    rows = encode_words(frequent, tokenizer_json).toArrow()
    table = spark.sparkContext.broadcast(
        {w.encode(): (np.array(i, "<u4").tobytes(), d.encode())
         for w, i, d in zip(*(rows.column(c).to_pylist() for c in ("word", "ids", "decoded")))})

    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, encoder = table.value, word_encoder(tokenizer_json)

        def entry(word: bytes) -> tuple[bytes, bytes]:
            found = known.get(word)
            if found is None:
                ids = encoder[word]
                found = ids, encoder.decode(ids)
            return found

        for batch in by_size(batches, "text", 1 << 20):
            ids, decoded = [], []
            for text in batch.column("text").to_pylist():
                entries = [entry(word) for word in text.split()]
                ids.append(b"".join([e[0] for e in entries]))
                decoded.append(b" ".join([e[1] for e in entries if e[0]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()),
                 pa.array(decoded, pa.binary()).cast(pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(
        put_back, "doc_id long, ids binary, decoded string")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and decoded text."""
    encoded = encode_documents(read_table(spark, root, "documents"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))

"""Token ids as Parquet list columns that training jobs can read selectively."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from weekcast.llm.batches import by_size, text_bytes
from weekcast.llm.bpe import load_tokenizer_json, word_encoder
from weekcast.plans.stores import fresh_store
from weekcast.sources.tables import read_table

SCHEMA = (StructType().add("doc_id", "long").add("part", "integer").add("start_in_part", "long")
          .add("n_tokens", "long").add("ids", ArrayType(IntegerType(), containsNull=False)))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None,
                      end_id: int = 1, encoding: str = "dictionary",
                      row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Write each document's ids and ``end_id`` in ascending doc_id order.

    Files follow each other by ``part``, and rows inside a file are in order.
    ``encoding`` is "dictionary" or "delta"; Parquet's page indexes let a reader
    fetch single documents or only the counts.  Null and empty texts hold just
    the end id; null doc_ids come first, and repeated rows are all written.
    """
    tokenizer_json = load_tokenizer_json(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = word_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in by_size(batches, "text", 1 << 20):
            ids = [encoder.encode(text) + end for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0] + [len(i) // 4 for i in ids])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(ids), part, "i4")),
                 pa.array(start + ends[:-1]), pa.array(np.diff(ends)),
                 pa.ListArray.from_arrays(ends.astype("i4"), np.frombuffer(b"".join(ids), "<i4"))],
                ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
            start += int(ends[-1])

    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding: {encoding}")
    delta = encoding == "delta"
    (docs.select(F.col("doc_id").cast("long"), text_bytes())
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SCHEMA)
     .write.option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.enable.dictionary", str(not delta).lower())
     .option("parquet.writer.version", "PARQUET_2_0" if delta else "PARQUET_1_0")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids.

    Only the files' totals, one row each, meet in one place to find where
    each file starts.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("base") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def ids_checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ids by the CRC-32 of their little-endian 32-bit form."""
    for batch in batches:
        ids = batch.column("ids")
        values, ends = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents as token files and describe each from what they hold."""
    path = fresh_store(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path)
    return read_token_files(spark, path).mapInArrow(
        ids_checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")

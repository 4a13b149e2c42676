"""Prepare a text corpus for training: drop toxic and repetitive documents, keep one
of each family of near duplicates, cut out benchmark passages, and tokenize.

Each stage is a function of (spark, docs, root) and reads all that its predecessor
kept; ``run`` writes every stage's result to the shared folder.  Null texts count as empty,
repeated rows are judged one by one (of rows that share a doc_id, near duplicates keep all
or none), and other columns pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.decontamination import locate_passages
from weekcast.llm.repetition import judge_repetition, repetition_features
from weekcast.llm.similarity_join import similar_documents
from weekcast.llm.toxicity import THRESHOLD, score_texts, train_on_labels
from weekcast.llm.word_table import encode_documents
from weekcast.plans.stores import fresh_store
from weekcast.sources.tables import read_table


def slim(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns packed into ``others``, so that no name clashes
    with the operators' own columns."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(
        F.lit(0).alias("_"), *[docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(rest)]).alias("others"))


def restore(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that :func:`slim` made."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = {c: F.col(f"others.c{i}").alias(c) for i, c in enumerate(rest)}
    return rows.select(*[packed[c] if c in packed else F.col(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = train_on_labels(docs, read_table(spark, root, "labels"))
    return restore(score_texts(slim(docs), model).where(F.col("score") < THRESHOLD), docs)


def drop_repetitive(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the rules on length and repetition."""
    return restore(judge_repetition(repetition_features(slim(docs))).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each family of near duplicates, and documents without an id."""
    families = similar_documents(docs).where("component_id != doc_id").select(
        "doc_id").distinct()
    return docs.join(families, "doc_id", "left_anti").select([f"`{c}`" for c in docs.columns])


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages that benchmark items share with them."""
    clean = restore(locate_passages(slim(docs), read_table(spark, root, "benchmark"), cut=True), docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, n_tokens and ids, as little-endian 32-bit integers, of every document."""
    return encode_documents(docs).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_store(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents that share a MinHash key gather in one group, and a signature tree
over each group's sets finds the links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.batches import by_size, text_bytes
from weekcast.llm.components import connected_components
from weekcast.llm.numbering import number_rows
from weekcast.llm.shingles import WordHashes, band_keys, shingle_set
from weekcast.llm.signature_tree import join
from weekcast.plans.stores import fresh_store
from weekcast.sources.tables import read_table

#: Members of one group in one tree.
BLOCK = 1000


def describe(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key (equal for equal sets) and bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in by_size(batches, "text", 4 << 20):
            sets = [shingle_set(t, hashes, words) for t in batch.column("text").to_pylist()]
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            bands = [band_keys(s).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "set_key", "bands"])

    return _texts(docs).mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_bytes(),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))


def _tree_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): each member that a tree connects with smaller ones, and the smallest.

    Members with equal ``tree`` share a tree; those with equal ``part`` are known to
    be connected.
    """
    def run(table: pa.Table) -> pa.Table:
        hashes = WordHashes()
        table = table.sort_by([("group", "ascending"), ("near", "ascending")])
        nodes = table.column("node").to_numpy()
        known = np.unique(table.column("part").to_numpy(), return_inverse=True)[1]
        sets = [shingle_set(t, hashes, words) for t in table.column("text").to_pylist()]
        found = np.unique(join(sets, percent, known), return_inverse=True)[1]
        least = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(least, found, nodes)
        linked = least[found] < nodes
        return pa.table({"a": nodes[linked], "b": least[found][linked]})

    return (members.select("tree", "group", "near", "node", "part", "text").groupBy("tree")
            .applyInArrow(run, "a long, b long").checkpoint())


def _with_parts(members: DataFrame, stars: DataFrame) -> DataFrame:
    """Replace each member's part by the one that its part is linked to, if any."""
    return (members.join(stars, members["part"] == stars["a"], "left")
            .withColumn("part", F.coalesce("b", "part")).drop("a", "b"))


def _find_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between members (node, group, near, place in the group, text).

    Small groups share trees, and a group over ``BLOCK`` members is cut into blocks.
    Then one member of each component stands for it in trees over the group's
    blocks, which settles families of near copies.  Only groups still in several
    components are compared block by block.
    """
    members = members.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumn(
        "part", F.col("node"))
    bins = 1 + members.count() * 2 // BLOCK
    tree = F.when(F.col("block") == 0, F.pmod(F.xxhash64("group"), F.lit(bins))).otherwise(
        F.xxhash64("group", "block"))
    links = _tree_links(members.withColumn("tree", tree), words, percent)
    large = members.where(F.col("place") == BLOCK).select("group")
    if large.isEmpty():
        return links

    rest = _with_parts(members.join(large, "group", "left_semi"), links)
    heads = number_rows(rest.where("node = part").select("group", "near", "node", "part", "text"),
                        ["group"], ["near", "node"], "place")
    more = _tree_links(heads.withColumn(
        "tree", F.xxhash64("group", F.floor(F.col("place") / BLOCK))), words, percent)

    rest = _with_parts(rest, more)
    apart = rest.groupBy("group").agg(
        F.min("part").alias("x"), F.max("part").alias("y"),
        F.max("block").alias("last")).where("x != y").select("group", "last")
    pairs = (rest.join(apart, "group")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
             .where("block != other")
             .withColumn("tree", F.xxhash64("group", F.least("block", "other"),
                                            F.greatest("block", "other"))))
    return links.unionByName(more).unionByName(_tree_links(pairs, words, percent))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id for every input row.

    A document's set holds its distinct runs of ``words`` words, A-Z in lower case,
    or its whole word sequence if it is shorter.  Two documents are linked when
    their sets' Jaccard similarity is at least ``percent``/100; component_id is the
    smallest doc_id that links reach.  Texts without words, null ones included, are
    linked with nothing.  Rows with equal doc_ids are one document for the links,
    though each row is returned; a null doc_id is linked with nothing and has a null
    component_id.  Other columns are ignored.
    """
    spark = docs.sparkSession
    store = fresh_store(spark, "shingle-keys")
    describe(docs, words).write.parquet(store)
    described = spark.read.parquet(store)

    # Equal sets are one node: the smallest document stands for them all.
    usable = described.where("n_shingles > 0 and doc_id is not null")
    nodes = usable.groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key", "bands")).alias("first")).select(
        "set_key", F.col("first.doc_id").alias("node"), "first.text_key", "first.bands").checkpoint()
    keyed = nodes.select("node", F.explode("bands").alias("band"))
    hubs = keyed.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("far")).where(
        "a < far").select("band", "a")
    groups = connected_components(
        keyed.join(hubs, "band").select("a", F.col("node").alias("b")).distinct())

    keys = nodes.select("node", "text_key", F.get("bands", F.lit(0)).alias("near"))
    placed = number_rows(
        groups.withColumnRenamed("component", "group").join(keys, "node"),
        ["group"], ["near", "node"], "place")
    texts = fresh_store(spark, "group-texts")
    (_texts(docs).withColumnRenamed("doc_id", "node").join(placed, ["node", "text_key"])
     .dropDuplicates(["node", "text_key"]).write.parquet(texts))
    links = _find_links(spark.read.parquet(texts), words, percent)

    # A document can stand for several sets if its id occurs with several texts.
    shared = usable.select(F.col("doc_id").alias("b"), "set_key").join(
        nodes.select("set_key", F.col("node").alias("a")), "set_key").where("a != b").select("a", "b")
    of = connected_components(links.unionByName(shared))
    return described.join(of, described["doc_id"] == of["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_families(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its family of near duplicates."""
    return similar_documents(read_table(spark, root, "documents"))

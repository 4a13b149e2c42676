"""Merkle manifest of a document table: a digest for the whole, one for each source, and a
proof for each document.

Every document is a leaf.  In each source the leaves stand in order of their doc_id, and
runs of 16 neighbours become the digest of their digests until one is left.  The sources'
digests are joined the same way into the root.

A leaf's place is its rank among the source's ids, found without sorting documents: each
source keeps a bitmap of its ids, of which only words with a set bit are stored, and a
directory of the bits before each word.  Documents then fall into slot arrays of 4,096,
which shrink by three levels at a time.  Spark spreads the words and arrays, so a source
that holds most documents needs no larger task than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.numbering import number_rows
from weekcast.plans.stores import fresh_store

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of a node; levels that one slot array spans; slots of an array.
RUN, LEVELS, SLOTS = 16, 3, 4096
HEX = 64


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of the fields, each written as its length in bytes, a colon and its value,
    or as a dash if it is null."""
    told = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-"))
            for f in (field.cast("string") for field in fields)]
    return F.unhex(F.sha2(F.concat(*told).cast("binary"), 256))


# ------------------------------------------------------------ leaf places


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_store(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_directory(leaves: DataFrame) -> DataFrame:
    """(tree, word, bits, extra, before, n): each tree's bitmap of ids in words of 64, with
    the number of leaves before the word and in the tree.  ``extra`` lists bits that stand
    for several leaves, and how many more."""
    bit = F.expr("shiftleft(1L, int(doc_id & 63))")
    words = (leaves.groupBy("tree", "doc_id").agg(F.count("*").alias("n"))
             .groupBy("tree", F.shiftright("doc_id", 6).alias("word"))
             .agg(F.bit_or(bit).alias("bits"), F.sum("n").alias("n"),
                  F.collect_list(F.when(F.col("n") > 1, F.struct(
                      F.expr("int(doc_id & 63)").alias("bit"), (F.col("n") - 1).alias("more")))).alias("extra")))
    ranged = _stored(words.repartitionByRange("tree", "word").withColumn("part", F.spark_partition_id()),
                     "id-words")
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("tree", "part").agg(F.sum("n").alias("n")).select(
        "tree", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    inside = Window.partitionBy("tree", "part").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
            .join(parts, ["tree", "part"])
            .select("tree", "word", "bits", "extra", (F.col("start") + F.col("inside")).alias("before"),
                    F.col("size").alias("n")))


def placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their place in their tree, from 0, and the tree's size ``n``."""
    directory = _stored(id_directory(leaves), "id-directory")
    below = F.expr("~shiftleft(-1L, int(doc_id & 63)) & bits")
    more = F.expr("aggregate(filter(extra, x -> x.bit < int(doc_id & 63)), 0L, (s, x) -> s + x.more)")
    ranked = (leaves.withColumn("word", F.shiftright("doc_id", 6))
              .join(directory, ["tree", "word"])
              .withColumn("place", F.col("before") + F.bit_count(below) + more)
              .withColumn("repeated", F.expr("exists(extra, x -> x.bit = int(doc_id & 63))"))
              .select(*leaves.columns, "n", "place", "repeated"))
    if directory.where(F.size("extra") > 0).isEmpty():
        return ranked.drop("repeated")
    # Rows that share an id follow each other in order of their digests.
    copies = number_rows(ranked.where("repeated"), ["tree", "doc_id"], ["digest"], "copy")
    return (ranked.where("NOT repeated").withColumn("copy", F.lit(0)).unionByName(copies)
            .withColumn("place", F.col("place") + F.col("copy")).drop("repeated", "copy"))


# ------------------------------------------------------------ slot arrays


def levels_of(digests: str, n: int) -> list[str]:
    """An array's digests as hex text, then those of each level above it, for a tree that
    has n nodes at the array's level."""
    levels = [digests]
    while n > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append("".join([sha256(below[i:i + RUN * HEX].encode()).hexdigest()
                               for i in range(0, len(below), RUN * HEX)]))
        n = -(-n // RUN)
    return levels


def steps_of(levels: list[str], slot: int) -> list[str]:
    """The digests left and right of a slot's node in its run, for each level."""
    steps = []
    for level in levels[:-1]:
        start = slot // RUN * RUN * HEX
        own = slot * HEX
        steps += [level[start:own], level[own + HEX:start + RUN * HEX]]
        slot //= RUN
    return steps


def folded(digest: str, steps: list[str]) -> str:
    """The root that a digest leads to."""
    for before, after in zip(steps[::2], steps[1::2]):
        digest = sha256((before + digest + after).encode()).hexdigest()
    return digest


ARRAYS = ("tree string, block long, n long, top string, digests binary, ids binary,"
          " received binary")


def _slot_array(table: pa.Table) -> pa.Table:
    """One group of leaves or nodes as a row of arrays, each value at its slot."""
    slot = table.column("place").to_numpy() % SLOTS
    size, n = len(slot), table.column("n")[0].as_py()

    def dealt(column: str) -> np.ndarray:
        joined = b"".join(table.column(column).to_pylist())
        out = np.empty((size, 32), np.uint8)
        out[slot] = np.frombuffer(joined, np.uint8).reshape(size, 32)
        return out

    ids = np.empty(size, np.int64)
    ids[slot] = table.column("doc_id").to_numpy()
    digests = dealt("digest").tobytes()
    return pa.table({
        "tree": table.column("tree")[:1], "block": [table.column("place")[0].as_py() // SLOTS], "n": [n],
        "top": [levels_of(digests.hex(), n)[-1]], "digests": [digests], "ids": [ids.tobytes()],
        "received": [dealt("received").tobytes()]})


def slot_arrays(nodes: DataFrame) -> list[DataFrame]:
    """Stored slot arrays of all trees: those of ``nodes`` (tree, place, n, digest, doc_id,
    received) first, then those of the arrays' tops, until each tree is one array."""
    stages = []
    while True:
        arrays = _stored(nodes.groupBy("tree", F.floor(F.col("place") / SLOTS)).applyInArrow(
            _slot_array, ARRAYS), "slot-arrays")
        stages.append(arrays)
        if (arrays.agg(F.max("n")).first()[0] or 0) <= SLOTS:
            return stages
        top = F.unhex("top")
        nodes = arrays.select("tree", F.col("block").alias("place"), F.ceil(F.col("n") / SLOTS).alias("n"),
                              top.alias("digest"), F.lit(0).cast("long").alias("doc_id"), top.alias("received"))


def _paths(stages: list[DataFrame], steps: DataFrame) -> DataFrame:
    """(tree, subroot, block, steps) for the first stage's arrays: the steps from each
    array's top to the root, given those of the trees' tops (tree, subroot, steps)."""
    steps = steps.withColumn("block", F.lit(0).cast("long"))
    for arrays in reversed(stages[1:]):

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for r in batch.to_pylist():
                    levels = levels_of(r["digests"].hex(), r["n"])
                    size = len(r["digests"]) // 32
                    yield pa.RecordBatch.from_pydict({
                        "tree": [r["tree"]] * size, "subroot": [r["subroot"]] * size,
                        "block": [r["block"] * SLOTS + i for i in range(size)],
                        "steps": [steps_of(levels, i) + r["steps"] for i in range(size)]})

        steps = arrays.select("tree", "block", "n", "digests").join(steps, ["tree", "block"]).mapInArrow(
            spread, "tree string, subroot string, block long, steps array<string>")
    return steps


# -------------------------------------------------------------- manifest


def document_proofs(docs: DataFrame, received: str | None = None) -> DataFrame:
    """Leaf, source digest, root and proof of every document.

    ``received`` names a column with the text as a reader got it (default: the text
    itself).  Its leaf is folded with the original neighbours: ``verified`` tells if that
    leads to the root.  Returns doc_id, leaf, subroot, root, proof_sha256 (digest of the
    neighbours, level by level), folded_root and verified.

    Nulls in any field are digested as such; null sources form a source of their own, which
    comes first.  Rows that share a doc_id in a source each have a leaf, in order of their
    digests, and a null doc_id counts as the smallest number.  Absent columns count as null,
    others are ignored.  An empty table has no rows.
    """
    fields = {c: F.col(c) if c in docs.columns else F.lit(None).cast("string") for c in FIELDS}
    copy = fields | {"text": F.col(received) if received else fields["text"]}
    smallest = F.lit(-2 ** 63).cast("long")
    # A source's tree name: empty for null, so that it comes first.
    leaves = _stored(docs.select(
        F.coalesce(F.concat(F.lit("="), fields["source"].cast("string")), F.lit("")).alias("tree"),
        F.coalesce(fields["doc_id"].cast("long"), smallest).alias("doc_id"),
        leaf_digest(list(fields.values())).alias("digest"),
        leaf_digest(list(copy.values())).alias("received")), "leaves")
    stages = slot_arrays(placed(leaves))
    subroots = stages[-1].select(F.col("tree").alias("name"), F.unhex("top").alias("digest"))
    sources = number_rows(subroots.withColumn("tree", F.lit("")), ["tree"], ["name"], "place")
    n_sources = F.lit(sources.count()).cast("long")
    above = slot_arrays(sources.select("tree", "place", n_sources.alias("n"), "digest",
                                       F.col("place").alias("doc_id"), F.col("digest").alias("received")))
    top = above[-1].select("top").first()
    root = top["top"] if top else None

    # The sources' own steps: one level of arrays further down than their tops.
    none = docs.sparkSession.createDataFrame([("", "", [])], "tree string, subroot string, steps array<string>")
    lead = _paths([above[0], *above], none).select(F.col("block").alias("place"), "steps")
    named = sources.join(lead, "place").select(F.col("name").alias("tree"), "steps",
                                               F.lower(F.hex("digest")).alias("subroot"))
    arrays = (stages[0].select("tree", "block", "n", "digests", "ids", "received")
              .join(_paths(stages, named), ["tree", "block"]))

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                r = batch.slice(row, 1).to_pylist()[0]
                digests, got = r["digests"].hex(), r["received"].hex()
                levels, size = levels_of(digests, r["n"]), len(r["digests"]) // 32
                proofs, roots = [], []
                for slot in range(size):
                    steps = steps_of(levels, slot) + r["steps"]
                    proofs.append(sha256("".join(steps).encode()).hexdigest())
                    roots.append(folded(got[slot * HEX:(slot + 1) * HEX], steps))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": np.frombuffer(r["ids"], np.int64),
                    "leaf": [digests[i:i + HEX] for i in range(0, len(digests), HEX)],
                    "subroot": [r["subroot"]] * size, "root": [root] * size, "proof_sha256": proofs,
                    "folded_root": roots, "verified": [found == root for found in roots]})

    told = arrays.mapInArrow(prove, "doc_id long, leaf string, subroot string, root string,"
                                    " proof_sha256 string, folded_root string, verified boolean")
    return told.withColumn("doc_id", F.when(F.col("doc_id") != smallest, F.col("doc_id")))

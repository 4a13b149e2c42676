"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hooked(links: DataFrame, keep: str) -> DataFrame:
    """Point each node's neighbours, those that ``keep`` selects, at its smallest neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = links.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    return moved.unionByName(own).where("a != b").distinct()


def _only_stars(links: DataFrame) -> bool:
    """Whether every node on the left has one link, to a node never on the left."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("out")))
    return ends.groupBy("node").agg(F.sum("out").alias("n"), F.min("out").alias("least")).where(
        "n > 1 or (n = 1 and least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest node.

    ``links`` has columns a and b.  Rounds of joins link each node's larger
    neighbours, then its smaller ones, to the smallest node among them, until
    every component is a star.  Links never outnumber the input, and each
    round's are written to the checkpoint folder.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a != b").distinct().checkpoint()
    while not _only_stars(stars):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _hooked(_hooked(both, "b > a"), "true").checkpoint()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select("b", "b").toDF("node", "component").distinct())

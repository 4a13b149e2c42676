"""Find licence texts by the digest of their canonical form."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.licence_texts import LICENCES
from weekcast.sources.tables import read_table

#: Spellings that licence texts use for the same word.
EQUIVALENT = {"licence": "license", "organisation": "organization", "favour": "favor",
              "authorised": "authorized", "recognised": "recognized", "behaviour": "behavior",
              "noncommercial": "non commercial", "https": "http"}

#: Words after "copyright" where a wrapped line goes on with a licence's own text.
_PROSE = ("notices?|holders?|owners?|ownership|licen[sc]es?|laws?|and|or|interests?|in|on|of|if|is|are|as|act|"
          "to|for|treaty|treaties|statements?|disclaimers?|permissions?|doctrines?|rights?|claims?|"
          "infringements?|protection|status|the (?:software|library|program|work)")

#: Lines that name an owner, with or without a year, or reserve all rights.
OWNER_LINE = (
    r"(?m)^[^\p{L}\n]*(?:"
    r"(?:copyright|\(c\)|©)[^\n]*(?:\d{4}|<year>|\[year\]|yyyy)[^\n]*"
    r"|(?:copyright\s*(?:\(c\)|©|:)|©)[^\n]*"
    rf"|copyright[ \t]++(?!(?:{_PROSE})\b)[^\n]+"
    r"|<copyright notice>"
    r"|all rights reserved[^\p{L}\n]*)$")

#: "(c)" also marks a third item, so without a year it names an owner only near the top.
OWNER_AT_TOP = r"\A((?:[^\n]*\n){0,3}?)[^\p{L}\n]*\(c\)[ \t]+\p{L}[^\n]*"

#: Places where a licence names the owner within its conditions.
OWNER_IN_TEXT = {
    r"neither the names? of .{1,200}? nor the names of (?:(?:its|their|any|the) )?contributors":
        "neither the name of the owner nor the names of its contributors",
    r"software is provided by .{1,200}? as is": "software is provided by the owner as is",
    r"in no event shall .{1,200}? be liable": "in no event shall the owner be liable",
}


def canonical(text: Column) -> Column:
    """Lower case, without owners and punctuation, in one spelling and with single spaces."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    no_owner = F.regexp_replace(F.regexp_replace(lower, OWNER_LINE, ""), OWNER_AT_TOP, "$1")
    words = F.regexp_replace(no_owner, r"[^\p{L}\p{N}]+", " ")
    spelled = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])),
                     EQUIVALENT.items(), words)
    return F.trim(reduce(lambda t, pair: F.regexp_replace(t, *pair), OWNER_IN_TEXT.items(), spelled))


def digests(texts: DataFrame) -> DataFrame:
    """(licence, digest) of known texts; the table is as small as the list of licences."""
    return texts.select("licence", F.sha2(canonical(F.col("text")).cast("binary"), 256)
                        .alias("digest")).dropDuplicates(["digest"])


def scan_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per doc_id: licence (of the entire text, else null) and notices
    (sorted licences whose notice is an entire line of the text).

    ``known`` has columns licence and text, and defaults to common licences.
    Null and empty texts match nothing.  Rows with an equal doc_id, or with a
    null one, are scanned together; other columns are ignored.
    """
    if known is None:
        known = docs.sparkSession.createDataFrame(
            [(name, text) for name, texts in LICENCES.items() for text in texts],
            "licence string, text string")
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select("doc_id", F.posexplode(
        F.concat(F.array(text), F.split(text, "\n"))).alias("at", "part"))
    found = parts.select("doc_id", "at", F.sha2(canonical(F.col("part")).cast("binary"), 256)
                         .alias("digest")).join(F.broadcast(digests(known)), "digest", "left")
    return found.groupBy("doc_id").agg(
        F.max(F.when(F.col("at") == 0, F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(F.col("at") > 0, F.col("licence")))).alias("notices"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences of every document: as its whole text, and as notices in it."""
    return scan_licences(read_table(spark, root, "documents"))

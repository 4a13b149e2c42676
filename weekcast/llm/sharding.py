"""Spread documents over shards of equal size, keeping equal texts together.

Balanced label propagation: copies of a text are linked, every document starts
in a shard of its own choice, and round by round linked documents move to the shard
that holds most of their neighbours and has room for them.  Where none of their
neighbours' shards has room, they move together to one with free places, until every
text has its place.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.numbering import number_rows
from weekcast.plans.stores import fresh_store
from weekcast.sources.tables import read_table


def _per_shard(rows: DataFrame, shards: int, amount: Column) -> list[int]:
    """``amount`` for each shard; one number for each shard reaches the driver."""
    found = {r[0]: r[1] for r in rows.groupBy("shard").agg(amount).collect()}
    return [int(found.get(s) or 0) for s in range(shards)]


def _pick(values: list, index: Column) -> Column:
    return F.get(F.array(*(F.lit(v) for v in values)), index.cast("int"))


#: So many of the largest texts are placed one by one in each round.
LARGEST = 1000

#: Texts that want the same shard are let in by lots, as far as they fit.
LOTS = 1000


def _pack(texts: list, room: list[int]) -> list[tuple]:
    """Places for a few texts, largest first; takes their copies off ``room``.

    Only a text that fits nowhere as a whole is divided, over the emptiest shards.
    """
    placed = []
    for key, copies, home in texts:
        while copies:
            fitting = [s for s, free in enumerate(room) if free >= copies]
            shard = (home if home in fitting else min(fitting, key=lambda s: room[s]) if fitting
                     else max(range(len(room)), key=lambda s: room[s]))
            n = min(copies, room[shard])
            placed.append((key, shard, n))
            room[shard] -= n
            copies -= n
    return placed


def _drawn(room: list[int], salt: int) -> Column:
    """A shard for each text, drawn in proportion to the free places."""
    number = F.pmod(F.xxhash64("text_key", F.lit(f"shard {salt}")), F.lit(max(1, sum(room))))
    ends = list(accumulate(room))
    return F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= number))


def nearest_shards(places: DataFrame, waiting: DataFrame, room: list[int], salt: int) -> DataFrame:
    """Where the copies of each waiting text want to go, as column ``home``: the shard that
    holds most of them among those with room for all, so that the fewest move.

    If none of their shards has room, a shard is drawn by its free places.
    """
    fits = _pick(room, F.col("shard")) >= F.col("copies")
    best = F.max(F.struct(fits.alias("fits"), "n", F.xxhash64("text_key", "shard"), "shard"))
    return places.join(waiting, "text_key").groupBy("text_key", "copies").agg(best.alias("best")).select(
        "text_key", "copies", F.when(F.col("best.fits"), F.col("best.shard")).otherwise(_drawn(room, salt)).alias("home"))


def propagate(groups: DataFrame, room: list[int]) -> DataFrame:
    """(text_key, shard, n): how many copies of each text go to each shard.

    ``groups`` has the same columns and says where the copies lie; ``room`` has
    each shard's places, enough for all copies.  A copy takes up a place only
    once its text is settled, so places that others leave count as free.  Every
    round joins the texts left to the shards of their copies and lets them move
    there by lots, as far as they fit.  The few largest texts of a round, which
    could block a whole lot, are placed one by one.
    """
    spark, room = groups.sparkSession, list(room)
    places = groups.checkpoint()
    waiting = places.groupBy("text_key").agg(F.sum("n").alias("copies"))
    packed, settled = [], []
    for salt in count():
        wishes = nearest_shards(places, waiting, room, salt).checkpoint()
        largest = wishes.orderBy(F.desc("copies"), "text_key").limit(LARGEST).collect()
        packed += _pack(largest, room)
        if len(largest) < LARGEST or not sum(room):
            break
        key, copies, _ = largest[-1]
        lot = F.pmod(F.xxhash64("text_key", F.lit(f"lot {salt}")), F.lit(LOTS)).cast("int")
        others = wishes.where((F.col("copies") < copies) | (F.col("copies") == copies) & (F.col("text_key") > key)
                              ).withColumn("lot", lot)
        admitted = [LOTS] * len(room)
        for shard, number, n in sorted(others.groupBy("home", "lot").agg(F.sum("copies")).collect()):
            if number < admitted[shard]:
                if n <= room[shard]:
                    room[shard] -= n
                else:
                    admitted[shard] = number
        fits = F.col("lot") < _pick(admitted, F.col("home"))
        settled.append(others.where(fits).select("text_key", F.col("home").alias("shard"), F.col("copies").alias("n")))
        waiting = others.where(~fits).select("text_key", "copies")
    return reduce(DataFrame.unionByName, settled,
                  spark.createDataFrame(packed, "text_key string, shard int, n long"))


def _quota(total: int, shards: int) -> list[int]:
    return [total // shards + (s < total % shards) for s in range(shards)]


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard for every input row.

    The law is "rows": shard counts differ by one at most.  ``size`` is the
    text's UTF-8 bytes plus 1, with a null text as none.  Null texts, like empty
    ones, are not linked.  ``slot`` numbers a shard's rows from 0 without gaps.
    Repeated rows and null doc_ids are documents of their own; other columns
    are ignored.
    """
    spark = docs.sparkSession
    store = fresh_store(spark, "shard-nodes")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    (docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                 F.crc32(text.cast("binary")).alias("text_crc32"),
                 F.when(text != "", F.sha1(text.cast("binary"))).alias("text_key"))
     .withColumn("node", F.monotonically_increasing_id())
     .write.parquet(store))
    nodes = spark.read.parquet(store).withColumn(
        "shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"))

    linked = nodes.where("text_key is not null").groupBy("text_key").agg(
        F.count("*").alias("copies")).where("copies > 1")
    copies = nodes.join(linked.select("text_key"), "text_key", "left_semi")
    total = nodes.count()
    placed = propagate(copies.groupBy("text_key", "shard").agg(F.count("*").alias("n")),
                       _quota(total, shards))

    # Copies are interchangeable: the first n of a text go to its first shard, and so on.
    plan = placed.groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("plan"))
    numbered = number_rows(copies.drop("shard"), ["text_key"], ["node"], "copy")
    ends = F.transform("plan", lambda p, i: F.aggregate(
        F.slice("plan", 1, i + 1), F.lit(0).cast("long"), lambda a, x: a + x["n"]))
    at_home = numbered.join(plan, "text_key").withColumn(
        "shard", F.get("plan.shard", F.size(F.filter(ends, lambda e: e <= F.col("copy")))))
    columns = ["doc_id", "size", "text_crc32", "text_key", "node", "shard"]
    single = nodes.join(linked.select("text_key"), "text_key", "left_anti")
    wanted = (at_home.select(*columns, F.lit(0).alias("loose"))
              .unionByName(single.select(*columns, F.lit(1).alias("loose"))))
    return _even_out(wanted, shards, total)


def _even_out(wanted: DataFrame, shards: int, total: int) -> DataFrame:
    """Move what exceeds a shard's quota, unlinked documents first, to free places."""
    rows = number_rows(wanted, ["shard"], ["loose", "text_key", "node"], "place")
    held = _per_shard(wanted, shards, F.count("*"))
    quota = _quota(total, shards)
    surplus, free, over, room = [], [], 0, 0
    for have, most in zip(held, quota):
        surplus.append(over)
        free.append(room)
        over += max(0, have - most)
        room += max(0, most - have)
    number = _pick(surplus, F.col("shard")) + F.col("place") - _pick(quota, F.col("shard"))
    # The last shard whose free places begin at or before the number, of those that have any.
    starts = [(f, s) for s, f in enumerate(free) if held[s] < quota[s]]
    target = F.lit(None).cast("int")
    place = F.lit(None).cast("long")
    for start, s in starts:
        target = F.when(F.col("number") >= start, s).otherwise(target)
        place = F.when(F.col("number") >= start, held[s] + F.col("number") - start).otherwise(place)
    stays = F.col("place") < _pick(quota, F.col("shard"))
    return rows.withColumn("number", number).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        F.when(stays, F.col("shard")).otherwise(target).cast("int").alias("shard"),
        F.when(stays, F.col("place")).otherwise(place).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards."""
    return shard_documents(read_table(spark, root, "documents"))

"""Data-quality plans: the rules of the relational target schema checked as
distributed aggregations over the landed tables (week ranges, not-null
columns, foreign keys) and a cascading delete."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.keys import decode_player_key
from weekcast.operators import league as L
from weekcast.operators.conform import MAX_WEEK, MIN_WEEK
from weekcast.plans import common
from weekcast.plans.league import rosters
from weekcast.sources.tables import read_table

WEEK_CHECKED = ["player_weeks", "game_schedule", "pos_defense", "odds_lines"]

NOT_NULL_CHECKED = {
    "player_weeks": ["player_id", "player_name", "position"],
    "game_schedule": ["season", "week", "home_team", "away_team"],
    "odds_lines": ["season", "week", "game_id", "team", "opp"],
}


def week_range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose week is null or outside 1..23, per table and season."""
    parts = []
    for name in WEEK_CHECKED:
        t = read_table(spark, root, name)
        bad = t.where(F.col("week").isNull() | ~F.col("week").between(MIN_WEEK, MAX_WEEK))
        parts.append(bad.groupBy(F.lit(name).alias("table_name"), F.col("season").cast("int").alias("season"),
                                 F.col("week").cast("int").alias("week"))
                     .agg(F.count(F.lit(1)).alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the columns the target schema declares not null; one
    aggregation pass per table, zero counts included."""
    out = None
    for name, cols in NOT_NULL_CHECKED.items():
        t = read_table(spark, root, name)
        counts = t.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.unpivot([], cols, "column_name", "n_null").select(
            F.lit(name).alias("table_name"), "column_name", F.col("n_null").cast("long"))
        out = long if out is None else out.unionByName(long)
    return out


def player_references(spark: SparkSession, root: str) -> DataFrame:
    """(source, player_id) of every roster array entry and cached prediction."""
    r = rosters(spark, root)
    entries = r.select(F.explode(F.concat(*[F.col(a) for a in L.ROSTER_ARRAYS])).alias("player_id"))
    from_rosters = entries.where(F.col("player_id") != L.EMPTY_SLOT).select(
        F.lit("rosters").alias("source"), "player_id")
    from_cache = read_table(spark, root, "pred_cache").select(
        F.lit("pred_cache").alias("source"), decode_player_key("sk").alias("player_id"))
    return from_rosters.unionByName(from_cache)


def fk_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Player references with no row in the players dimension."""
    # Count first: a popular player referenced from many leagues collapses
    # to one row per source before the anti join shuffles anything.
    counts = player_references(spark, root).groupBy("source", "player_id").agg(
        F.count(F.lit(1)).alias("n"))
    dim = common.players(spark, root).select("player_id")
    return counts.join(dim, "player_id", "left_anti").select("source", "player_id", "n")


def retired_players(spark: SparkSession, root: str, idle_seasons: int = 2) -> DataFrame:
    """Players whose last conformed season is more than ``idle_seasons``
    before the feed's latest season: the default set to purge."""
    f = common.facts(spark, root, [])
    latest = f.agg(F.max("season").alias("latest")).first()["latest"]
    if latest is None:
        return f.select("player_id").limit(0)
    last = f.groupBy("player_id").agg(F.max("season").alias("last_season"))
    return last.where(F.col("last_season") < int(latest) - idle_seasons).select("player_id")


def cascade_delete(players: DataFrame, slots: DataFrame, cache: DataFrame,
                   doomed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove ``doomed`` player ids from the players dimension, the roster
    slots and the prediction cache (anti joins on the player id)."""
    d = doomed.select("player_id").distinct()
    keep_players = players.join(d, "player_id", "left_anti")
    keep_slots = slots.join(d, "player_id", "left_anti")
    c = cache.withColumn("player_id", decode_player_key("sk"))
    keep_cache = c.join(d, "player_id", "left_anti").drop("player_id")
    return keep_players, keep_slots, keep_cache


def fk_cascade_delete(spark: SparkSession, root: str,
                      player_ids: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Rows left after deleting players D and everything referencing them.

    D is a DataFrame or list of ids; by default the retired players.  Output
    is (kind, key): ``pred_cache`` rows keyed pk|sk and ``rosters`` rows
    keyed league_id|season|roster_id|slot|player_id.
    """
    if player_ids is None:
        doomed = retired_players(spark, root)
    elif isinstance(player_ids, DataFrame):
        doomed = player_ids
    else:
        doomed = spark.createDataFrame([(p,) for p in player_ids], "player_id string")
    slots = L.roster_slots_long(rosters(spark, root))
    cache = read_table(spark, root, "pred_cache")
    _, keep_slots, keep_cache = cascade_delete(common.players(spark, root), slots, cache, doomed)
    slot_keys = keep_slots.select(F.lit("rosters").alias("kind"), F.concat_ws(
        "|", "league_id", F.col("season").cast("string"), F.col("roster_id").cast("string"),
        "slot", "player_id").alias("key"))
    cache_keys = keep_cache.select(F.lit("pred_cache").alias("kind"),
                                   F.concat_ws("|", "pk", "sk").alias("key"))
    return slot_keys.unionByName(cache_keys)


def run_cascade_delete(spark: SparkSession, root: str, store: str,
                       player_ids: Iterable[str] | DataFrame | None = None) -> dict:
    """Delete players D from the players dimension and cascade to roster
    slots and cached predictions, writing the three surviving tables under
    ``store``."""
    if player_ids is None:
        doomed = retired_players(spark, root)
    elif isinstance(player_ids, DataFrame):
        doomed = player_ids
    else:
        doomed = spark.createDataFrame([(p,) for p in player_ids], "player_id string")
    slots = L.roster_slots_long(rosters(spark, root))
    cache = read_table(spark, root, "pred_cache")
    players, keep_slots, keep_cache = cascade_delete(common.players(spark, root), slots, cache, doomed)
    players.write.mode("overwrite").parquet(f"{store}/players")
    keep_slots.write.mode("overwrite").partitionBy("season").parquet(f"{store}/roster_slots")
    keep_cache.write.mode("overwrite").parquet(f"{store}/pred_cache")
    return {"ok": True, "players": spark.read.parquet(f"{store}/players").count()}

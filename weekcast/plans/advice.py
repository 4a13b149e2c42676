"""Advice for league members: waiver targets, line-ups and the outcome of trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions.keys import decode_player_key, parse_week_key
from weekcast.operators import league as L
from weekcast.operators.latest import latest_per_key
from weekcast.operators.upsert import merge_into_table
from weekcast.plans import common
from weekcast.plans.league import rosters, snapshots
from weekcast.sources.league_docs import valid_documents
from weekcast.sources.tables import read_table

#: Line-up slots that take one position, and those that the flexible slot takes.
FIXED_SLOTS = ["QB", "RB", "WR", "TE", "K"]
FLEXIBLE = ["RB", "WR", "TE"]


def predicted_points(spark: SparkSession, root: str) -> DataFrame:
    """(season, week, player_id, p50): the largest cached prediction, expired or not."""
    season, week = parse_week_key("pk")
    return (read_table(spark, root, "pred_cache")
            .select(season.alias("season"), week.alias("week"),
                    decode_player_key("sk").alias("player_id"), "p50")
            .where("season is not null and p50 is not null")
            .groupBy("season", "week", "player_id").agg(F.max("p50").alias("p50")))


def _positions(spark: SparkSession, root: str) -> DataFrame:
    return common.players(spark, root).select("player_id", "position").where("position is not null")


def waiver_targets(spark: SparkSession, root: str) -> DataFrame:
    """Free agents predicted above replacement level, by league, week and position.

    A league that rosters N players of a position has the N-th best prediction at
    that position as its replacement level (the lowest, if fewer are predicted).
    At most N players lie above it, so each league meets the N best of a position
    only: its places 1 to N are joined to the players ranked by prediction.
    """
    positions = _positions(spark, root)
    best_first = Window.partitionBy("season", "week", "position").orderBy(F.desc("p50"), F.desc("player_id"))
    ranked = predicted_points(spark, root).join(positions, "player_id").withColumn(
        "place", F.row_number().over(best_first))
    owned = (rosters(spark, root)
             .select("league_id", "season", F.explode("players").alias("player_id")).distinct())
    depth = owned.join(positions, "player_id").groupBy("league_id", "season", "position").agg(
        F.count("*").cast("int").alias("depth"))
    places = depth.select("league_id", "season", "position", F.explode(F.sequence(F.lit(1), "depth")).alias("place"))
    group = Window.partitionBy("league_id", "season", "week", "position")
    above = (places.join(ranked, ["season", "position", "place"])
             .withColumn("replacement", F.min("p50").over(group)).where("p50 > replacement"))
    return above.join(owned, ["league_id", "season", "player_id"], "left_anti").select(
        "league_id", "season", "week", "player_id", "position", "p50", "replacement",
        (F.col("p50") - F.col("replacement")).alias("evor"))


def run_waiver_scan(spark: SparkSession, root: str, store: str) -> int:
    """Upsert waiver suggestions on (league_id, season, week, player_id)."""
    return merge_into_table(spark, f"{store}/waiver_suggestions", waiver_targets(spark, root),
                            ["league_id", "season", "week", "player_id"],
                            partition_by=["season", "week"])


def lineup_slots(documents: DataFrame) -> DataFrame:
    """(league_id, season, slots): slot names in each league's latest document."""
    docs = valid_documents(documents, "league").select(
        "league_id", F.col("season").cast("int").alias("season"), *L.VERSION,
        F.from_json("body", "struct<roster_positions:array<string>>")["roster_positions"].alias("slots"))
    return latest_per_key(docs, ["league_id", "season"], L.VERSION).where(
        "slots is not null").select("league_id", "season", "slots")


def _best_lineup(candidates: Column, slots: Column) -> Column:
    """Players for the slots with the largest total, from candidates sorted best first.

    Each position's best fill its own slots; the best of those left over share the
    flexible ones.  A player predicted below zero is worse than an empty slot.
    """
    useful = F.filter(candidates, lambda c: c["p50"] > 0)

    def count(slot: str) -> Column:
        return F.size(F.filter(slots, lambda s: s == slot))

    def at(position: str) -> Column:
        return F.filter(useful, lambda c: c["position"] == position)

    fixed = [F.slice(at(p), F.lit(1), count(p)) for p in FIXED_SLOTS]
    left = [F.slice(at(p), count(p) + 1, F.greatest(F.size(useful), F.lit(1))) for p in FLEXIBLE]
    flexible = F.slice(F.sort_array(F.concat(*left), asc=False), F.lit(1), count("FLEX"))
    return F.concat(*fixed, flexible)


def start_sit(spark: SparkSession, root: str) -> DataFrame:
    """Each roster's best line-up by predicted points for every predicted week,
    and the points of the starters now set."""
    key = ["league_id", "season", "roster_id"]
    teams = rosters(spark, root).select(*key, "players", "starters").join(
        lineup_slots(snapshots(spark, root)), ["league_id", "season"])
    points = predicted_points(spark, root)
    members = (teams.select(*key, "players", "starters",
                            F.explode(F.array_union("players", "starters")).alias("player_id"))
               .select(*key, "player_id",
                       F.array_contains(F.array_compact("players"), F.col("player_id")).alias("owned"),
                       F.array_contains(F.array_compact("starters"), F.col("player_id")).alias("starts")))
    candidate = F.when(F.col("owned") & F.col("position").isNotNull(),
                       F.struct("p50", "player_id", "position"))
    scored = (members.join(points, ["season", "player_id"])
              .join(_positions(spark, root), "player_id", "left")
              .groupBy(*key, "week").agg(
                  F.sort_array(F.collect_list(candidate), asc=False).alias("candidates"),
                  F.sum(F.when(F.col("starts"), F.col("p50"))).alias("started_points")))
    weeks = points.select("season", "week").distinct()
    chosen = (teams.join(weeks, "season").join(scored, [*key, "week"], "left")
              .withColumn("best", F.coalesce(_best_lineup(F.col("candidates"), F.col("slots")), F.array())))
    return chosen.select(
        "league_id", "season", "week", "roster_id",
        F.aggregate("best.p50", F.lit(0.0), lambda total, p: total + p).alias("best_points"),
        F.coalesce("started_points", F.lit(0.0)).alias("started_points"),
        F.col("best.player_id").alias("lineup"))


def trade_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Points that players scored after each completed transaction, from its week
    on, for the roster that gained them and the one that gave them up."""
    done = latest_per_key(L.transaction_rows(snapshots(spark, root)), L.TRANSACTION_KEY,
                          L.VERSION).where("status = 'complete'")
    moves = F.from_json("payload", "struct<adds:map<string,int>, drops:map<string,int>>")
    sides = F.explode(F.array(*(
        F.struct(F.lit(side == "adds").alias("added"), moves[side].alias("players"))
        for side in ("adds", "drops"))))
    key = ["league_id", "tx_id", "season", "week", "type"]
    moved = (done.select(*key, sides.alias("s"))
             .select(*key, "s.added", F.explode("s.players").alias("player_id", "roster_id"))
             .where((F.col("player_id") != L.EMPTY_SLOT) & F.col("roster_id").isNotNull()))
    # A player's season is one row of at most as many scores as it has weeks.
    seasons = (common.facts(spark, root, ["fantasy_points_ppr"]).where("fantasy_points_ppr is not null")
               .groupBy("season", "player_id")
               .agg(F.collect_list(F.struct("week", "fantasy_points_ppr")).alias("scores")))
    later = F.filter("scores", lambda s: s["week"] >= F.col("week"))
    points = F.coalesce(F.aggregate(later, F.lit(0.0), lambda t, s: t + s["fantasy_points_ppr"]), F.lit(0.0))
    scored = moved.join(seasons, ["season", "player_id"], "left").withColumn("points", points)

    def total(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("points"))), F.lit(0.0))

    added = F.col("added")
    return scored.groupBy(*key, "roster_id").agg(
        F.count_if(added).alias("n_added"), F.count_if(~added).alias("n_dropped"),
        total(added).alias("added_points"), total(~added).alias("dropped_points")).select(
        "league_id", "tx_id", "roster_id", "season", "week", "type", "n_added", "n_dropped",
        "added_points", "dropped_points")

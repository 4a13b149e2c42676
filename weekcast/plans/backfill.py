"""Backfill job: land the raw feed per season, and build and upsert the
players and schedule dimensions."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.conform import conform_player_weeks
from weekcast.operators.context import schedule_long
from weekcast.operators.latest import latest_per_key
from weekcast.operators.upsert import merge_into_table, read_if_exists
from weekcast.plans.stores import fresh_store
from weekcast.sources.tables import read_table, require_columns

SCHEDULE_REQUIRED = ["season", "week", "home_team", "away_team"]


def backfill_counts(raw: DataFrame, games: DataFrame) -> DataFrame:
    """Per season with feed rows: raw rows, distinct named players, schedule
    rows (team-weeks)."""
    weekly = raw.groupBy(F.col("season").cast("int").alias("season")).agg(
        F.count(F.lit(1)).alias("weekly"),
        F.count_distinct(F.when(F.col("player_name").isNotNull(), F.col("player_id"))).alias("players"))
    sched = schedule_long(games).groupBy("season").agg(F.count(F.lit(1)).alias("schedule"))
    return weekly.join(sched, "season", "left").select(
        "season", "weekly", "players", F.coalesce("schedule", F.lit(0)).cast("long").alias("schedule"))


def backfill_history(spark: SparkSession, root: str, start: int | None = None,
                     end: int | None = None, store: str | None = None) -> DataFrame:
    """Run the backfill job into ``store`` and return counts per season."""
    store = store or fresh_store(spark, "backfill")
    run_backfill(spark, read_table(spark, root, "player_weeks"),
                 read_table(spark, root, "game_schedule"), store, start, end)
    raw = spark.read.parquet(f"{store}/raw_weekly")
    return backfill_counts(raw, read_table(spark, root, "game_schedule"))


def run_backfill(spark: SparkSession, raw: DataFrame, games: DataFrame, store: str,
                 start: int | None = None, end: int | None = None) -> dict:
    """Bring the seasons in [start, end] of the store up to date with the feed.

    A season is applied when its number of rows or its latest load time differs
    from what ``store/_done`` holds: its raw rows are replaced, its players are
    upserted (later seasons win), and it is marked.  Each season is marked as
    soon as it is finished, so a rerun after a stop redoes only the others.
    Schedules are upserted on every run, as games are corrected and added
    without a change to the feed."""
    require_columns(games, SCHEDULE_REQUIRED, "game_schedule")
    if start is not None:
        raw, games = raw.where(F.col("season") >= start), games.where(F.col("season") >= start)
    if end is not None:
        raw, games = raw.where(F.col("season") <= end), games.where(F.col("season") <= end)
    feed = raw.groupBy(F.col("season").cast("int").alias("season")).agg(
        F.count("*").alias("rows"), F.max(F.unix_micros("loaded_at")).alias("loaded")).collect()
    done = read_if_exists(spark, f"{store}/_done")
    known = set() if done is None else {
        (r["season"], r["rows"], r["loaded"]) for r in latest_per_key(
            done, ["season"], ["marked"]).collect()}
    pending = sorted(r for r in feed if tuple(r) not in known)
    merge_into_table(spark, f"{store}/schedule", schedule_long(games), ["season", "week", "team"],
                     partition_by=["season"])
    for season, rows, loaded in pending:
        one = raw.where(F.col("season") == season)
        (one.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("season").parquet(f"{store}/raw_weekly"))
        merge_into_table(spark, f"{store}/players",
                         players_dim_by_season(conform_player_weeks(one)), ["player_id"],
                         version=["season"])
        (spark.createDataFrame([(season, rows, loaded, time.time_ns())],
                               "season int, rows long, loaded long, marked long")
         .write.mode("append").parquet(f"{store}/_done"))
    return {"ok": True, "seasons": sorted(r["season"] for r in feed),
            "applied": [r["season"] for r in pending]}


def players_dim_by_season(facts: DataFrame) -> DataFrame:
    """The players dimension as of each season: (player_id, name, position,
    team, season) from the season's smallest week with a name."""
    rows = facts.where(F.col("name").isNotNull()).select(
        "player_id", "season", "week", "name",
        F.coalesce("position", F.lit("")).alias("position"),
        F.coalesce("team", F.lit("")).alias("team"))
    best = latest_per_key(rows, ["player_id", "season"], ["week"], descending=["week"])
    return best.select("player_id", "name", "position", "team", "season")

"""Streaming ingestion: files arriving in any order and batch size, and a
restart with more files, end at the batch results."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from weekcast.operators.conform import conform_player_weeks
from weekcast.plans import common, facts, features, league, streams

STATS = ("player_id string, player_name string, position string, recent_team string, season int, week int,"
         " season_type string, fantasy_points_ppr double, loaded_at timestamp")
GAMES = ("game_id string, season int, week int, game_type string, kickoff timestamp, home_team string,"
         " away_team string, home_score int, away_score int")
SNAPSHOTS = ("snapshot_id long, league_id string, season int, week int, endpoint string, fetched_at timestamp,"
             " body string")
RATINGS = "season int, week int, team string, position string, dvp double"


def _land_in_pieces(df, folder, pieces, seed):
    """Write ``df`` as ``pieces`` files, rows dealt out in a random order."""
    shuffled = df.withColumn("__piece", (F.rand(seed) * pieces).cast("int"))
    for i in range(pieces):
        shuffled.where(F.col("__piece") == i).drop("__piece").coalesce(1).write.mode(
            "overwrite").parquet(os.path.join(folder, f"part-{seed}-{i:03d}"))


def test_stats_stream_equals_conformed(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    raw = spark.read.parquet(f"{root}/player_weeks.parquet")
    landing = os.path.join(scratch_dir, "landing")
    _land_in_pieces(raw, landing, 4, seed=5)
    source = os.path.join(landing, "*")
    store = os.path.join(scratch_dir, "store")
    streams.stream_player_weeks(spark, root, store=store, source=source, max_files=1)
    want = spark_rows(facts.conform_player_weeks(spark, root).select(
        "season", "week", "player_id", "fantasy_points_ppr", "loaded_at"))
    got = spark_rows(spark.read.parquet(f"{store}/conformed").select(
        "season", "week", "player_id", "fantasy_points_ppr", "loaded_at"))
    assert_same_rows(got, want)


def test_features_follow_the_stream(spark, data_dir, scratch_dir):
    """Rows in random order and small batches, a restart with more files, and a load sent
    again end at the features of the whole history."""
    root = os.path.join(data_dir, "sf0.01")
    raw = spark.read.parquet(f"{root}/player_weeks.parquet").where(F.col("season") >= 2021)
    landing, store = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "store")
    source = os.path.join(landing, "*")
    _land_in_pieces(raw.where("week > 6"), landing, 2, seed=3)
    streams.stream_features(spark, root, store, source, max_files=1)
    _land_in_pieces(raw.where("week <= 6 OR week = 9"), landing, 1, seed=4)
    got = streams.stream_features(spark, root, store, source, max_files=1)
    want = features.features_for_history(
        conform_player_weeks(raw, common.FEATURE_INPUTS),
        spark.read.parquet(f"{root}/game_schedule.parquet"), spark.read.parquet(f"{root}/pos_defense.parquet"))
    assert_same_rows(spark_rows(got), spark_rows(want))
    rejected = raw.where("trim(player_id) IS NULL OR week NOT BETWEEN 1 AND 23").distinct().count()
    assert (spark.read.parquet(f"{store}/quarantine").count() if rejected else 0) == rejected


def test_league_stream_restart(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/league_snapshots.parquet")
    landing = os.path.join(scratch_dir, "docs")
    store = os.path.join(scratch_dir, "store")
    newest_first = docs.where(F.col("fetched_at") >= F.lit("2024-01-01"))
    _land_in_pieces(newest_first, os.path.join(landing, "a"), 2, seed=1)
    streams.stream_league_week(spark, root, store=store, source=os.path.join(landing, "*", "*"))
    _land_in_pieces(docs.where(F.col("fetched_at") < F.lit("2024-01-01")),
                    os.path.join(landing, "b"), 2, seed=2)
    got = streams.stream_league_week(spark, root, store=store, source=os.path.join(landing, "*", "*"))
    assert_same_rows(spark_rows(got), spark_rows(league.matchups_flat(spark, root)))


def _stats_folder(spark, root):
    """A stats feed made up for the test, landed as a folder of several files."""
    rows = [(f"p{i % 5}", f"Player {i % 5}", "WR", "BUF", 2024, i // 5 + 1, "REG", float(i), datetime(2024, 9, 1))
            for i in range(20)]
    rows.append(("p1", "Player 1", "WR", "BUF", 2024, 2, "REG", 50.0, datetime(2024, 10, 1)))
    spark.createDataFrame(rows, STATS).repartition(3).write.parquet(f"{root}/player_weeks.parquet")


def test_stats_stream_reads_a_folder_of_files(spark, scratch_dir):
    _stats_folder(spark, scratch_dir)
    got = {(r["player_id"], r["week"]): r["fantasy_points_ppr"]
           for r in streams.stream_player_weeks(spark, scratch_dir).collect()}
    assert len(got) == 20 and got["p1", 2] == 50.0 and got["p4", 4] == 19.0


def test_feature_stream_reads_a_folder_of_files(spark, scratch_dir):
    _stats_folder(spark, scratch_dir)
    spark.createDataFrame([("g1", 2024, 1, "REG", datetime(2024, 9, 8), "BUF", "NYJ", 20, 10)], GAMES).write.parquet(
        f"{scratch_dir}/game_schedule.parquet")
    spark.createDataFrame([(2024, 1, "NYJ", "WR", 1.5)], RATINGS).write.parquet(f"{scratch_dir}/pos_defense.parquet")
    got = spark_rows(streams.stream_features(spark, scratch_dir))
    assert len(got) == 20
    assert_same_rows(got, spark_rows(features.features_history(spark, scratch_dir)))


def test_league_stream_reads_a_folder_of_files(spark, scratch_dir):
    """Documents made up for the test."""
    docs = [(i, f"L{i}", 2024, 1, "matchups", datetime(2024, 9, 10), json.dumps(
        [{"roster_id": 1, "matchup_id": 1, "points": float(i)}])) for i in range(6)]
    spark.createDataFrame(docs, SNAPSHOTS).repartition(3).write.parquet(f"{scratch_dir}/league_snapshots.parquet")
    got = {r["league_id"]: r["points"] for r in streams.stream_league_week(spark, scratch_dir).collect()}
    assert got == {f"L{i}": float(i) for i in range(6)}

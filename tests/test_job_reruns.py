"""Jobs that run again on a store: grown feeds, smaller masters, equal versions."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from weekcast.operators.upsert import merge_into_table, partial_update, upsert_rows
from weekcast.plans import identity, league, serving
from weekcast.plans.backfill import run_backfill


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_equal_versions_take_the_batch(spark):
    old = spark.createDataFrame([("a", 1, "Zed"), ("b", 1, "Bo")], "k string, v int, name string")
    new = spark.createDataFrame([("a", 1, "Abe")], "k string, v int, name string")
    assert {tuple(r) for r in upsert_rows(old, new, ["k"], ["v"]).collect()} == {
        ("a", 1, "Abe"), ("b", 1, "Bo")}


def test_columns_that_a_batch_lacks_stay(spark):
    old = spark.createDataFrame([("a", 1, "x")], "k string, v int, link string")
    new = spark.createDataFrame([("a", 2), ("c", 3)], "k string, v int")
    assert {tuple(r) for r in upsert_rows(old, new, ["k"]).collect()} == {("a", 2, "x"), ("c", 3, None)}
    added = partial_update(new, old.select("k", "link"), ["k"], ["link"])
    assert {tuple(r) for r in added.collect()} == {("a", 2, "x"), ("c", 3, None)}


def test_merge_reads_touched_partitions(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/t"
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, part int")
    merge_into_table(spark, path, rows, ["k"], partition_by=["part"])
    plans = io.StringIO()

    def explained(target, *args, **kwargs):
        with contextlib.redirect_stdout(plans):
            target.explain("formatted")
        return upsert_rows(target, *args, **kwargs)

    monkeypatch.setattr("weekcast.operators.upsert.upsert_rows", explained)
    merge_into_table(spark, path, spark.createDataFrame([("d", 2)], "k string, part int"), ["k"],
                     partition_by=["part"])
    assert "PartitionFilters: [isnotnull(part" in plans.getvalue().replace("\n", "")
    assert spark.read.parquet(path).count() == 4


def test_backfill_applies_a_grown_season_and_keeps_links(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    feed = spark.read.parquet(f"{root}/player_weeks.parquet").where("season in (2023, 2024)")
    games = spark.read.parquet(f"{root}/game_schedule.parquet")
    less = feed.where("season = 2023 or week < 10")
    assert run_backfill(spark, less, games, scratch_dir)["applied"] == [2023, 2024]
    first = identity.run_match_identities(spark, root, scratch_dir)
    stored = spark.read.parquet(f"{scratch_dir}/players")
    linked = stored.where("ext_id is not null").count()
    assert first["ok"] and linked > 0
    assert run_backfill(spark, feed, games, scratch_dir)["applied"] == [2024]
    assert run_backfill(spark, feed, games, scratch_dir)["applied"] == []
    assert spark.read.parquet(f"{scratch_dir}/raw_weekly").count() == feed.count()
    assert spark.read.parquet(f"{scratch_dir}/players").where("ext_id is not null").count() == linked


def test_schedule_corrections_reach_a_kept_store(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    feed = spark.read.parquet(f"{root}/player_weeks.parquet").where("season = 2024")
    games = spark.read.parquet(f"{root}/game_schedule.parquet").where("season in (2024, 2025)")
    run_backfill(spark, feed, games.where("season = 2024"), scratch_dir)
    moved = games.withColumn("week", F.when(F.col("week") == 1, 22).otherwise(F.col("week")))
    assert run_backfill(spark, feed, moved, scratch_dir)["applied"] == []
    stored = spark.read.parquet(f"{scratch_dir}/schedule")
    assert stored.where("season = 2025").count() > 0 and stored.where("season = 2024 and week = 22").count() > 0


def test_league_jobs_without_documents(spark, root, scratch_dir):
    none = f"{scratch_dir}/in"
    docs = spark.read.parquet(f"{root}/league_snapshots.parquet").limit(0)
    docs.write.parquet(f"{none}/league_snapshots.parquet")
    assert league.sync_league_index(spark, none, f"{scratch_dir}/a").count() == 0
    assert league.sync_league_week(spark, none, f"{scratch_dir}/b").count() == 0


def test_first_kickoff_is_utc(spark, root):
    games = spark.read.parquet(f"{root}/game_schedule.parquet").where("season = 2024 and week = 3")
    micros = games.agg(F.min(F.unix_micros("kickoff"))).first()[0]
    assert serving.first_kickoff(spark, root, 2024, 3).timestamp() == micros / 1e6

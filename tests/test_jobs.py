"""Jobs that write tables: partition replacement, reruns and replays leave
the same tables, required-column errors name the missing columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from weekcast.operators import league as L
from weekcast.plans import backfill, common, facts, features, identity, league
from weekcast.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _table(spark, path, cols):
    return spark_rows(spark.read.parquet(path).select(*cols))


def test_build_features_job_writes_one_partition(spark, small, scratch_dir):
    out = os.path.join(scratch_dir, "features")
    s, w = common.resolve_period(spark, small, None, None)
    first = features.run_build_features(spark, small, out, s, w)
    again = features.run_build_features(spark, small, out, s, w)
    assert first == again and first["rows"] > 0
    def parts(folder):
        return sorted(p for p in os.listdir(folder) if not p.startswith(("_", ".")))

    assert parts(out) == [f"season={s}"]
    assert parts(os.path.join(out, f"season={s}")) == [f"week={w}"]
    expected = spark_rows(features.build_features(spark, small, s, w))
    got = _table(spark, out, features.FEATURE_COLUMNS)
    assert_same_rows(got, expected)


def test_feature_job_names_missing_columns(spark, small):
    f = common.facts(spark, small).drop("team", "position")
    with pytest.raises(ValueError, match="team.*position"):
        features.features_for_week(f, read_table(spark, small, "game_schedule"),
                                   read_table(spark, small, "pos_defense"), 2024, 1)


def test_conform_rerun_replaces_only_its_season(spark, small, scratch_dir):
    out, quarantine = os.path.join(scratch_dir, "facts"), os.path.join(scratch_dir, "q")
    raw = read_table(spark, small, "player_weeks")
    facts.run_conform(spark, raw, out, quarantine)
    before = spark.read.parquet(out).where(F.col("season") != 2024).count()
    facts.run_conform(spark, raw.where(F.col("week") <= 5), out, quarantine, seasons=[2024])
    after = spark.read.parquet(out)
    assert after.where(F.col("season") != 2024).count() == before
    assert after.where(F.col("season") == 2024).agg(F.max("week")).first()[0] <= 5
    q = spark.read.parquet(quarantine)
    assert set(r[0] for r in q.select("reject_reason").distinct().collect()) <= {
        "null_player_id", "week_out_of_range"}


def test_league_sync_is_replay_safe(spark, small, scratch_dir):
    store = os.path.join(scratch_dir, "league")
    docs = league.snapshots(spark, small)
    league.run_sync_league_index(spark, docs, store)
    league.run_sync_league_week(spark, docs, store)
    # Replay the newest half again, then everything: nothing changes.
    late = docs.where(F.col("snapshot_id") % 2 == 0)
    league.run_sync_league_week(spark, late, store)
    league.run_sync_league_index(spark, late, store)
    assert_same_rows(_table(spark, f"{store}/league_rosters", league.ROSTER_COLUMNS),
                     spark_rows(league.league_rosters_flat(spark, small)))
    assert_same_rows(_table(spark, f"{store}/matchups", league.MATCHUP_COLUMNS),
                     spark_rows(league.matchups_flat(spark, small)))
    assert_same_rows(_table(spark, f"{store}/transactions", league.TRANSACTION_COLUMNS),
                     spark_rows(league.transactions_flat(spark, small)))
    assert_same_rows(_table(spark, f"{store}/league_users", league.USER_COLUMNS),
                     spark_rows(league.league_users_flat(spark, small)))


def test_backfill_twice_gives_dimensions(spark, small, scratch_dir):
    store = os.path.join(scratch_dir, "backfill")
    raw, games = read_table(spark, small, "player_weeks"), read_table(spark, small, "game_schedule")
    backfill.run_backfill(spark, raw, games, store, end=2018)
    report = backfill.run_backfill(spark, raw, games, store)
    assert min(report["applied"]) == 2019
    assert backfill.run_backfill(spark, raw, games, store)["applied"] == []
    assert_same_rows(_table(spark, f"{store}/players", ["player_id", "name", "position", "team"]),
                     spark_rows(facts.players_dim(spark, small)))
    assert_same_rows(_table(spark, f"{store}/schedule", ["season", "week", "team", "opp", "home"]),
                     spark_rows(facts.schedule_long(spark, small)))
    with pytest.raises(ValueError, match="away_team"):
        backfill.run_backfill(spark, raw, games.drop("away_team"), store)


def test_identity_job_updates_only_ext_id(spark, small, scratch_dir):
    store = os.path.join(scratch_dir, "ids")
    first = identity.run_match_identities(spark, small, store)
    second = identity.run_match_identities(spark, small, store)
    assert first["ok"] and second["seen"] == first["seen"]
    stored = _table(spark, f"{store}/players", ["player_id", "name", "position", "team", "ext_id"])
    links = spark_rows(identity.players_ext_link(spark, small).select(
        "player_id", "name", "position", "team", "ext_id"))
    assert_same_rows(stored, links)


def test_roster_slots_skip_empty_slot(spark, small):
    slots = L.roster_slots_long(league.rosters(spark, small))
    assert slots.where(F.col("player_id") == "0").count() == 0


def test_week_scope_leaves_lag_features_at_first_row(spark, small):
    s, w = common.resolve_period(spark, small, None, None)
    games, dvp = read_table(spark, small, "game_schedule"), read_table(spark, small, "pos_defense")
    rows = features.features_for_week(common.facts(spark, small), games, dvp, s, w, scope="week").collect()
    assert rows
    assert all(r["team_change"] == 1.0 and r["dnp_prev"] == 1.0 and r["rolling_fp3"] is None
               for r in rows)
    with pytest.raises(ValueError, match="scope"):
        features.features_for_week(common.facts(spark, small), games, dvp, s, w, scope="month")


@pytest.mark.parametrize("season,week", [(2016, 1), (2020, 5), (2024, 18)])
def test_week_build_equals_history_rows(spark, small, season, week):
    one = features.build_features(spark, small, season, week)
    hist = features.features_history(spark, small).where(
        (F.col("season") == season) & (F.col("week") == week))
    assert one.count() > 0
    assert_same_rows(spark_rows(one), spark_rows(hist))

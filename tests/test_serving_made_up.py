"""Waiver value over replacement and the week view on small tables made up
for the test (league documents, predictions and stats rows)."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from weekcast.plans import serving

STATS = ("player_id string, player_name string, position string, recent_team string, season int,"
         " week int, season_type string, fantasy_points_ppr double, loaded_at timestamp")
SNAP = ("snapshot_id long, league_id string, season int, week int, endpoint string,"
        " fetched_at timestamp, body string")
CACHE = "pk string, sk string, p50 double, lo double, hi double, valid_until timestamp"
GAMES = ("game_id string, season int, week int, game_type string, kickoff timestamp,"
         " home_team string, away_team string, home_score int, away_score int")


@pytest.fixture()
def root(spark, scratch_dir):
    t0 = datetime(2025, 9, 1)
    players = [("a", "RB"), ("b", "RB"), ("c", "RB"), ("d", "RB"), ("e", "WR"), ("f", "WR")]
    stats = [(p, f"Player {p.upper()}", pos, "BUF", 2025, 1, "REG", 10.0, t0) for p, pos in players]
    rosters = [{"roster_id": 1, "owner_id": "u1", "players": ["a"], "starters": ["a"]}]
    snaps = [(1, "L1", 2025, None, "rosters", t0, json.dumps(rosters)),
             (2, "L2", 2025, None, "rosters", t0, json.dumps([{"roster_id": 1, "players": []}])),
             (3, "L3", 2025, None, "rosters", t0,
              json.dumps([{"roster_id": 2, "owner_id": "u3", "players": ["d", "zz"], "starters": []}]))]
    kick = datetime(2025, 9, 4, 20)
    p50 = {"a": 20.0, "b": 15.0, "c": 15.0, "d": 9.0, "e": 12.0, "f": 8.0}
    cache = [("season#2025#week#1", f"player#{p}", v, v - 4, v + 4,
              datetime(2025, 9, 5) if p != "d" else datetime(2025, 9, 3)) for p, v in p50.items()]
    games = [("g1", 2025, 1, "REG", kick, "BUF", "NYJ", None, None)]
    for name, rows, schema in [("player_weeks", stats, STATS), ("league_snapshots", snaps, SNAP),
                               ("pred_cache", cache, CACHE), ("game_schedule", games, GAMES)]:
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    return scratch_dir


def test_waiver_replacement_counts_ties(spark, root):
    got = {(r["league_id"], r["player_id"]): r for r in serving.waiver_evor(spark, root, 2025, 1).collect()}
    # League 1 rosters "a": free RBs b, c (15, 15) and d (9); third largest is 9.
    assert got[("L1", "b")]["evor"] == pytest.approx(6.0)
    assert got[("L1", "d")]["evor"] == pytest.approx(0.0)
    assert ("L1", "a") not in got
    # League 2 has every RB free: 20, 15, 15, 9 -> replacement 15 (ties counted).
    assert got[("L2", "a")]["evor"] == pytest.approx(5.0)
    assert got[("L2", "c")]["evor"] == pytest.approx(0.0)
    # Only two WRs: fewer than three free agents, no replacement level.
    assert got[("L1", "e")]["evor"] is None and got[("L2", "f")]["evor"] is None


def test_week_view_expired_predictions_are_null(spark, root):
    rows = sorted(serving.week_view(spark, root, 2025, 1, as_of=datetime(2025, 9, 4)).collect(),
                  key=lambda r: (r["league_id"], r["player_id"]))
    assert [(r["league_id"], r["player_id"], r["starter"], r["opp"], r["home"]) for r in rows] == [
        ("L1", "a", True, "NYJ", True), ("L3", "d", False, "NYJ", True), ("L3", "zz", False, None, None)]
    assert rows[0]["p50"] == 20.0
    assert rows[1]["p50"] is None            # expired before as_of
    assert rows[2]["name"] is None           # unknown player

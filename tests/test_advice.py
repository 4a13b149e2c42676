"""Line-ups, model comparison, refresh and snap proxy, against plain computations."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from weekcast.operators.conform import conform_player_weeks
from weekcast.operators.history import SNAP_PROXY, history_features
from weekcast.operators.tree_scores import forest_score
from weekcast.plans import advice, comparison, model, refresh, serving


def _best_total(players, slots):
    """Largest total over all sets of players that the slots can hold."""
    def fits(chosen):
        over = 0
        for position in {p for p, _ in chosen}:
            extra = sum(p == position for p, _ in chosen) - slots.count(position)
            if extra > 0 and position not in advice.FLEXIBLE:
                return False
            over += max(0, extra)
        return over <= slots.count("FLEX")

    return max(sum(x for _, x in c) for n in range(len(players) + 1)
               for c in combinations(players, n) if fits(c))


def test_best_lineup_matches_all_choices(spark):
    # Rosters and league slots are made up for the test.
    dice = random.Random(5)
    rows, want = [], []
    for i in range(40):
        players = [(dice.choice(advice.FIXED_SLOTS), round(dice.uniform(-3, 20), 1))
                   for _ in range(dice.randrange(9))]
        slots = [dice.choice([*advice.FIXED_SLOTS, "FLEX", "FLEX", "BN"]) for _ in range(6)]
        rows.append((i, sorted(((x, f"p{n}", p) for n, (p, x) in enumerate(players)), reverse=True), slots))
        want.append(_best_total(players, slots))
    df = spark.createDataFrame(rows, "i int, c array<struct<p50: double, player_id: string, "
                                     "position: string>>, slots array<string>")
    for r in df.withColumn("best", advice._best_lineup(F.col("c"), F.col("slots"))).collect():
        assert sum(b["p50"] for b in r["best"]) == pytest.approx(want[r["i"]])
        assert len({b["player_id"] for b in r["best"]}) == len(r["best"])


def test_models_are_compared_on_equal_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = comparison.compare_models(spark, root).collect()
    by_season = {}
    for r in got:
        by_season.setdefault(r["season"], set()).add(r["n"])
    assert by_season and all(len(n) == 1 for n in by_season.values())
    # One model again, as a column expression.
    artifact = spark.read.parquet(f"{root}/model_artifacts.parquet").where(
        F.col("model_id") == got[0]["model_id"]).first()["artifact"]
    rows = model.design_matrix(spark, root)
    error = F.abs(F.col("y") - forest_score(json.loads(artifact)["trees"], rows.columns))
    want = {r[0]: r[1] for r in rows.groupBy("season").agg(F.avg(error)).collect()}
    mine = {r["season"]: r["mae"] for r in got if r["model_id"] == got[0]["model_id"]}
    assert mine == pytest.approx(want)


def test_refresh_ignores_replays_and_older_lines(spark, scratch_dir):
    columns = ("season int, week int, game_id string, team string, opp string, spread double,"
               " moneyline int, total double, updated_at timestamp")
    new = spark.createDataFrame(
        [(2025, 1, "g", "BUF", "NYJ", -3.0, -150, 44.0, datetime(2025, 9, 3)),
         (2025, 40, "g", "BUF", "NYJ", -3.0, -150, 44.0, datetime(2025, 9, 3))], columns)
    old = spark.createDataFrame(
        [(2025, 1, "g", "BUF", "NYJ", -1.0, -110, 44.0, datetime(2025, 9, 1))], columns)
    rated = spark.createDataFrame([(2025, 1, "NYJ", "QB", 1.5)],
                                  "season int, week int, team string, position string, dvp double")
    for lines in (new, old, new):
        refresh.run_refresh(spark, lines, rated, scratch_dir)
    assert [r["moneyline"] for r in spark.read.parquet(f"{scratch_dir}/odds").collect()] == [-150]
    assert spark.read.parquet(f"{scratch_dir}/odds_quarantine").count() == 1


def test_snap_proxy_comes_from_the_feeds_columns(spark):
    schema = ("player_id string, player_name string, position string, recent_team string, season int,"
              " week int, season_type string, loaded_at timestamp, snaps double")
    raw = spark.createDataFrame(
        [("p", "P", "RB", "BUF", 2025, w, "REG", datetime(2025, 9, w), s)
         for w, s in ((1, 30.0), (2, 0.0), (3, 10.0))], schema)
    facts = conform_player_weeks(raw, ["team", SNAP_PROXY])
    got = {r["week"]: r["dnp_prev"] for r in history_features(facts).collect()}
    assert got == {1: 1.0, 2: 0.0, 3: 1.0}


def test_league_jobs_never_cross_join(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for df in (serving.waiver_evor(spark, root), advice.waiver_targets(spark, root)):
        plan = df._jdf.queryExecution().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan

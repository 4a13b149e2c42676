"""Folds, quantiles, evaluation and registry rules on data built here;
quantiles are checked against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from weekcast.operators.registry import promote_latest, select_model


REGISTRY = "model_id string, label string, is_prod boolean, prod_week int, prod_season int"


def test_select_model_prefers_prod_then_text_order(spark):
    reg = spark.createDataFrame([("xgb-1700000000-aa", None, False, None, None),
                                 ("xgb-986453441-bb", "legacy", False, None, None)], REGISTRY)
    assert tuple(select_model(reg).first()) == ("xgb-986453441-bb", "latest")
    reg2 = reg.union(spark.createDataFrame([("xgb-1600000000-cc", None, True, 3, 2025),
                                            ("xgb-1500000000-dd", None, True, 1, 2025)], REGISTRY))
    assert tuple(select_model(reg2).first()) == ("xgb-1600000000-cc", "prod")
    assert select_model(reg.limit(0)).count() == 0


def test_promote_keeps_demoted_weeks(spark):
    reg = spark.createDataFrame([("xgb-1-a", "x", True, 3, 2024), ("xgb-2-b", "y", False, None, None)],
                                REGISTRY)
    got = {r["model_id"]: (r["is_prod"], r["prod_season"], r["prod_week"])
           for r in promote_latest(reg, 2025, 7).collect()}
    assert got == {"xgb-1-a": (False, 2024, 3), "xgb-2-b": (True, 2025, 7)}


def test_approximate_queries_within_their_bounds(spark, data_dir):
    import os

    from weekcast.plans import common, facts, league, model

    root = os.path.join(data_dir, "sf0.01")
    exact = {r["position"]: sorted(x for x in r["ys"])
             for r in common.facts(spark, root).where(F.col("fantasy_points_ppr").isNotNull())
             .groupBy("position").agg(F.collect_list("fantasy_points_ppr").alias("ys")).collect()}
    for r in facts.points_quantiles_approx(spark, root).collect():
        ys = exact[r["position"]]
        assert r["n"] == len(ys)
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            rank = sum(y <= r[col] for y in ys)
            lo_rank = sum(y < r[col] for y in ys)
            assert lo_rank - 0.01 * len(ys) <= q * len(ys) <= rank + 0.01 * len(ys)
    rost = league.league_rosters_flat(spark, root)
    players = (rost.select("season", F.explode("players").alias("p")).where(F.col("p") != "0")
               .groupBy("season").agg(F.count_distinct("p").alias("exact")))
    got = league.approx_rostered_players(spark, root).join(players, "season").collect()
    assert got and all(abs(r["players_est"] - r["exact"]) <= 0.05 * r["exact"] for r in got)
    exact_q = model.conformal_radius_baseline(spark, root).first()
    approx_q = model.conformal_radius_approx(spark, root).first()
    assert approx_q["n"] == exact_q["n"]
    res = [abs(r["residual"]) for r in model._baseline_oof(spark, root).select("residual").collect()]
    lo, hi = np.quantile(res, 0.849), np.quantile(res, 0.851)
    assert lo - 1e-9 <= approx_q["q_alpha"] <= hi + 1e-9

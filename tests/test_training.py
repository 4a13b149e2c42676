"""Training, out-of-fold prediction, scoring with a stored model and the
learned backtest, with a few trees so the test stays short."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F
from weekcast.plans import model, serving
from weekcast.plans.features import build_features


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def walk(nodes, row):
    """The leaf value that one row reaches."""
    node = next(n for n in nodes if n["node"] == 0)
    while "value" not in node:
        below = float(row.get(node["feature"]) or 0.0) < node["threshold"]
        node = next(n for n in nodes if n["node"] == node["yes" if below else "no"])
    return node["value"]


def test_score_week_sums_the_stored_trees(spark, root):
    chosen = serving.select_model(spark, root).first()["model_id"]
    artifact = json.loads(spark.read.parquet(f"{root}/model_artifacts.parquet").where(
        F.col("model_id") == chosen).first()["artifact"])
    rows = {f"player#{r['player_id']}": r.asDict() for r in build_features(spark, root).collect()}
    scored = serving.score_week(spark, root).collect()
    assert {r["sk"] for r in scored} == set(rows)
    q = artifact.get("q_alpha") or 4.0
    for r in scored:
        assert r["p50"] == pytest.approx(sum(walk(t, rows[r["sk"]]) for t in artifact["trees"]))
        assert (r["p50"] - r["lo"], r["hi"] - r["p50"]) == (pytest.approx(q), pytest.approx(q))


def test_quick_backtest_is_accurate(spark, data_dir, scratch_dir):
    """Over seasons with enough rows: half the trailing mean's error at most, and
    intervals that hold about 85 % of the rows."""
    large = os.path.join(data_dir, "sf0.1")
    out = model.backtest_rolling_learned_fast(spark, large, store=scratch_dir)
    baseline = dict(model.design_matrix(spark, large).groupBy("season").agg(
        F.avg(F.abs(F.col("y") - F.col("rolling_fp3")))).collect())
    judged = [r for r in out.collect() if r["n_train"] >= 1000 and r["n"] >= 300]
    assert len(judged) > 5
    for r in judged:
        assert r["mae"] <= baseline[r["season"]] / 2
        assert 0.75 <= r["coverage"] <= 0.95


def test_linear_backtest_counts(spark, data_dir, scratch_dir):
    small = os.path.join(data_dir, "sf0.001")
    out = model.backtest_rolling_linear(spark, small, store=scratch_dir).collect()
    design = model.design_matrix(spark, small)
    assert out
    for r in out:
        assert r["n_train"] == design.where(F.col("season") < r["season"]).count()
        assert r["mae"] is None or (r["mae"] >= 0 and math.isfinite(r["mae"]))

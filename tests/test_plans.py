"""Physical-plan properties the jobs rely on at scale: partial aggregation
before shuffles, pruned and filtered parquet scans, one exchange for the
feature windows, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from weekcast.plans import facts, features, league, quality, serving


def plan_of(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_conform_reduces_copies_before_the_shuffle(spark, root):
    plan = plan_of(facts.conform_player_weeks(spark, root), "simple")
    before_the_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "partial_max(" in before_the_shuffle


def test_history_scan_reads_only_needed_columns(spark, root):
    plan = plan_of(facts.rolling_fp3(spark, root))
    schema = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema")][0]
    assert "player_name" not in schema and "passing_yards" not in schema
    assert "fantasy_points_ppr" in schema


def test_week_build_pushes_the_history_cut_into_the_scan(spark, root):
    plan = plan_of(features.build_features(spark, root, 2020, 5))
    pushed = [ln for ln in plan.splitlines() if ln.startswith("PushedFilters")]
    assert any("LessThanOrEqual(season,2020)" in ln for ln in pushed)


def test_feature_windows_share_one_exchange(spark, root):
    plan = plan_of(features.features_history(spark, root), "simple")
    window_part = plan.split("Window")[-1]
    # Below the lowest Window: the player exchange, then the conform shuffle.
    assert window_part.count("Exchange hashpartitioning(player_id") == 1


@pytest.mark.parametrize("query", [
    facts.dnp_flags, features.features_history, league.matchups_flat, league.roster_ownership,
    quality.fk_orphans, serving.validate_all_weeks, serving.week_view,
])
def test_no_python_evaluation(spark, root, query):
    plan = plan_of(query(spark, root), "simple")
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan

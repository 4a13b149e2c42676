"""Serving jobs: the validation run log and promotion, cache upserts that
rewrite only touched weeks, and waiver suggestions."""

from __future__ import annotations

import json
import os
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from weekcast.plans import advice, serving


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_validate_job_logs_a_finished_run(spark, root, scratch_dir):
    s, w = serving.latest_cached_week(spark, root)
    report = serving.run_validate_promote(spark, root, scratch_dir, s, w)
    assert report["ok"]
    run = spark.read.parquet(f"{scratch_dir}/model_runs").collect()
    assert len(run) == 1 and run[0]["status"] == "finished" and run[0]["stage"] == "validate"
    assert run[0]["ended_at"] >= run[0]["started_at"]
    assert json.loads(run[0]["metrics"])["n"] == report["metrics"]["n"]
    promoted = os.path.exists(f"{scratch_dir}/model_registry")
    assert promoted == report["promote"]
    if promoted:
        prod = spark.read.parquet(f"{scratch_dir}/model_registry").where(F.col("is_prod")).collect()
        assert len(prod) == 1 and (prod[0]["prod_season"], prod[0]["prod_week"]) == (s, w)


def test_validate_job_without_overlap(spark, root, scratch_dir):
    assert serving.run_validate_promote(spark, root, scratch_dir, 1999, 1)["reason"] == "no_overlap"


def test_cache_upsert_rewrites_touched_weeks_only(spark, root, scratch_dir):
    path = f"{scratch_dir}/cache"
    serving.run_cache_upsert(spark, serving.cache(spark, root), path)
    before = {p: sorted(os.listdir(f"{path}/{p}")) for p in os.listdir(path) if p.startswith("pk=")}
    batch = serving.score_baseline_interval(spark, root)
    touched = {f"pk={r['pk']}" for r in batch.select("pk").distinct().collect()}
    serving.run_cache_upsert(spark, batch, path)
    serving.run_cache_upsert(spark, batch, path)
    after = {p: sorted(os.listdir(f"{path}/{p}")) for p in os.listdir(path) if p.startswith("pk=")}
    for p, files in before.items():
        if unquote(p) not in touched:
            assert after[p] == files
    merged = spark.read.parquet(path)
    want = serving.pred_cache_upsert(spark, root)
    assert merged.count() == want.count()
    assert merged.select("pk", "sk").distinct().count() == merged.count()


def test_waiver_scan_upsert_is_idempotent(spark, root, scratch_dir):
    n1 = advice.run_waiver_scan(spark, root, scratch_dir)
    advice.run_waiver_scan(spark, root, scratch_dir)
    stored = spark.read.parquet(f"{scratch_dir}/waiver_suggestions")
    assert stored.count() == n1

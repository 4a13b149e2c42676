"""The weekly entry point: sync leagues, build the coming week's features,
score them into the cache, then validate the past week and promote."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from weekcast.plans import common, features, league, serving
from weekcast.plans.stores import fresh_store


def run_weekly(spark: SparkSession, root: str, store: str, season: int, week: int,
               past_season: int, past_week: int, as_of: datetime | None = None) -> list[tuple]:
    """Run every weekly step into ``store``; returns (step, ok, detail) rows.
    Each step is an idempotent keyed write, so a rerun resumes safely."""
    report = []
    docs = league.snapshots(spark, root)
    report.append(("sync_league_index", True, str(league.run_sync_league_index(spark, docs, f"{store}/league"))))
    report.append(("sync_league_week", True, str(league.run_sync_league_week(spark, docs, f"{store}/league"))))
    built = features.run_build_features(spark, root, f"{store}/features", season, week)
    report.append(("build_features", bool(built["ok"]), str(built)))
    scored = serving.run_score_week(spark, root, store, season, week, as_of)
    report.append(("score_week", bool(scored["ok"]), str(scored)))
    checked = serving.run_validate_promote(spark, root, store, past_season, past_week)
    report.append(("validate_promote", bool(checked["ok"]), str(checked)))
    return report


def weekly_run(spark: SparkSession, root: str, season: int | None = None, week: int | None = None,
               store: str | None = None) -> DataFrame:
    """Weekly run for the latest conformed week, validating the last
    cached week before it; returns the step report."""
    season, week = common.resolve_period(spark, root, season, week)
    past_season, past_week = serving.latest_cached_week(spark, root, (season, week))
    store = store or fresh_store(spark, "weekly")
    rows = run_weekly(spark, root, store, season, week, past_season, past_week,
                      as_of=serving.first_kickoff(spark, root, season, week))
    return spark.createDataFrame(rows, "step string, ok boolean, detail string")

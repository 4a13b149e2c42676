"""Forecasts of weeks to come, by features built for made-up rows without stats."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from weekcast.plans import common, forecast, serving
from weekcast.plans.features import features_for_week
from weekcast.sources.tables import read_table


@pytest.mark.parametrize("folder, season, week", [("sf0.01", 2023, 9), ("odd", 2022, 1)])
def test_forecast_equals_features_of_a_row_without_stats(spark, data_dir, folder, season, week):
    """Rows of the week and later are removed, then each player gets one without stats."""
    root = os.path.join(data_dir, folder)
    facts = common.facts(spark, root, common.FEATURE_INPUTS)
    before = facts.where((F.col("season") < season) | (F.col("season") == season) & (F.col("week") < week))
    latest = before.where(F.col("season") >= season - 1).groupBy("player_id").agg(
        F.max_by(F.struct("team", "position"), F.struct("season", "week")).alias("l")).select(
        "player_id", "l.*", F.lit(season).alias("season"), F.lit(week).alias("week"))
    playing = common.schedule(spark, root).where((F.col("season") == season) & (F.col("week") == week)
                                                 & (F.col("team") != "")).select("team")
    made_up = before.unionByName(latest.join(playing, "team"), allowMissingColumns=True)
    rows = features_for_week(made_up, read_table(spark, root, "game_schedule"),
                             read_table(spark, root, "pos_defense"), season, week)
    model_id = serving.chosen_model(spark, serving.registry(spark, root))[0]
    document = serving.model_document(spark, root, None, model_id)
    want = serving.score_features(rows, document, season, week, serving.first_kickoff(spark, root, season, week))
    got = forecast.forecast_weeks(spark, root).where((F.col("season") == season) & (F.col("week") == week))
    assert got.select("player_id").distinct().count() == got.count() > 0
    got = got.select(F.concat(F.lit("player#"), "player_id"), "p50", "lo", "hi")
    assert_same_rows(spark_rows(got), spark_rows(want.select("sk", "p50", "lo", "hi")))


def test_job_stores_forecasts(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    seasons = common.schedule(spark, root).agg(F.max("season")).first()[0]
    report = forecast.run_forecast_weeks(spark, root, scratch_dir, since=(seasons, 1))
    stored = spark.read.parquet(f"{scratch_dir}/pred_cache")
    assert report == {"ok": True, "rows": stored.count()} and report["rows"] > 0
    assert stored.where(~F.col("pk").startswith(f"season#{seasons}#") | F.col("valid_until").isNull()).isEmpty()

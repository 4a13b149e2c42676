"""Streaming plans over landed files: the query runs to completion over the
files present and the stored table is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcast.plans.features import FEATURE_COLUMNS
from weekcast.plans.league import MATCHUP_COLUMNS
from weekcast.plans.stores import fresh_store
from weekcast.sources.tables import read_table, table_path
from weekcast.streaming.ingest import (
    apply_features,
    apply_league_week,
    apply_player_weeks,
    run_stream,
)


def stream_player_weeks(spark: SparkSession, root: str, store: str | None = None,
                        source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stats feed ingested as a stream; returns the conformed table's
    (season, week, player_id, fantasy_points_ppr, loaded_at)."""
    store = store or fresh_store(spark, "stream-stats")
    src = source or table_path(root, "player_weeks")
    run_stream(spark, src, store, apply_player_weeks, max_files=max_files)
    return spark.read.parquet(f"{store}/conformed").select(
        "season", "week", "player_id", "fantasy_points_ppr", "loaded_at")


def stream_features(spark: SparkSession, root: str, store: str | None = None,
                    source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Features kept current by the stats feed as it arrives; returns the stored feature
    table, which equals ``features_history`` over all rows that have arrived."""
    store = store or fresh_store(spark, "stream-features")
    games, pos_defense = (read_table(spark, root, name) for name in ("game_schedule", "pos_defense"))
    run_stream(spark, source or table_path(root, "player_weeks"), store,
               lambda spark, batch, store: apply_features(spark, batch, store, games, pos_defense),
               max_files=max_files)
    return spark.read.parquet(f"{store}/features").select(*FEATURE_COLUMNS)


def stream_league_week(spark: SparkSession, root: str, store: str | None = None,
                       source: str | None = None, max_files: int | None = None) -> DataFrame:
    """League week sync as a stream; returns the stored matchups table."""
    store = store or fresh_store(spark, "stream-league")
    src = source or table_path(root, "league_snapshots")
    run_stream(spark, src, store, apply_league_week, max_files=max_files)
    return spark.read.parquet(f"{store}/matchups").select(*MATCHUP_COLUMNS)

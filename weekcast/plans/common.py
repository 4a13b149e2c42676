"""Shared inputs of the plans: conformed facts and dimensions read lazily from
a landing folder, and resolution of default parameters."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.conform import CONFORMED_COLUMNS, conform_player_weeks
from weekcast.operators.context import schedule_long
from weekcast.operators.dims import players_dim
from weekcast.operators.history import SNAP_PROXY
from weekcast.sources.tables import read_table


# Columns the history windows read.
HISTORY_INPUTS = ["team", "position", "fantasy_points_ppr", "snap_share", "targets", "rush_attempts",
                  SNAP_PROXY]
FEATURE_INPUTS = [*CONFORMED_COLUMNS, SNAP_PROXY]


def facts(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Conformed player-week facts (optionally only some columns)."""
    return conform_player_weeks(read_table(spark, root, "player_weeks"), columns)


def schedule(spark: SparkSession, root: str) -> DataFrame:
    return schedule_long(read_table(spark, root, "game_schedule"))


def players(spark: SparkSession, root: str) -> DataFrame:
    return players_dim(facts(spark, root, ["name", "position", "team"]))


def latest_period(df: DataFrame, max_week: int | None = None) -> tuple[int, int]:
    """Latest (season, week) of ``df``; one aggregated row reaches the driver."""
    if max_week is not None:
        df = df.where(F.col("week") <= max_week)
    row = df.select(F.max(F.struct("season", "week")).alias("p")).first()
    if row is None or row["p"] is None:
        raise ValueError("no periods to choose a default from")
    return int(row["p"]["season"]), int(row["p"]["week"])


def resolve_period(spark: SparkSession, root: str, season: int | None, week: int | None,
                   max_week: int | None = None) -> tuple[int, int]:
    """Explicit (season, week), or the latest conformed period by default."""
    if season is not None and week is not None:
        return int(season), int(week)
    # Deduplication never changes the set of periods, so the raw scan with
    # the conform filters answers this without the conform aggregation.
    raw = read_table(spark, root, "player_weeks").where(
        F.col("player_id").isNotNull() & F.col("week").between(1, 23))
    s, w = latest_period(raw.select("season", "week"), max_week)
    return (int(season) if season is not None else s), (int(week) if week is not None else w)


def as_timestamp(value: datetime | str | None, default: datetime) -> datetime:
    if value is None:
        return default
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value

"""Conforming the raw weekly stats feed.

Raw feed rows may repeat a player-week (resent copies, later corrections with
a later ``loaded_at``), carry padded text and old team codes, use NaN for
missing numbers, or break the key rules.  Conformed facts have one row per
(season, week, player_id) with the latest correction, trimmed text,
current team codes and nulls for missing numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.numeric import nan_to_null
from weekcast.functions.teams import normalize_team_feed
from weekcast.functions.text import strip_spaces
from weekcast.operators.history import PROXY_FALLBACK, SNAP_CANDIDATES, SNAP_PROXY, snap_proxy
from weekcast.operators.latest import latest_per_key
from weekcast.sources.tables import require_columns

TARGET = "fantasy_points_ppr"

# Box-score and usage columns of the feed, in output order.
STAT_COLUMNS = [
    "completions", "attempts", "passing_yards", "passing_tds", "interceptions",
    "rush_attempts", "rushing_yards", "rushing_tds", "targets", "receptions",
    "receiving_yards", "receiving_tds", "air_yards", "offensive_snaps", "snap_share",
    "route_participation",
]

FEED_REQUIRED = ["player_id", "player_name", "position", "recent_team", "season", "week",
                 "season_type", "loaded_at"]

CONFORMED_COLUMNS = (["season", "week", "player_id", "name", "position", "team", "season_type",
                      TARGET] + STAT_COLUMNS + ["loaded_at"])

MIN_WEEK, MAX_WEEK = 1, 23


def _cleaned(raw: DataFrame) -> DataFrame:
    """Trim text, conform the team, turn NaN into null, tag rejected rows."""
    require_columns(raw, FEED_REQUIRED, "player_weeks")
    usage = [c for c in SNAP_CANDIDATES + PROXY_FALLBACK if c not in STAT_COLUMNS]
    numeric = [c for c in [TARGET, *STAT_COLUMNS, *usage] if c in raw.columns]
    df = nan_to_null(raw.select(
        strip_spaces("player_id").alias("player_id"),
        strip_spaces("player_name").alias("name"),
        strip_spaces("position").alias("position"),
        normalize_team_feed("recent_team").alias("team"),
        F.col("recent_team"),
        F.col("season").cast("int").alias("season"),
        F.col("week").cast("int").alias("week"),
        F.col("season_type"),
        *[F.col(c).cast("double").alias(c) for c in numeric],
        F.col("loaded_at"),
    ))
    # The feed's own columns decide, before absent ones are added as nulls.
    df = df.withColumn(SNAP_PROXY, snap_proxy(df))
    for c in [TARGET] + STAT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    reason = (F.when(F.col("player_id").isNull(), F.lit("null_player_id"))
              .when(F.col("week").isNull() | ~F.col("week").between(MIN_WEEK, MAX_WEEK),
                    F.lit("week_out_of_range")))
    return df.withColumn("reject_reason", reason)


def quarantined_player_weeks(raw: DataFrame) -> DataFrame:
    """Rejected raw rows (after cleaning) with a ``reject_reason`` column."""
    df = _cleaned(raw)
    return df.where(F.col("reject_reason").isNotNull()).select(
        *CONFORMED_COLUMNS, "recent_team", "reject_reason")


def conform_player_weeks(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One clean row per (season, week, player_id), the latest ``loaded_at``
    winning; rows with a null player_id or a week outside 1..23 are left out
    (see :func:`quarantined_player_weeks`).

    ``columns`` limits the carried columns (keys and ``loaded_at`` always
    stay), so the parquet scan reads only what the caller needs.  ``snap_proxy``, the
    feed's best sign that a player took part, is carried only if listed.
    """
    keep = CONFORMED_COLUMNS if columns is None else [
        c for c in [*CONFORMED_COLUMNS, SNAP_PROXY] if c in set(columns) | {"season", "week", "player_id", "loaded_at"}]
    df = _cleaned(raw).where(F.col("reject_reason").isNull()).select(*keep)
    return latest_per_key(df, ["season", "week", "player_id"], ["loaded_at"])

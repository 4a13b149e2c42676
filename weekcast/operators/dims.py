"""Dimensions derived from the conformed facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.operators.latest import latest_per_key


def players_dim(facts: DataFrame) -> DataFrame:
    """One row per player_id: name, position and team of the player's latest
    season, smallest week within it.  Rows without a name are skipped; a null
    position becomes ""."""
    rows = facts.where(F.col("name").isNotNull()).select(
        "player_id", "season", "week", "name",
        F.coalesce("position", F.lit("")).alias("position"),
        F.coalesce("team", F.lit("")).alias("team"))
    best = latest_per_key(rows, ["player_id"], ["season", "week"], descending=["week"])
    return best.select("player_id", "name", "position", "team")

"""Flattened league tables.

Every table is "latest document wins per key": documents are exploded to one
row per element, tagged with the document's (fetched_at, snapshot_id), and the
newest version of each key is kept.  A key missing from a later document
keeps its last value, so the result equals applying the documents one by one
in fetch order as upserts, and does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.operators.latest import latest_per_key
from weekcast.sources.league_docs import (
    LEAGUE_SCHEMA,
    MATCHUP_SCHEMA,
    ROSTER_SCHEMA,
    TRANSACTION_SCHEMA,
    USER_SCHEMA,
    exploded_elements,
    valid_documents,
)

VERSION = ["fetched_at", "snapshot_id"]

LEAGUE_KEY = ["league_id", "season"]
USER_KEY = ["league_id", "user_id"]
ROSTER_KEY = ["league_id", "season", "roster_id"]
MATCHUP_KEY = ["league_id", "season", "week", "matchup_id", "roster_id"]
TRANSACTION_KEY = ["league_id", "tx_id"]
RAW_KEY = ["league_id", "season", "week", "endpoint"]

ROSTER_ARRAYS = ["starters", "players", "taxi", "reserve"]

# Hash buckets of league_id for stored tables keyed without a season, so an
# upsert rewrites only the buckets its leagues fall in.
LEAGUE_BUCKETS = 64
EMPTY_SLOT = "0"


def league_rows(snapshots: DataFrame) -> DataFrame:
    docs = valid_documents(snapshots, "league").withColumn("d", F.from_json("body", LEAGUE_SCHEMA))
    return docs.select("league_id", F.col("season").cast("int").alias("season"),
                       F.col("d.name").alias("name"), F.col("d.total_rosters").alias("total_rosters"),
                       F.col("d.scoring_settings").alias("scoring_settings"),
                       F.col("d.roster_settings").alias("roster_settings"), *VERSION)


def user_rows(snapshots: DataFrame) -> DataFrame:
    e = exploded_elements(snapshots, "users", USER_SCHEMA)
    return e.select("league_id", F.col("e.user_id").alias("user_id"),
                    F.col("e.display_name").alias("display_name"),
                    F.col("e.metadata.team_name").alias("team_name"),
                    F.col("e.is_owner").alias("is_owner"), *VERSION)


def roster_rows(snapshots: DataFrame) -> DataFrame:
    e = exploded_elements(snapshots, "rosters", ROSTER_SCHEMA)
    return e.select("league_id", F.col("season").cast("int").alias("season"),
                    F.col("e.roster_id").alias("roster_id"), F.col("e.owner_id").alias("owner_id"),
                    *[F.coalesce(F.col(f"e.{a}"), F.array().cast("array<string>")).alias(a)
                      for a in ROSTER_ARRAYS],
                    F.coalesce(F.col("e.settings"), F.lit("{}")).alias("settings"), *VERSION)


def matchup_rows(snapshots: DataFrame) -> DataFrame:
    e = exploded_elements(snapshots, "matchups", MATCHUP_SCHEMA)
    return e.select("league_id", F.col("season").cast("int").alias("season"),
                    F.col("week").cast("int").alias("week"),
                    F.col("e.matchup_id").alias("matchup_id"), F.col("e.roster_id").alias("roster_id"),
                    F.col("e.points").alias("points"),
                    F.coalesce(F.col("e.starters"), F.array().cast("array<string>")).alias("starters"),
                    F.coalesce(F.col("e.players"), F.array().cast("array<string>")).alias("players"),
                    *VERSION)


def transaction_rows(snapshots: DataFrame) -> DataFrame:
    e = exploded_elements(snapshots, "transactions", TRANSACTION_SCHEMA)
    updated = F.col("e.status_updated")
    ms = F.when(updated.isNotNull() & (updated != 0), updated).otherwise(F.col("e.created"))
    return e.select("league_id", F.col("e.transaction_id").alias("tx_id"),
                    F.col("week").cast("int").alias("week"), F.col("e.type").alias("type"),
                    F.col("e.status").alias("status"), F.timestamp_millis(ms).alias("ts"),
                    F.col("raw").alias("payload"), F.col("season").cast("int").alias("season"),
                    *VERSION)


def _latest(rows: DataFrame, key: list[str]) -> DataFrame:
    return latest_per_key(rows, key, VERSION).drop(*VERSION)


def leagues_flat(snapshots: DataFrame) -> DataFrame:
    return _latest(league_rows(snapshots), LEAGUE_KEY)


def league_users_flat(snapshots: DataFrame) -> DataFrame:
    return _latest(user_rows(snapshots), USER_KEY)


def league_rosters_flat(snapshots: DataFrame) -> DataFrame:
    return _latest(roster_rows(snapshots), ROSTER_KEY)


def matchups_flat(snapshots: DataFrame) -> DataFrame:
    return _latest(matchup_rows(snapshots), MATCHUP_KEY)


def transactions_flat(snapshots: DataFrame) -> DataFrame:
    return _latest(transaction_rows(snapshots), TRANSACTION_KEY)


def raw_snapshot_store(snapshots: DataFrame) -> DataFrame:
    """Latest body per (league_id, season, week, endpoint), byte for byte."""
    rows = snapshots.select("league_id", F.col("season").cast("int").alias("season"),
                            F.col("week").cast("int").alias("week"), "endpoint", "fetched_at",
                            "snapshot_id", "body")
    return latest_per_key(rows, RAW_KEY, VERSION).select(*RAW_KEY, "fetched_at", "body")


def roster_slots_long(rosters: DataFrame) -> DataFrame:
    """One row per (league, season, roster, slot, player); empty slots ("0")
    and repeats inside one array give no row."""
    slots = F.array(*[F.struct(F.lit(a).alias("slot"), F.array_distinct(F.col(a)).alias("ids"))
                      for a in ROSTER_ARRAYS])
    s = rosters.select("league_id", "season", "roster_id", "owner_id", F.inline(slots))
    return (s.select("league_id", "season", "roster_id", "slot",
                     F.explode("ids").alias("player_id"), "owner_id")
            .where(F.col("player_id") != EMPTY_SLOT))


def transaction_ts_collisions(transactions: DataFrame) -> DataFrame:
    """(league_id, ts) pairs holding more than one transaction."""
    per = transactions.groupBy("league_id", "ts", "tx_id").agg(F.lit(1).alias("one"))
    agg = per.groupBy("league_id", "ts").agg(F.count(F.lit(1)).alias("n_tx"))
    return agg.where(F.col("n_tx") > 1)

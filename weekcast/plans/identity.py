"""Identity plans: parse the external player master, match it to our
players in two tiers, and link one external id per player."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.identity import match_identities as match, parse_master, resolve_links
from weekcast.operators.upsert import (
    BUCKET_COLUMN,
    merge_into_table,
    partial_update,
    read_if_exists,
)
from weekcast.plans import common
from weekcast.sources.tables import read_table


def master(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ext_player_master")


def ext_master_parse(spark: SparkSession, root: str) -> DataFrame:
    return parse_master(master(spark, root))


def match_identities(spark: SparkSession, root: str) -> DataFrame:
    return match(common.players(spark, root), ext_master_parse(spark, root))


def players_ext_link(spark: SparkSession, root: str) -> DataFrame:
    players = common.players(spark, root)
    return resolve_links(players, match(players, ext_master_parse(spark, root)))


def run_match_identities(spark: SparkSession, root: str, store: str) -> dict:
    """Identity job: store the raw master snapshot (replacing the previous
    one), match, and partially upsert ``ext_id`` into the stored players
    table (other columns untouched, unknown players not inserted).
    Players without a match keep the link they have.  Exits with reason
    empty_master / empty_players when a side has no usable entry."""
    raw = master(spark, root)
    if parse_master(raw).isEmpty():
        return {"ok": False, "reason": "empty_master"}
    ours = common.players(spark, root)
    if ours.isEmpty():
        return {"ok": False, "reason": "empty_players"}
    raw.write.mode("overwrite").parquet(f"{store}/ext_master_raw")
    parsed = parse_master(spark.read.parquet(f"{store}/ext_master_raw"))
    links = resolve_links(ours, match(ours, parsed))
    matched = links.where(F.col("ext_id").isNotNull()).select("player_id", "ext_id")
    target = read_if_exists(spark, f"{store}/players")
    if target is None:
        merge_into_table(spark, f"{store}/players", ours, ["player_id"])
        target = spark.read.parquet(f"{store}/players")
    known = target.drop(BUCKET_COLUMN).join(matched.select("player_id"), "player_id", "left_semi")
    updated = partial_update(known, matched, ["player_id"], ["ext_id"])
    n = merge_into_table(spark, f"{store}/players", updated, ["player_id"])
    return {"ok": True, "seen": parsed.count(), "updated": n}

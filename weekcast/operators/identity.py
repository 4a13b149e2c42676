"""Cross-system identity matching between our players and an external
player master.

Tier 1 pairs agree on (name, position, team), a missing team matching only a
missing team; tier 2 pairs agree on (name, position) and are kept only when
that (name, position) had no tier-1 pair.  Matching is exact.  A player may
receive several external ids and the resolver picks one per player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.teams import normalize_team_master
from weekcast.functions.text import first_present, strip_spaces

MASTER_SCHEMA = (
    "struct<player_id:string, full_name:string, search_full_name:string, first_name:string,"
    " last_name:string, position:string, team:string, status:string>"
)


def parse_master(master: DataFrame) -> DataFrame:
    """(ext_id, name, position, team) of usable master entries.

    name = first of full_name, search_full_name, first_name that is present
    and not ""; entries without a name or position are skipped.  The test
    comes before trimming, so a name of spaces passes and becomes "".
    """
    p = master.select("ext_id", F.from_json("payload", MASTER_SCHEMA).alias("p"))
    name = first_present("p.full_name", "p.search_full_name", "p.first_name")
    pos = F.col("p.position")
    rows = p.where(name.isNotNull() & pos.isNotNull() & (pos != ""))
    return rows.select("ext_id", strip_spaces(name).alias("name"), strip_spaces(pos).alias("position"),
                       normalize_team_master("p.team").alias("team"))


def match_identities(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """(player_id, ext_id, tier) for every distinct matching pair."""
    o = ours.select("player_id", "name", "position", "team")
    t = theirs.select("ext_id", F.col("name").alias("t_name"), F.col("position").alias("t_pos"),
                      F.col("team").alias("t_team"))
    same_name = (o["name"] == t["t_name"]) & (o["position"] == t["t_pos"])
    tier1 = o.join(t, same_name & o["team"].eqNullSafe(t["t_team"])).select(
        "player_id", "ext_id", "name", "position")
    # A (name, position) with a tier-1 pair leaves both sides before tier 2 is joined.
    found = tier1.select(F.col("name").alias("f_name"), F.col("position").alias("f_pos")).distinct()
    ours_left = o.join(found, (o["name"] == found["f_name"]) & (o["position"] == found["f_pos"]),
                       "left_anti")
    theirs_left = t.join(found, (t["t_name"] == found["f_name"]) & (t["t_pos"] == found["f_pos"]),
                         "left_anti")
    tier2 = ours_left.join(theirs_left, (F.col("name") == F.col("t_name"))
                           & (F.col("position") == F.col("t_pos"))).select(
        "player_id", "ext_id", F.lit(2).alias("tier"))
    tier1 = tier1.select("player_id", "ext_id", F.lit(1).alias("tier"))
    return (tier1.unionByName(tier2).groupBy("player_id", "ext_id")
            .agg(F.min("tier").cast("int").alias("tier")))


def resolve_links(players: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per player: the smallest ext_id of its best tier, that tier
    and the number of candidates in it (0 and nulls when unmatched)."""
    best = matches.groupBy("player_id").agg(F.min("tier").alias("best"))
    cands = matches.join(best, "player_id").where(F.col("tier") == F.col("best"))
    agg = cands.groupBy("player_id").agg(F.min("ext_id").alias("ext_id"),
                                         F.first("tier").cast("int").alias("tier"),
                                         F.count(F.lit(1)).cast("int").alias("n_candidates"))
    return (players.join(agg, "player_id", "left")
            .select("player_id", "name", "position", "team", "ext_id", "tier",
                    F.coalesce("n_candidates", F.lit(0)).cast("int").alias("n_candidates")))

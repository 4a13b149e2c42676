"""League plans: flattened league tables from fetched JSON snapshots, the
roster views built on them, and the two sync jobs that keep stored tables
current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import league as L
from weekcast.operators.upsert import merge_into_table, read_if_exists
from weekcast.plans import common
from weekcast.plans.stores import fresh_store
from weekcast.sources.league_docs import quarantined_documents
from weekcast.sources.tables import read_table

INDEX_ENDPOINTS = ("league", "users", "rosters")
WEEK_ENDPOINTS = ("matchups", "transactions")

LEAGUE_COLUMNS = ["league_id", "season", "name", "total_rosters", "scoring_settings", "roster_settings"]
USER_COLUMNS = ["league_id", "user_id", "display_name", "team_name", "is_owner"]
ROSTER_COLUMNS = ["league_id", "season", "roster_id", "owner_id", "starters", "players", "taxi",
                  "reserve", "settings"]
MATCHUP_COLUMNS = ["league_id", "season", "week", "matchup_id", "roster_id", "points", "starters",
                   "players"]
#: Scoring settings and the stats that they multiply.
SCORED_STATS = {
    "rec": "receptions", "rec_yd": "receiving_yards", "rec_td": "receiving_tds", "rush_yd": "rushing_yards",
    "rush_td": "rushing_tds", "pass_yd": "passing_yards", "pass_td": "passing_tds", "pass_int": "interceptions"}
TRANSACTION_COLUMNS = ["league_id", "tx_id", "week", "type", "status", "ts", "payload"]


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "league_snapshots")


def rosters(spark: SparkSession, root: str) -> DataFrame:
    return L.league_rosters_flat(snapshots(spark, root))


# ---------------------------------------------------------------- queries


def raw_snapshot_store(spark: SparkSession, root: str) -> DataFrame:
    return L.raw_snapshot_store(snapshots(spark, root))


def leagues_flat(spark: SparkSession, root: str) -> DataFrame:
    return L.leagues_flat(snapshots(spark, root)).select(*LEAGUE_COLUMNS)


def league_users_flat(spark: SparkSession, root: str) -> DataFrame:
    return L.league_users_flat(snapshots(spark, root)).select(*USER_COLUMNS)


def league_rosters_flat(spark: SparkSession, root: str) -> DataFrame:
    return rosters(spark, root).select(*ROSTER_COLUMNS)


def matchups_flat(spark: SparkSession, root: str) -> DataFrame:
    return L.matchups_flat(snapshots(spark, root)).select(*MATCHUP_COLUMNS)


def transactions_flat(spark: SparkSession, root: str) -> DataFrame:
    return L.transactions_flat(snapshots(spark, root)).select(*TRANSACTION_COLUMNS)


def transaction_ts_collisions(spark: SparkSession, root: str) -> DataFrame:
    return L.transaction_ts_collisions(L.transactions_flat(snapshots(spark, root)))


def roster_slots_long(spark: SparkSession, root: str) -> DataFrame:
    return L.roster_slots_long(rosters(spark, root))


def _rostered(spark: SparkSession, root: str) -> DataFrame:
    """(season, league_id, player_id) for every entry of a players array."""
    r = rosters(spark, root)
    return (r.select("season", "league_id", F.explode("players").alias("player_id"))
            .where(F.col("player_id") != L.EMPTY_SLOT))


def roster_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Share of a season's leagues that roster each player."""
    r = rosters(spark, root)
    leagues = r.groupBy("season").agg(F.count_distinct("league_id").alias("__leagues"))
    owned = (_rostered(spark, root).groupBy("season", "player_id", "league_id").agg(F.lit(1).alias("o"))
             .groupBy("season", "player_id").agg(F.count(F.lit(1)).alias("n_leagues")))
    return owned.join(leagues, "season").select(
        "season", "player_id", "n_leagues",
        (F.col("n_leagues") / F.col("__leagues")).alias("rate"))


def approx_rostered_players(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact league count and a HyperLogLog++ estimate of distinct rostered
    players per season (``rsd`` relative standard deviation)."""
    r = rosters(spark, root)
    leagues = r.groupBy("season").agg(F.count_distinct("league_id").alias("leagues"))
    players = _rostered(spark, root).groupBy("season").agg(
        F.approx_count_distinct("player_id", rsd).alias("players_est"))
    return leagues.join(players, "season", "left").select(
        "season", "leagues", F.coalesce("players_est", F.lit(0)).cast("long").alias("players_est"))


# ------------------------------------------------------------------- jobs


def _apply_common(spark: SparkSession, docs: DataFrame, store: str) -> dict:
    bad = quarantined_documents(docs)
    n_bad = merge_into_table(spark, f"{store}/quarantine", bad, ["snapshot_id"])
    raw = docs.select("league_id", F.col("season").cast("int").alias("season"),
                      F.col("week").cast("int").alias("week"), "endpoint", "fetched_at",
                      "snapshot_id", "body")
    n_raw = merge_into_table(spark, f"{store}/raw_documents", raw, L.RAW_KEY, L.VERSION,
                             partition_by=["endpoint", "season", "week"], keep=False)
    return {"quarantined": n_bad, "documents": n_raw}


def run_sync_league_index(spark: SparkSession, docs: DataFrame, store: str) -> dict:
    """League index job: store raw league/users/rosters documents and upsert
    the leagues, league users and league rosters tables under ``store``.

    Every write is a versioned merge on (fetched_at, snapshot_id), so a rerun
    after a stop, or a replay of applied documents, leaves the same tables.
    """
    docs = docs.where(F.col("endpoint").isin(*INDEX_ENDPOINTS))
    report = _apply_common(spark, docs, store)
    report["leagues"] = merge_into_table(spark, f"{store}/leagues", L.league_rows(docs),
                                         L.LEAGUE_KEY, L.VERSION, partition_by=["season"], keep=False)
    report["league_users"] = merge_into_table(spark, f"{store}/league_users", L.user_rows(docs),
                                              L.USER_KEY, L.VERSION,
                                              buckets=(["league_id"], L.LEAGUE_BUCKETS), keep=False)
    report["league_rosters"] = merge_into_table(spark, f"{store}/league_rosters", L.roster_rows(docs),
                                                L.ROSTER_KEY, L.VERSION, partition_by=["season"], keep=False)
    return report


def run_sync_league_week(spark: SparkSession, docs: DataFrame, store: str) -> dict:
    """League week job: store raw matchups/transactions documents and upsert
    the matchups table on (league, season, week, matchup, roster) and the
    transactions table on (league, tx_id)."""
    docs = docs.where(F.col("endpoint").isin(*WEEK_ENDPOINTS))
    report = _apply_common(spark, docs, store)
    report["matchups"] = merge_into_table(spark, f"{store}/matchups", L.matchup_rows(docs),
                                          L.MATCHUP_KEY, L.VERSION, partition_by=["season"], keep=False)
    report["transactions"] = merge_into_table(spark, f"{store}/transactions",
                                              L.transaction_rows(docs), L.TRANSACTION_KEY, L.VERSION,
                                              buckets=(["league_id"], L.LEAGUE_BUCKETS), keep=False)
    return report


def stored_table(spark: SparkSession, store: str, name: str, columns: list[str],
                 rows: DataFrame) -> DataFrame:
    """A job's table; if no batch had rows for it, an empty one like ``rows``."""
    stored = read_if_exists(spark, f"{store}/{name}")
    return (rows.limit(0) if stored is None else stored).select(*columns)


def sync_league_index(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the league index job and return the stored league rosters table."""
    store = store or fresh_store(spark, "league-index")
    run_sync_league_index(spark, snapshots(spark, root), store)
    return stored_table(spark, store, "league_rosters", ROSTER_COLUMNS,
                        L.roster_rows(snapshots(spark, root)))


def sync_league_week(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the league week job and return the stored matchups table."""
    store = store or fresh_store(spark, "league-week")
    run_sync_league_week(spark, snapshots(spark, root), store)
    return stored_table(spark, store, "matchups", MATCHUP_COLUMNS,
                        L.matchup_rows(snapshots(spark, root)))


def matchup_results(spark: SparkSession, root: str) -> DataFrame:
    """Head-to-head results per league week: for each (league, season, week,
    matchup) with exactly two rosters, each roster's points, the opponent's
    points and the outcome (W, L or T).  Rosters without an opponent (null
    matchup_id) are left out."""
    m = L.matchups_flat(snapshots(spark, root)).where(F.col("matchup_id").isNotNull())
    key = ["league_id", "season", "week", "matchup_id"]
    per = m.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"), F.sum("points").alias("__total"))
    joined = m.join(per.where(F.col("__n") == 2), key)
    opp = F.col("__total") - F.col("points")
    outcome = (F.when(F.col("points") > opp, "W").when(F.col("points") < opp, "L")
               .when(F.col("points") == opp, "T"))
    return joined.select(*key, "roster_id", "points", opp.alias("opp_points"),
                         outcome.alias("outcome"))


def league_standings(spark: SparkSession, root: str) -> DataFrame:
    """Season record per roster from head-to-head results: wins, losses,
    ties, points for and against."""
    r = matchup_results(spark, root)
    return r.groupBy("league_id", "season", "roster_id").agg(
        F.count_if(F.col("outcome") == "W").alias("wins"),
        F.count_if(F.col("outcome") == "L").alias("losses"),
        F.count_if(F.col("outcome") == "T").alias("ties"),
        F.sum("points").alias("points_for"), F.sum("opp_points").alias("points_against"))


def rescore_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Each roster's weekly points by the league's own scoring settings and the latest
    stats, beside those that the platform reported.

    The starters' stats are summed first and scored once for each roster.  Starters
    without stats add nothing; without settings ``computed_points`` is null."""
    docs = snapshots(spark, root)
    stats = common.facts(spark, root, list(SCORED_STATS.values())).select(
        "season", "week", "player_id", F.lit(1).alias("known"), *SCORED_STATS.values())
    starters = L.matchups_flat(docs).select(
        *L.MATCHUP_KEY, "points",
        F.explode_outer(F.array_remove(F.array_distinct("starters"), L.EMPTY_SLOT)).alias("player_id"))
    totals = starters.join(stats, ["season", "week", "player_id"], "left").groupBy(*L.MATCHUP_KEY).agg(
        F.max("points").alias("reported_points"), F.count("known").alias("n_scored"),
        *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in SCORED_STATS.values()))
    settings = L.leagues_flat(docs).select("league_id", "season", "scoring_settings")
    points = sum((F.coalesce(F.col("scoring_settings")[name], F.lit(0.0)) * F.col(stat)
                  for name, stat in SCORED_STATS.items()), F.lit(0.0))
    return totals.join(settings, L.LEAGUE_KEY, "left").select(
        *L.MATCHUP_KEY, "n_scored",
        F.when(F.col("scoring_settings").isNotNull(), points).alias("computed_points"), "reported_points")

"""Fact plans: the conformed stats feed, its dimensions, per-row history
features as separate reports, and summaries over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.teams import normalize_team_feed, normalize_team_master
from weekcast.operators import history
from weekcast.operators.conform import (
    CONFORMED_COLUMNS,
    MAX_WEEK,
    MIN_WEEK,
    TARGET,
    conform_player_weeks as conform,
    quarantined_player_weeks,
)
from weekcast.operators.context import attach_dvp, attach_schedule, opponent_strength as strength
from weekcast.plans import common
from weekcast.plans.features import position_counts_of
from weekcast.sources.tables import read_table

KEYS = ["season", "week", "player_id"]
TRAINING_MAX_WEEK = 18


# ---------------------------------------------------------------- queries


def conform_player_weeks(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per player-week, the latest correction winning."""
    return common.facts(spark, root)


def raw_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Player-weeks delivered more than once, and how many distinct
    (target, loaded_at) versions the copies hold (NaN equals NaN, null null)."""
    raw = read_table(spark, root, "player_weeks").where(F.col("player_id").isNotNull())
    versions = raw.groupBy(*KEYS, TARGET, "loaded_at").agg(F.count(F.lit(1)).alias("c"))
    agg = versions.groupBy(*KEYS).agg(F.sum("c").alias("n_rows"),
                                      F.count(F.lit(1)).alias("n_versions"))
    return agg.where(F.col("n_rows") > 1).select(
        *KEYS, F.col("n_rows").cast("long"), F.col("n_versions").cast("long"))


def normalize_team_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every raw team code seen in the feeds under both normalisation rules."""
    pw = read_table(spark, root, "player_weeks").select(F.col("recent_team").alias("raw"))
    gs = read_table(spark, root, "game_schedule")
    master = read_table(spark, root, "ext_player_master").select(
        F.get_json_object("payload", "$.team").alias("raw"))
    raw = (pw.unionByName(gs.select(F.col("home_team").alias("raw")))
           .unionByName(gs.select(F.col("away_team").alias("raw"))).unionByName(master).distinct())
    return raw.select("raw", normalize_team_feed("raw").alias("team_a"),
                      normalize_team_master("raw").alias("team_b"))


def position_counts(spark: SparkSession, root: str, season: int | None = None,
                    week: int | None = None) -> DataFrame:
    """Rows of a week's conformed facts per non-null position, largest first."""
    season, week = common.resolve_period(spark, root, season, week)
    f = common.facts(spark, root, ["position"]).where(
        (F.col("season") == season) & (F.col("week") == week))
    return position_counts_of(f)


def _history(spark: SparkSession, root: str) -> DataFrame:
    return history.history_features(common.facts(spark, root, common.HISTORY_INPUTS))


def lag_team_change(spark: SparkSession, root: str) -> DataFrame:
    return history.with_team_change(common.facts(spark, root, ["team"])).select(
        *KEYS, "team", "prev_team", "team_change")


def rolling_fp3(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).select(*KEYS, "rolling_fp3")


def rolling_fp3_same_team(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).select(*KEYS, "rolling_fp3_same_team")


def dnp_flags(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).select(*KEYS, "dnp_prev", "games_played_last3")


def usage_deltas(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root).select(*KEYS, "delta_snap", "delta_targets", "delta_rush_att")


def team_stints(spark: SparkSession, root: str) -> DataFrame:
    return history.team_stints(common.facts(spark, root, ["team", TARGET]))


def schedule_long(spark: SparkSession, root: str) -> DataFrame:
    return common.schedule(spark, root)


def _attached(spark: SparkSession, root: str) -> DataFrame:
    return attach_schedule(common.facts(spark, root, ["team", "position", TARGET]),
                           common.schedule(spark, root))


def schedule_attach(spark: SparkSession, root: str) -> DataFrame:
    return _attached(spark, root).select(*KEYS, "team", "opp", "home")


def dvp_attach(spark: SparkSession, root: str) -> DataFrame:
    return attach_dvp(_attached(spark, root), read_table(spark, root, "pos_defense")).select(
        *KEYS, "opp", "position", "opp_dvp")


def opponent_strength(spark: SparkSession, root: str) -> DataFrame:
    return strength(_attached(spark, root))


def players_dim(spark: SparkSession, root: str) -> DataFrame:
    return common.players(spark, root)


def weeks_with_target(spark: SparkSession, root: str) -> DataFrame:
    """Training periods: weeks 1-18 with at least one known target."""
    return weeks_with_target_of(common.facts(spark, root, [TARGET]))


def weeks_with_target_of(facts: DataFrame, max_week: int = TRAINING_MAX_WEEK) -> DataFrame:
    f = facts.where(F.col("week").between(1, max_week))
    agg = f.groupBy("season", "week").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count(TARGET).alias("with_target"))
    return agg.where(F.col("with_target") > 0)


def points_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th/50th/90th percentiles of the target per position
    (null is a group); rank error about n / ``accuracy``."""
    f = common.facts(spark, root, ["position", TARGET]).where(F.col(TARGET).isNotNull())
    q = F.percentile_approx(TARGET, [0.1, 0.5, 0.9], accuracy)
    agg = f.groupBy("position").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("position", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


# ------------------------------------------------------------------- jobs


def run_conform(spark: SparkSession, raw: DataFrame, out: str, quarantine: str,
                seasons: list[int] | None = None) -> dict:
    """Conform job: quarantine rejected rows (with a reason) and write
    conformed facts as ``season=S/week=W`` partitions.  Each season present
    in the run (or listed in ``seasons``) is replaced as a whole: weeks that
    no longer have rows disappear, other seasons are untouched."""
    if seasons is not None:
        raw = raw.where(F.col("season").isin(*seasons))
    else:
        seasons = [r["season"] for r in raw.select("season").distinct().collect()]
    conformed = conform(raw).select(*CONFORMED_COLUMNS)
    (quarantined_player_weeks(raw).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(quarantine))
    # One static overwrite per season folder (seasons are bounded by the
    # calendar); each write is one distributed job over that season.
    for s in sorted(seasons):
        (conformed.where(F.col("season") == s).drop("season").write.mode("overwrite")
         .partitionBy("week").parquet(f"{out.rstrip('/')}/season={s}"))
    return {"ok": True, "seasons": sorted(seasons)}


def bad_weeks(df: DataFrame) -> DataFrame:
    return df.where(F.col("week").isNull() | ~F.col("week").between(MIN_WEEK, MAX_WEEK))


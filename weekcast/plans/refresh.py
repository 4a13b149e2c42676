"""The refresh job keeps stored betting odds and opponent ratings current; the ratings
job computes such ratings from the stats feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.odds import implied_win_prob
from weekcast.operators.context import ratings, ratings_before_weeks
from weekcast.operators.upsert import merge_into_table, read_if_exists
from weekcast.plans import common
from weekcast.plans.facts import bad_weeks, opponent_strength
from weekcast.plans.serving import ODDS_COLUMNS
from weekcast.plans.stores import fresh_store
from weekcast.sources.tables import read_table

ODDS_KEY = ["season", "week", "game_id", "team"]
RATING_KEY = ["season", "week", "team", "position"]
RATED_POSITIONS = ["QB", "RB", "WR", "TE"]
#: A later update wins; of different rows with one time, the largest values do.
ODDS_VERSION = ["updated_at", "moneyline", "spread", "total", "opp"]


def run_refresh(spark: SparkSession, lines: DataFrame, pos_defense: DataFrame, store: str) -> dict:
    """Merge betting lines and ratings into ``store``; rows with a week outside
    1..23 go to its quarantine tables.  Replays and late updates change nothing."""
    report = {}
    for name, rows, key, version in [
            ("odds", lines.select(*ODDS_COLUMNS), ODDS_KEY, ODDS_VERSION),
            ("ratings", ratings(pos_defense), RATING_KEY, None)]:
        bad = bad_weeks(rows).withColumn("row_key", F.sha2(F.to_json(F.struct(*rows.columns)), 256))
        report[f"{name}_quarantined"] = merge_into_table(
            spark, f"{store}/{name}_quarantine", bad, ["row_key"])
        report[name] = merge_into_table(spark, f"{store}/{name}", rows.where("week between 1 and 23"),
                                        key, version, partition_by=["season", "week"])
    return report


def odds_with_ratings(odds: DataFrame, rated: DataFrame) -> DataFrame:
    """Each line with its implied win probability and the opponent's ratings."""
    by_team = rated.groupBy("season", "week", F.col("team").alias("opp")).agg(*(
        F.max(F.when(F.col("position") == p, F.col("dvp"))).alias(f"opp_dvp_{p.lower()}")
        for p in RATED_POSITIONS))
    return odds.join(by_team, ["season", "week", "opp"], "left").select(
        "season", "week", "game_id", "team", "opp", "spread", "moneyline", "total", "updated_at",
        implied_win_prob("moneyline").alias("implied_win_prob"),
        *(f"opp_dvp_{p.lower()}" for p in RATED_POSITIONS))


def refresh_week(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the refresh job and return the stored lines beside the opponents' ratings."""
    store = store or fresh_store(spark, "refresh")
    lines, pos_defense = read_table(spark, root, "odds_lines"), read_table(spark, root, "pos_defense")
    run_refresh(spark, lines, pos_defense, store)
    odds, rated = (read_if_exists(spark, f"{store}/{name}") for name in ("odds", "ratings"))
    return odds_with_ratings(lines.select(*ODDS_COLUMNS).limit(0) if odds is None else odds,
                             ratings(pos_defense).limit(0) if rated is None else rated)


def run_rate_defenses(spark: SparkSession, root: str, store: str) -> int:
    """Ratings job: upsert the ratings before every scheduled week into ``store/defense_ratings``."""
    rated = ratings_before_weeks(opponent_strength(spark, root), common.schedule(spark, root))
    return merge_into_table(spark, f"{store}/defense_ratings", rated, RATING_KEY, partition_by=["season"])


def rate_defenses(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the ratings job and return the stored ratings."""
    store = store or fresh_store(spark, "ratings")
    run_rate_defenses(spark, root, store)
    stored = read_if_exists(spark, f"{store}/defense_ratings")
    if stored is None:
        stored = ratings_before_weeks(opponent_strength(spark, root), common.schedule(spark, root)).limit(0)
    return stored.select(*RATING_KEY, "dvp", "n_weeks")

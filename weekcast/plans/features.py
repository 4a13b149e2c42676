"""Feature plans: leak-ordered player features for one week or all history.

Values of a row depend only on the player's rows up to that period, so a
single-week build reads history up to the target week, restricted to the
players active that week, and never rows after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.conform import STAT_COLUMNS, TARGET
from weekcast.operators.context import attach_dvp, attach_schedule, schedule_long
from weekcast.operators.history import history_features
from weekcast.operators.upsert import read_if_exists
from weekcast.plans import common
from weekcast.sources.tables import read_table, require_columns

FEATURE_REQUIRED = ["season", "week", "player_id", "team", "position"]

ENGINEERED = ["team_change", "dnp_prev", "opp_dvp", "rolling_fp3", "rolling_fp3_same_team",
              "games_played_last3", "delta_snap", "delta_targets", "delta_rush_att"]

KEY_COLUMNS = ["season", "week", "player_id", "team", "position", "opp", "home"]

FEATURE_COLUMNS = KEY_COLUMNS + ENGINEERED + STAT_COLUMNS + [TARGET]

LEAK_SAFE_COLUMNS = KEY_COLUMNS + ENGINEERED + [TARGET]


def _finish(df: DataFrame, games: DataFrame, pos_defense: DataFrame, columns: list[str]) -> DataFrame:
    df = attach_dvp(attach_schedule(df, schedule_long(games)), pos_defense)
    df = df.withColumn("home", F.when(F.col("home"), 1.0).when(~F.col("home"), 0.0).cast("float"))
    for c in columns:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    return df.select(*columns)


def features_for_history(facts: DataFrame, games: DataFrame, pos_defense: DataFrame,
                         leak_safe: bool = False) -> DataFrame:
    """Features for every conformed row (the training input)."""
    require_columns(facts, FEATURE_REQUIRED, "conformed facts")
    feats = history_features(facts, leak_safe=leak_safe)
    return _finish(feats, games, pos_defense, LEAK_SAFE_COLUMNS if leak_safe else FEATURE_COLUMNS)


def features_for_week(facts: DataFrame, games: DataFrame, pos_defense: DataFrame,
                      season: int, week: int, scope: str = "history") -> DataFrame:
    """Features of the rows of (season, week).

    ``scope="history"`` (the default) computes them over full history:
    history is cut at the target week (filters reach the parquet scan) and
    to the players of that week (a semi join), before the windows run.
    ``scope="week"`` filters to the week first, as a week-only rerun would,
    which leaves every lag feature at its first-row value.
    """
    require_columns(facts, FEATURE_REQUIRED, "conformed facts")
    if scope == "week":
        only = facts.where((F.col("season") == season) & (F.col("week") == week))
        return _finish(history_features(only), games, pos_defense, FEATURE_COLUMNS)
    if scope != "history":
        raise ValueError(f"scope must be 'history' or 'week', not {scope!r}")
    # The plain season bound prunes season partitions and row groups; the
    # second condition trims the target season to weeks up to the target.
    upto = facts.where((F.col("season") <= season)
                       & ((F.col("season") < season) | (F.col("week") <= week)))
    active = upto.where((F.col("season") == season) & (F.col("week") == week)).select("player_id")
    hist = upto.join(active, "player_id", "left_semi")
    feats = history_features(hist).where((F.col("season") == season) & (F.col("week") == week))
    return _finish(feats, games, pos_defense, FEATURE_COLUMNS)


# ---------------------------------------------------------------- queries


def build_features(spark: SparkSession, root: str, season: int | None = None,
                   week: int | None = None) -> DataFrame:
    """Feature rows of one target week (default: the latest conformed week)."""
    season, week = common.resolve_period(spark, root, season, week)
    return features_for_week(common.facts(spark, root, common.FEATURE_INPUTS),
                           read_table(spark, root, "game_schedule"),
                             read_table(spark, root, "pos_defense"), season, week)


def features_history(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows of every conformed player-week."""
    return features_for_history(common.facts(spark, root, common.FEATURE_INPUTS),
                                read_table(spark, root, "game_schedule"),
                                read_table(spark, root, "pos_defense"))


def leak_safe_features(spark: SparkSession, root: str) -> DataFrame:
    """Features without same-week information: lagged deltas, no box scores."""
    return features_for_history(common.facts(spark, root, common.HISTORY_INPUTS),
                                read_table(spark, root, "game_schedule"),
                                read_table(spark, root, "pos_defense"), leak_safe=True)


# ------------------------------------------------------------------- jobs


def write_feature_partitions(df: DataFrame, out: str) -> None:
    """Write features partitioned by season and week, replacing only the
    partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("season", "week").parquet(out))


def run_build_features(spark: SparkSession, root: str, out: str, season: int, week: int) -> dict:
    """Feature job for one week: build, write partition season=S/week=W
    (replacing it), then report rows and counts by position from what was
    written."""
    df = features_for_week(common.facts(spark, root, common.FEATURE_INPUTS),
                           read_table(spark, root, "game_schedule"),
                           read_table(spark, root, "pos_defense"), season, week)
    write_feature_partitions(df, out)
    written = stored_features(spark, out, season, week)
    by_pos = {} if written is None else {r["position"]: r["n"] for r in written.groupBy(
        "position").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = sum(by_pos.values())
    by_pos = dict(sorted(((k, v) for k, v in by_pos.items() if k is not None),
                         key=lambda kv: (-kv[1], kv[0])))
    return {"ok": True, "season": season, "week": week, "rows": rows, "by_pos": by_pos}


def run_features_history(spark: SparkSession, root: str, out: str) -> None:
    """Feature job for all history: every week's partition at once.  A week has at most
    one row per player, so one task writes it, as one file."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_feature_partitions(features_history(spark, root).repartition(tasks, "season", "week"), out)


def stored_features(spark: SparkSession, path: str, season: int | None = None,
                    week: int | None = None) -> DataFrame | None:
    """Feature rows that the feature jobs stored at ``path``, or those of one season or
    week, of which Spark lists and reads the partitions alone.  None if there are no rows."""
    part = path if season is None else f"{path}/season={season}"
    part = part if week is None else f"{part}/week={week}"
    rows = read_if_exists(spark, part, basePath=path)
    if rows is None:
        return None
    return None if rows.isEmpty() else rows


def position_counts_of(df: DataFrame) -> DataFrame:
    """Rows per non-null position, largest first."""
    return (df.where(F.col("position").isNotNull()).groupBy("position")
            .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "position"))


def union_feature_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read feature partitions written with different column sets as one
    table: parquet schema merging gives the union of columns, absent ones
    null."""
    return spark.read.option("mergeSchema", "true").parquet(path)

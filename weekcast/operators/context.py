"""Game context: the schedule reshaped to one row per team-week, attached to
facts together with the opponent's strength against the player's position.

The schedule and the ratings are dimensions whose size is bounded by
(seasons x weeks x teams x positions), not by the facts; Spark's plan-time
size estimate decides whether they are broadcast, and AQE re-plans from the
measured size, so no hint is hard-coded here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.teams import normalize_team_schedule
from weekcast.operators.latest import latest_per_key
from weekcast.sources.tables import require_columns

SCHEDULE_REQUIRED = ["season", "week", "home_team", "away_team"]


def schedule_long(games: DataFrame) -> DataFrame:
    """One row per (season, week, team) with ``opp`` and ``home``.

    Each game gives a home row and an away row (one scan, no union).  When a
    team has two games in a week the home row wins, then the smallest
    opponent (nulls last).  A null team is one key value; byes give no row.
    """
    require_columns(games, SCHEDULE_REQUIRED, "game_schedule")
    home, away = normalize_team_schedule("home_team"), normalize_team_schedule("away_team")
    sides = F.array(
        F.struct(home.alias("team"), away.alias("opp"), F.lit(True).alias("home")),
        F.struct(away.alias("team"), home.alias("opp"), F.lit(False).alias("home")),
    )
    long = games.select(F.col("season").cast("int").alias("season"),
                        F.col("week").cast("int").alias("week"),
                        F.inline(sides))
    ranked = long.withColumns({"__not_home": (~F.col("home")).cast("int"),
                               "__opp_null": F.col("opp").isNull().cast("int")})
    pick = F.min(F.struct("__not_home", "__opp_null", "opp", "home"))
    return (ranked.groupBy("season", "week", "team").agg(pick.alias("p"))
            .select("season", "week", "team", F.col("p.opp").alias("opp"), F.col("p.home").alias("home")))


def attach_schedule(facts: DataFrame, schedule: DataFrame) -> DataFrame:
    """Left join facts to ``schedule_long`` on (season, week, team); a null
    team matches a null team.  Adds ``opp`` and ``home``."""
    s = schedule.select(F.col("season").alias("__s"), F.col("week").alias("__w"),
                        F.col("team").alias("__t"), "opp", "home")
    cond = ((facts["season"] == s["__s"]) & (facts["week"] == s["__w"])
            & facts["team"].eqNullSafe(s["__t"]))
    return facts.join(s, cond, "left").drop("__s", "__w", "__t")


def ratings(pos_defense: DataFrame) -> DataFrame:
    """Opponent ratings keyed by (season, week, team, position); copies of a
    key collapse to one row."""
    df = pos_defense.select(F.col("season").cast("int").alias("season"),
                            F.col("week").cast("int").alias("week"),
                            "team", "position", F.col("dvp").cast("double").alias("dvp"))
    return latest_per_key(df, ["season", "week", "team", "position"], ["dvp"])


def ratings_before_weeks(strength: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each defense's rating against each position before every week it plays.

    ``dvp`` is the mean of the points allowed in the season's earlier weeks, by
    :func:`opponent_strength`, and ``n_weeks`` their number.  Weeks without known
    points don't count, and a season's first week has no rating.
    """
    # One row of at most as many weeks as a season has.
    allowed = strength.where("avg_allowed is not null").groupBy("season", "team", "position").agg(
        F.sort_array(F.collect_list(F.struct("week", "points_allowed"))).alias("allowed"))
    earlier = F.filter("allowed", lambda a: a["week"] < F.col("week"))
    rows = (schedule.where("team != ''").select("season", "week", "team").join(allowed, ["season", "team"])
            .withColumn("earlier", earlier).where(F.size("earlier") > 0))
    total = F.aggregate("earlier", F.lit(0.0), lambda t, a: t + a["points_allowed"])
    return rows.select("season", "week", "team", "position", (total / F.size("earlier")).alias("dvp"),
                       F.size("earlier").cast("long").alias("n_weeks"))


def attach_dvp(df: DataFrame, pos_defense: DataFrame) -> DataFrame:
    """Add ``opp_dvp``: the rating of (season, week, opp, position); null when
    opp or position is null or no rating exists."""
    r = ratings(pos_defense).select(
        F.col("season").alias("__s"), F.col("week").alias("__w"), F.col("team").alias("__o"),
        F.col("position").alias("__p"), F.col("dvp").alias("opp_dvp"))
    cond = ((df["season"] == r["__s"]) & (df["week"] == r["__w"])
            & (df["opp"] == r["__o"]) & (df["position"] == r["__p"]))
    return df.join(r, cond, "left").drop("__s", "__w", "__o", "__p")


def opponent_strength(attached: DataFrame, target: str = "fantasy_points_ppr") -> DataFrame:
    """Points allowed by each defense to each position per week.

    ``attached`` is facts with ``opp`` (from :func:`attach_schedule`).  Rows
    with a null opponent or position are left out.
    """
    rows = attached.where(F.col("opp").isNotNull() & F.col("position").isNotNull())
    agg = rows.groupBy("season", "week", F.col("opp").alias("team"), "position").agg(
        F.sum(target).cast("double").alias("points_allowed"),
        F.count(F.lit(1)).alias("n_players"),
        F.count(target).alias("__with"))
    return agg.select("season", "week", "team", "position", "points_allowed", "n_players",
                      F.when(F.col("__with") > 0, F.col("points_allowed") / F.col("__with"))
                      .alias("avg_allowed"))

"""The forecast job: every player's points for each game week before it is played.

A week to come has no stats rows yet, so its features follow from what each player
did before: they are those of a row without stats, right after the player's latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.keys import player_key, week_key
from weekcast.operators.context import attach_dvp, schedule_long
from weekcast.operators.forest import forest_prediction
from weekcast.operators.history import entity_window, history_features
from weekcast.plans import common
from weekcast.plans.serving import (
    FALLBACK_RADIUS,
    chosen_model,
    known_models,
    model_document,
    run_cache_upsert,
)
from weekcast.sources.tables import read_table

#: Features that a row takes from the rows before it alone.
CARRIED = ["rolling_fp3", "rolling_fp3_same_team", "dnp_prev", "games_played_last3"]
FORECAST_COLUMNS = ["season", "week", "player_id", "team", "opp", "p50", "lo", "hi"]


def states_after_rows(facts: DataFrame) -> DataFrame:
    """What each row leaves for the player's next one, whichever that is.

    Adds ``until``, the period of the next row.  After the last row it lies two seasons
    ahead, as a player counts until the end of the season after the latest row.
    """
    w = entity_window()
    copies = F.when(F.lead("season").over(w).isNull(), F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False)))
    closed = facts.withColumn("copies", copies).withColumn("closing", F.explode("copies")).drop("copies").withColumn(
        "season", F.col("season") + F.when(F.col("closing"), 2).otherwise(0))
    return (history_features(closed).select(
        "player_id", "season", "week", "team", "position", "closing",
        F.lead(F.struct("season", "week")).over(w).alias("until"),
        *(F.lead(c).over(w).alias(c) for c in CARRIED)).where("not closing").drop("closing"))


def upcoming_features(facts: DataFrame, games: DataFrame, pos_defense: DataFrame) -> DataFrame:
    """One row for each scheduled week and player whose team plays, as known before it.

    Team and position are those of the player's latest row before the week, which must
    belong to the same season or the one before.  Later rows change nothing.
    """
    # A team's season is one row of at most as many games as it has weeks.
    calendar = schedule_long(games).where("team != ''").groupBy("season", "team").agg(
        F.collect_list(F.struct("week", "opp", "home")).alias("games"))
    states = (states_after_rows(facts)
              .withColumn("since", F.struct("season", "week"))
              .withColumn("season", F.explode(F.array("season", F.col("season") + 1))))

    def follows(game):
        period = F.struct(F.col("season"), game["week"])
        return (period > F.col("since")) & (period <= F.col("until"))

    rows = states.join(calendar, ["season", "team"]).select(
        "season", "player_id", "team", "position", *CARRIED, F.lit(0.0).alias("team_change"),
        F.inline(F.filter("games", follows)))
    return attach_dvp(rows.withColumn("home", F.col("home").cast("float")), pos_defense)


def forecast_weeks(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Forecasts with intervals for all scheduled weeks, by the selected stored model.

    Players who then miss the game are forecast too, those on a bye are not.  Without a
    stored model there are no rows.
    """
    rows = upcoming_features(common.facts(spark, root, common.HISTORY_INPUTS),
                             read_table(spark, root, "game_schedule"), read_table(spark, root, "pos_defense"))
    document = model_document(spark, root, store, chosen_model(spark, known_models(spark, root, store))[0])
    if document is None:
        scored, q = rows.withColumn("p50", F.lit(0.0)).limit(0), 0.0
    else:
        scored, q = rows.withColumn("p50", forest_prediction(document["trees"], rows.columns)), document.get("q_alpha")
    radius = F.lit(FALLBACK_RADIUS if q is None else float(q))
    return scored.withColumns({"lo": F.col("p50") - radius, "hi": F.col("p50") + radius}).select(*FORECAST_COLUMNS)


def run_forecast_weeks(spark: SparkSession, root: str, store: str, since: tuple[int, int] | None = None) -> dict:
    """Upsert the forecasts into ``store/pred_cache``, of all weeks or from ``since`` on.

    They stay valid until six hours after the week's first kickoff."""
    models = known_models(spark, root, store)
    if model_document(spark, root, store, chosen_model(spark, models)[0]) is None:
        return {"ok": False, "reason": "no_model"}
    rows = forecast_weeks(spark, root, store)
    if since is not None:
        rows = rows.where(F.struct("season", "week") >= F.struct(*map(F.lit, since)))
    kickoffs = read_table(spark, root, "game_schedule").groupBy(
        F.col("season").cast("int").alias("season"), F.col("week").cast("int").alias("week")).agg(
        (F.min("kickoff") + F.expr("INTERVAL 6 HOURS")).alias("valid_until"))
    batch = rows.join(kickoffs, ["season", "week"]).select(
        week_key("season", "week").alias("pk"), player_key("player_id").alias("sk"), "p50", "lo", "hi",
        "valid_until")
    return {"ok": True, "rows": run_cache_upsert(spark, batch, f"{store}/pred_cache")}

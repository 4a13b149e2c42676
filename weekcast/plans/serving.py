"""Serving plans: model selection and promotion, scoring into the keyed
prediction cache, cache maintenance, validation reports, betting lines and
league-facing views."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions.keys import decode_player_key, parse_week_key, player_key, week_key
from weekcast.functions.odds import implied_win_prob
from weekcast.operators import league as L
from weekcast.operators.evaluate import interval_report
from weekcast.operators.latest import latest_per_key
from weekcast.operators.forest import forest_prediction
from weekcast.operators.learners import TrailingMeanModel
from weekcast.operators.registry import model_features, promote_latest, select_model as choose
from weekcast.operators.upsert import (
    BUCKET_COLUMN,
    merge_into_table,
    read_if_exists,
    upsert_rows,
)
from weekcast.plans import common
from weekcast.plans.features import build_features as features_week, run_build_features, stored_features
from weekcast.plans.league import rosters
from weekcast.sources.tables import read_table

TTL = timedelta(hours=6)
FALLBACK_RADIUS = 4.0
CACHE_COLUMNS = ["pk", "sk", "p50", "lo", "hi", "valid_until"]
REPORT_COLUMNS = ["season", "week", "n", "mae", "pinball_10", "pinball_50", "pinball_90",
                  "coverage", "promote"]


def cache(spark: SparkSession, root: str) -> DataFrame:
    """The prediction cache; exact copies of a row collapse to one."""
    return read_table(spark, root, "pred_cache").select(*CACHE_COLUMNS).distinct()


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_registry")


def latest_cached_week(spark: SparkSession, root: str,
                       before: tuple[int, int] | None = None) -> tuple[int, int]:
    """The latest week with cached predictions, optionally before another week."""
    s, w = parse_week_key("pk")
    weeks = cache(spark, root).select(s.alias("season"), w.alias("week")).where(
        F.col("season").isNotNull())
    if before is not None:
        weeks = weeks.where(F.struct("season", "week") < F.struct(*map(F.lit, before)))
    return common.latest_period(weeks)


def cached_period(spark, root, season, week) -> tuple[int, int]:
    if season is not None and week is not None:
        return int(season), int(week)
    return latest_cached_week(spark, root)


def first_kickoff(spark: SparkSession, root: str, season: int, week: int) -> datetime:
    """Earliest kickoff of a week: the instant predictions for it are made."""
    row = (read_table(spark, root, "game_schedule")
           .where((F.col("season") == season) & (F.col("week") == week))
           .agg(F.min(F.unix_micros("kickoff"))).first())
    if row[0] is None:
        return datetime.now(timezone.utc)
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=row[0])


# ------------------------------------------------------------ registry


def select_model(spark: SparkSession, root: str) -> DataFrame:
    return choose(registry(spark, root))


def promote_registry(spark: SparkSession, root: str, season: int | None = None,
                     week: int | None = None) -> DataFrame:
    """Registry after promoting the latest id for a week (default: the
    latest cached week)."""
    season, week = cached_period(spark, root, season, week)
    return promote_latest(registry(spark, root), season, week).select(
        "model_id", "label", "is_prod", "prod_season", "prod_week")


# ------------------------------------------------------------- scoring


def reindex(df: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """Keys, then one double column per listed feature in order: the value,
    or null when the column does not exist; other columns dropped."""
    return df.select(*keys, *[(F.col(c).cast("double") if c in df.columns
                               else F.lit(None).cast("double")).alias(c) for c in features])


def known_models(spark: SparkSession, root: str | None, store: str | None = None) -> DataFrame | None:
    """The landed registry, with the rows that jobs keep in ``store`` in place of theirs.
    Without a ``root`` only the stored rows count; None if there are none."""
    if root is None:
        return read_if_exists(spark, f"{store}/model_registry")
    landed = registry(spark, root)
    stored = read_if_exists(spark, f"{store}/model_registry") if store else None
    return landed if stored is None else upsert_rows(
        landed, stored.drop(BUCKET_COLUMN), ["model_id"])


def chosen_model(spark: SparkSession, models: DataFrame) -> tuple[str | None, float | None, list[str] | None]:
    """(model_id, q_alpha, features) of the selected model; one row."""
    row = model_features(models, choose(models)).first()
    if row is None:
        return None, None, None
    return row["model_id"], row["q_alpha"], list(row["features"]) if row["features"] else None


def reindex_to_model_features(spark: SparkSession, root: str, season: int | None = None,
                              week: int | None = None) -> DataFrame:
    """A week's features aligned to the selected model's feature list."""
    _, _, feats = chosen_model(spark, registry(spark, root))
    return reindex(features_week(spark, root, season, week), feats or [], ["season", "week", "player_id"])


def interval_rows(scored: DataFrame, season: int, week: int, q: float, as_of: datetime) -> DataFrame:
    return scored.select(
        week_key(season, week).alias("pk"), player_key("player_id").alias("sk"),
        F.col("p50").cast("double").alias("p50"),
        (F.col("p50") - F.lit(q)).alias("lo"), (F.col("p50") + F.lit(q)).alias("hi"),
        (F.lit(as_of) + F.expr("INTERVAL 6 HOURS")).alias("valid_until"))


def score_baseline_interval(spark: SparkSession, root: str, season: int | None = None,
                            week: int | None = None, q: float = FALLBACK_RADIUS,
                            as_of: datetime | str | None = None) -> DataFrame:
    """Trailing-mean p50 with a fixed radius, in the cache's key format."""
    season, week = common.resolve_period(spark, root, season, week)
    as_of = common.as_timestamp(as_of, first_kickoff(spark, root, season, week))
    scored = TrailingMeanModel().transform(features_week(spark, root, season, week))
    return interval_rows(scored, season, week, q, as_of)


def model_document(spark: SparkSession, root: str | None, store: str | None, model_id: str | None) -> dict | None:
    """The stored trees, q_alpha and features of a model, from ``store`` or else landed."""
    tables = [read_if_exists(spark, f"{store}/model_artifacts") if store else None,
              read_table(spark, root, "model_artifacts") if root else None]
    for table in tables:
        row = None if table is None else table.where(F.col("model_id") == model_id).select("artifact").first()
        if row is not None:
            return json.loads(row["artifact"])
    return None


def score_features(rows: DataFrame, document: dict | None, season: int, week: int,
                   as_of: datetime) -> DataFrame:
    """Interval rows of a week's features by a stored model: the sum of its trees, in
    which a null or unknown feature counts as 0, and its q_alpha (4.0 when absent) as
    radius.  No rows without a model."""
    if document is None:
        return interval_rows(rows.withColumn("p50", F.lit(0.0)).limit(0), season, week, 0.0, as_of)
    q = document.get("q_alpha")
    scored = rows.withColumn("p50", forest_prediction(document["trees"], rows.columns))
    return interval_rows(scored, season, week, FALLBACK_RADIUS if q is None else q, as_of)


def score_week(spark: SparkSession, root: str, season: int | None = None, week: int | None = None,
               as_of: datetime | str | None = None, store: str | None = None) -> DataFrame:
    """Score a week with the selected model and its interval radius.

    The selection covers the landed registry and the models trained into
    ``store``.  Without features or a stored model there are no rows.
    """
    season, week = common.resolve_period(spark, root, season, week)
    as_of = common.as_timestamp(as_of, first_kickoff(spark, root, season, week))
    model_id, _, _ = chosen_model(spark, known_models(spark, root, store))
    return score_features(features_week(spark, root, season, week),
                          model_document(spark, root, store, model_id), season, week, as_of)


def run_score_week(spark: SparkSession, root: str | None, store: str, season: int, week: int,
                   as_of: datetime | str | None = None) -> dict:
    """Scoring job: score a week's stored features and upsert them into ``store/pred_cache``.

    Reads the partition that the feature job wrote to ``store/features``, and runs that
    job first if the week is missing there.  Without a ``root`` it works from the store
    alone, and ``as_of`` defaults to now.  Exits with reason no_features or no_model when
    the week or the registry has no rows."""
    rows = stored_features(spark, f"{store}/features", season, week)
    if rows is None and root is not None:
        run_build_features(spark, root, f"{store}/features", season, week)
        rows = stored_features(spark, f"{store}/features", season, week)
    if rows is None:
        return {"ok": False, "reason": "no_features"}
    models = known_models(spark, root, store)
    model_id = None if models is None else chosen_model(spark, models)[0]
    document = model_document(spark, root, store, model_id)
    if document is None:
        return {"ok": False, "reason": "no_model"}
    now = datetime.now(timezone.utc)
    as_of = common.as_timestamp(as_of, first_kickoff(spark, root, season, week) if root else now)
    n = run_cache_upsert(spark, score_features(rows, document, season, week, as_of), f"{store}/pred_cache")
    return {"ok": True, "rows": n, "model_id": model_id}


def pred_cache_upsert(spark: SparkSession, root: str, season: int | None = None,
                      week: int | None = None, q: float = FALLBACK_RADIUS,
                      as_of: datetime | str | None = None) -> DataFrame:
    """The cache after merging a baseline scoring batch by (pk, sk)."""
    batch = score_baseline_interval(spark, root, season, week, q, as_of)
    return upsert_rows(cache(spark, root), batch, ["pk", "sk"])


def run_cache_upsert(spark: SparkSession, batch: DataFrame, path: str) -> int:
    """Write a scoring batch into a cache table partitioned by week key,
    rewriting only the touched weeks."""
    return merge_into_table(spark, path, batch.select(*CACHE_COLUMNS), ["pk", "sk"],
                            partition_by=["pk"])


def ttl_active_predictions(spark: SparkSession, root: str,
                           as_of: datetime | str | None = None) -> DataFrame:
    """Cached rows with valid_until strictly after ``as_of`` (default: the
    first kickoff of the latest cached week)."""
    if as_of is None:
        s, w = latest_cached_week(spark, root)
        as_of = first_kickoff(spark, root, s, w)
    as_of = common.as_timestamp(as_of, datetime.now(timezone.utc))
    return cache(spark, root).where(F.col("valid_until") > F.lit(as_of))


# ---------------------------------------------------------- validation


def joined_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Cached predictions joined to actuals on (season, week, player_id)."""
    s, w = parse_week_key("pk")
    preds = cache(spark, root).select(s.alias("season"), w.alias("week"),
                                      decode_player_key("sk").alias("player_id"), "p50", "lo", "hi")
    actual = common.facts(spark, root, ["position", "fantasy_points_ppr"]).where(
        F.col("fantasy_points_ppr").isNotNull()).select(
        "season", "week", "player_id", "position", F.col("fantasy_points_ppr").alias("y"))
    return preds.join(actual, ["season", "week", "player_id"])


def validate_week(spark: SparkSession, root: str | None, season: int, week: int,
                  stored: DataFrame | None = None, actual: DataFrame | None = None) -> DataFrame:
    """Report on a week's predictions: the ``stored`` ones, else the landed cache's.
    ``actual`` holds player_id and y of the week; by default they come from the raw feed."""
    preds = (cache(spark, root) if stored is None else stored).where(F.col("pk") == week_key(season, week)).select(
        decode_player_key("sk").alias("player_id"), "p50", "lo", "hi")
    if actual is None:
        actual = common.facts(spark, root, ["fantasy_points_ppr"]).where(
            (F.col("season") == season) & (F.col("week") == week)
            & F.col("fantasy_points_ppr").isNotNull()).select(
            "player_id", F.col("fantasy_points_ppr").alias("y"))
    j = preds.join(actual, "player_id").withColumns({"season": F.lit(season), "week": F.lit(week)})
    return interval_report(j, ["season", "week"]).select(*REPORT_COLUMNS)


def validate_promote(spark: SparkSession, root: str, season: int | None = None,
                     week: int | None = None) -> DataFrame:
    """Error, pinball and coverage of one cached week against actuals."""
    season, week = cached_period(spark, root, season, week)
    return validate_week(spark, root, season, week)


def run_validate_promote(spark: SparkSession, root: str | None, store: str, season: int, week: int,
                         registry_path: str | None = None, actual: DataFrame | None = None) -> dict:
    """Validation job: report, append a run row (stage validate, status
    finished, metrics JSON, started/ended), and when coverage is in band
    promote the latest id in the stored registry.  Predictions that jobs
    stored for the week are judged before those of the landed cache.  Without a
    ``root`` the store alone is read, and ``actual`` gives the week's player_id and y."""
    started = datetime.now(timezone.utc)
    stored = read_if_exists(spark, f"{store}/pred_cache")
    if stored is not None and stored.where(F.col("pk") == week_key(season, week)).isEmpty():
        stored = None
    if stored is None and root is None:
        return {"ok": False, "reason": "no_overlap"}
    rows = validate_week(spark, root, season, week, stored, actual).collect()
    if not rows:
        return {"ok": False, "reason": "no_overlap"}
    metrics = {k: rows[0][k] for k in REPORT_COLUMNS}
    run = spark.createDataFrame(
        [(f"run-{int(started.timestamp() * 1e6)}", season, week, "validate", "finished",
          json.dumps(metrics), started, datetime.now(timezone.utc))],
        "run_id string, season int, week int, stage string, status string, metrics string,"
        " started_at timestamp, ended_at timestamp")
    run.write.mode("append").parquet(f"{store}/model_runs")
    if metrics["promote"]:
        src = spark.read.parquet(registry_path) if registry_path else known_models(spark, root, store)
        promoted = promote_latest(src, season, week)
        merge_into_table(spark, f"{store}/model_registry", promoted, ["model_id"])
    return {"ok": True, "metrics": metrics, "promote": bool(metrics["promote"])}


def validate_all_weeks(spark: SparkSession, root: str) -> DataFrame:
    """The validation report for every cached week at once."""
    return interval_report(joined_predictions(spark, root), ["season", "week"]).select(*REPORT_COLUMNS)


def coverage_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Interval coverage and error by season and position."""
    rep = interval_report(joined_predictions(spark, root), ["season", "position"])
    return rep.select("season", "position", "n", "coverage", "mae")


# --------------------------------------------------------------- odds


ODDS_COLUMNS = ["season", "week", "game_id", "team", "opp", "spread", "moneyline", "total",
                "updated_at"]


def odds_current(spark: SparkSession, root: str) -> DataFrame:
    """Latest line per (season, week, game_id, team)."""
    lines = read_table(spark, root, "odds_lines").select(*ODDS_COLUMNS)
    return latest_per_key(lines, ["season", "week", "game_id", "team"], ["updated_at"])


def odds_implied(spark: SparkSession, root: str) -> DataFrame:
    return odds_current(spark, root).select("season", "week", "game_id", "team", "moneyline",
                                            implied_win_prob("moneyline").alias("implied_win_prob"))


# ------------------------------------------------------- league views


def waiver_candidates(spark: SparkSession, root: str, season: int, week: int,
                      r: int = 3) -> DataFrame:
    """Free agents of every league of a season with value over replacement.

    A week's predicted ids are one row, from which each league's rostered players
    are taken away; the rest is looked up again.  Replacement is the r-th largest
    p50 among a league's free agents of the position (ties counted)."""
    preds = (cache(spark, root).where(F.col("pk") == week_key(season, week))
             .groupBy("pk", decode_player_key("sk").alias("player_id")).agg(F.max("p50").alias("p50")))
    dim = common.players(spark, root).select("player_id", "position")
    ids = preds.groupBy("pk").agg(F.collect_set("player_id").alias("predicted")).select(
        parse_week_key("pk")[0].alias("season"), "predicted")
    owned = (rosters(spark, root).where(F.col("season") == season).groupBy("league_id", "season")
             .agg(F.array_remove(F.flatten(F.collect_list("players")), L.EMPTY_SLOT).alias("owned")))
    free = (owned.join(ids, "season")
            .select("league_id", F.explode(F.array_except("predicted", "owned")).alias("player_id"))
            .join(preds.join(dim, "player_id", "left").select("player_id", "position", "p50"), "player_id"))
    w = Window.partitionBy("league_id", "position").orderBy(F.desc("p50")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    repl = F.nth_value("p50", r).over(w)
    return free.select("league_id", "player_id", "position", "p50",
                       (F.col("p50") - repl).alias("evor"))


def waiver_evor(spark: SparkSession, root: str, season: int | None = None,
                week: int | None = None, r: int = 3) -> DataFrame:
    season, week = cached_period(spark, root, season, week)
    return waiver_candidates(spark, root, season, week, r)


def week_view(spark: SparkSession, root: str, season: int | None = None, week: int | None = None,
              as_of: datetime | str | None = None) -> DataFrame:
    """Each league member's roster for a week with player details, opponent
    and still-valid predictions."""
    season, week = cached_period(spark, root, season, week)
    as_of = common.as_timestamp(as_of, first_kickoff(spark, root, season, week))
    ros = rosters(spark, root).where(F.col("season") == season)
    members = (ros.select("league_id", "roster_id", "owner_id", "starters",
                          F.explode(F.array_distinct("players")).alias("player_id"))
               .where(F.col("player_id") != L.EMPTY_SLOT)
               .withColumn("starter", F.array_contains("starters", F.col("player_id"))))
    dim = common.players(spark, root)
    sched = common.schedule(spark, root).where((F.col("season") == season) & (F.col("week") == week))
    preds = cache(spark, root).where((F.col("pk") == week_key(season, week))
                                     & (F.col("valid_until") > F.lit(as_of)))
    preds = preds.select("sk", "p50", "lo", "hi")
    out = (members.join(dim, "player_id", "left")
           .join(sched.select(F.col("team").alias("__t"), "opp", "home"),
                 F.col("team") == F.col("__t"), "left")
           .join(preds, player_key(F.col("player_id")) == F.col("sk"), "left"))
    return out.select("league_id", "roster_id", "owner_id", "player_id", "starter", "name",
                      "position", "team", "opp", "home", "p50", "lo", "hi")


def line_movement(spark: SparkSession, root: str) -> DataFrame:
    """Opening and current line per (season, week, game_id, team): spread
    and moneyline of the earliest and latest update, the number of distinct
    updates and the spread's move.  Grouped maxima by time aggregate before
    the shuffle, so a game with many updates costs one row per task."""
    lines = read_table(spark, root, "odds_lines").select(*ODDS_COLUMNS).distinct()
    first = F.min_by(F.struct("spread", "moneyline"), F.struct("updated_at", "spread", "moneyline"))
    last = F.max_by(F.struct("spread", "moneyline"), F.struct("updated_at", "spread", "moneyline"))
    agg = lines.groupBy("season", "week", "game_id", "team").agg(
        first.alias("o"), last.alias("c"), F.count(F.lit(1)).alias("n_updates"))
    return agg.select("season", "week", "game_id", "team",
                      F.col("o.spread").alias("open_spread"), F.col("c.spread").alias("spread"),
                      F.col("o.moneyline").alias("open_moneyline"),
                      F.col("c.moneyline").alias("moneyline"), "n_updates",
                      (F.col("c.spread") - F.col("o.spread")).alias("spread_move"))

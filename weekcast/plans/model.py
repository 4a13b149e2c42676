"""Model plans: design matrix, time-blocked cross-validation, conformal
interval radius, training and backtests.

Training rows are features of weeks 1-18 with a known target.  Folds are
contiguous time blocks; each fold is predicted by a model fitted on all
other folds, the pooled absolute out-of-fold residuals give the radius
q_alpha (their 85% quantile) of a symmetric interval p50 +- q_alpha.
"""

from __future__ import annotations

import json
import secrets
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.evaluate import covered
from weekcast.operators.folds import DEFAULT_FOLDS, time_folds_of, usable_folds
from weekcast.operators.learners import BoostedTrees, Linear, TrailingMean, fit_many
from weekcast.operators.quantiles import approx_quantile, exact_quantile, expanding_quantiles
from weekcast.operators.upsert import merge_into_table
from weekcast.plans import common
from weekcast.plans.facts import weeks_with_target_of
from weekcast.plans.features import features_history
from weekcast.plans.stores import fresh_store

ALPHA = 0.15
# Interval radius when no out-of-fold residual exists.
FALLBACK_RADIUS = 4.0
TRAINING_MAX_WEEK = 18

# Candidate model inputs in design-matrix order: engineered features, then
# box-score and usage columns.  Absent columns are skipped.
MODEL_FEATURES = [
    "opp_dvp", "team_change", "rolling_fp3", "rolling_fp3_same_team", "games_played_last3",
    "dnp_prev", "delta_snap", "delta_targets", "delta_rush_att", "home",
    "attempts", "completions", "pass_attempts", "passing_yards", "passing_tds", "interceptions",
    "rush_attempts", "rushing_yards", "rushing_tds", "targets", "receptions", "receiving_yards",
    "receiving_tds", "snap_share", "route_participation", "air_yards",
]

KEYS = ["season", "week", "player_id"]


def design_matrix_of(features: DataFrame, max_week: int = TRAINING_MAX_WEEK,
                     target: str = "fantasy_points_ppr") -> DataFrame:
    """Rows with a target in weeks 1..max_week; y and every present model
    feature as double with nulls as 0."""
    present = [c for c in MODEL_FEATURES if c in features.columns]
    rows = features.where(F.col("week").between(1, max_week) & F.col(target).isNotNull())
    return rows.select(*KEYS, F.col(target).cast("double").alias("y"),
                       *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in present])


def feature_names(design: DataFrame) -> list[str]:
    return [c for c in MODEL_FEATURES if c in design.columns]


def with_folds(design: DataFrame, k: int = 5) -> DataFrame:
    """Rows of usable folds with their time block.

    Folds come from the per-period row counts (one aggregation, partial
    before the shuffle); the period -> fold map is bounded by the calendar
    and broadcast back onto the rows, so the rows are read once more and
    never grouped.  Rows of a fold without a complement are dropped, as no
    model could predict them."""
    periods = design.groupBy("season", "week").agg(F.count(F.lit(1)).alias("__rows"))
    folds = time_folds_of(periods, k=k)
    usable = usable_folds(periods.join(folds, ["season", "week"]), weight="__rows")
    mapping = folds.join(usable.select("fold"), "fold")
    return design.join(F.broadcast(mapping), ["season", "week"])


def fold_metrics(oof: DataFrame) -> DataFrame:
    return (oof.groupBy("fold").agg(F.count(F.lit(1)).alias("n_val"),
                                    F.avg(F.abs(F.col("y") - F.col("p50"))).alias("mae"))
            .select(F.col("fold").cast("int"), "n_val", "mae"))


#: Fits of one cross-validation: one for each time block, then the final fit.
FITS = DEFAULT_FOLDS + 1


def with_fits(design: DataFrame, origins: Sequence[int | None] = (None,)) -> DataFrame:
    """Rows with the fits that learn from them (``trains``) and that predict them
    (``predicts``), for one cross-validation before each origin.

    Origin i stands for the rows of earlier seasons, or for all rows if it is None.  Its
    fit ``i * FITS + fold`` learns from the other time blocks and predicts its own.  Its
    last fit learns from all of them and predicts the origin's season.  The fits depend
    on the period alone, so only the calendar reaches the driver.
    """
    spark = design.sparkSession
    calendar = [tuple(r) for r in design.select("season", "week").distinct().collect()]
    before = [(i, s, w) for i, origin in enumerate(origins) for s, w in calendar
              if origin is None or s < origin]
    folds = time_folds_of(spark.createDataFrame(before, "origin int, season int, week int"),
                          within=["origin"]).collect()
    trains, predicts = {p: [] for p in calendar}, {p: [] for p in calendar}
    used: dict[int, set] = {}
    for r in folds:
        used.setdefault(r["origin"], set()).add(r["fold"])
    for r in folds:
        first, period = r["origin"] * FITS, (r["season"], r["week"])
        trains[period] += [first + f for f in used[r["origin"]] if f != r["fold"]] + [first + FITS - 1]
        predicts[period].append(first + r["fold"])
    for i, origin in enumerate(origins):
        for period in calendar:
            if period[0] == origin:
                predicts[period].append(i * FITS + FITS - 1)
    told = spark.createDataFrame([(*p, trains[p], predicts[p]) for p in calendar],
                                 "season int, week int, trains array<int>, predicts array<int>")
    return design.join(F.broadcast(told), ["season", "week"])


def final_fits(n_origins: int) -> list[bool]:
    """Which fits are the last of their origin."""
    return ([False] * DEFAULT_FOLDS + [True]) * n_origins


# ---------------------------------------------------------------- queries


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    return design_matrix_of(features_history(spark, root))


def time_folds(spark: SparkSession, root: str) -> DataFrame:
    return time_folds_of(weeks_with_target_of(common.facts(spark, root, ["fantasy_points_ppr"])))


def _baseline_oof(spark: SparkSession, root: str) -> DataFrame:
    rows = with_folds(design_matrix(spark, root))
    return TrailingMean().fit(rows, []).transform(rows).withColumn(
        "residual", F.col("y") - F.col("p50"))


def baseline_fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold error of the trailing-mean baseline under blocked CV."""
    return fold_metrics(_baseline_oof(spark, root))


def conformal_radius_baseline(spark: SparkSession, root: str) -> DataFrame:
    """(n, q_alpha): exact 85% quantile of pooled |baseline residual|."""
    res = _baseline_oof(spark, root).select(F.abs("residual").alias("r"))
    n, q = exact_quantile(res, "r", 1.0 - ALPHA)
    return spark.createDataFrame([(n, q)], "n long, q_alpha double")


def conformal_radius_approx(spark: SparkSession, root: str) -> DataFrame:
    """(n, q_alpha) with a sketch quantile for inputs too big to rank."""
    res = _baseline_oof(spark, root).select(F.abs("residual").alias("r"))
    return approx_quantile(res, "r", 1.0 - ALPHA)


def oof_predictions(spark: SparkSession, root: str, learner=None) -> DataFrame:
    """Out-of-fold predictions of the boosted-tree learner."""
    learner = learner or BoostedTrees()
    design = design_matrix(spark, root).persist()
    # Without the final fit, which predicts no training row.
    rows = with_fits(design).withColumn("trains", F.array_remove("trains", FITS - 1))
    oof = learner.predict_many(rows, KEYS, feature_names(design), final_fits(1)[:-1]).predictions
    design.unpersist()
    return oof.select(*KEYS, F.col("fit").alias("fold"), "y", "p50",
                      (F.col("y") - F.col("p50")).alias("residual"))


def backtest_rolling_origin(spark: SparkSession, root: str) -> DataFrame:
    """Each period scored by the baseline with a radius calibrated only on
    earlier periods: n_train, n, q_alpha, mae and coverage per origin."""
    rows = TrailingMean().fit(None, []).transform(design_matrix(spark, root)).withColumn(
        "r", F.abs(F.col("y") - F.col("p50")))
    report = expanding_quantiles(rows, ["season", "week"], "r", 1.0 - ALPHA, with_origin_stats=True)
    return report.select("season", "week", "n_train", "n", "q_alpha",
                         F.col("mean").alias("mae"), F.col("within").alias("coverage"))


# ------------------------------------------------------------------- jobs


def new_model_id(prefix: str = "xgb") -> str:
    return f"{prefix}-{int(time.time())}-{secrets.token_hex(4)}"


def radius_of(oof: DataFrame) -> float | None:
    """The radius that holds 1 - ALPHA of the absolute out-of-fold residuals."""
    return exact_quantile(oof.select(F.abs(F.col("y") - F.col("p50")).alias("r")), "r", 1.0 - ALPHA)[1]


def run_train_cvplus(spark: SparkSession, design: DataFrame, store: str, learner=None,
                     label: str | None = None) -> dict:
    """Training job: blocked CV, pooled-residual radius and final fit.

    The model goes to ``store/model_artifacts`` as one JSON document with its trees,
    radius and feature list, and a registry row (is_prod false) to
    ``store/model_registry``.  Rows of a single period allow no out-of-fold prediction;
    their model gets the fallback radius.  Exits with reason no_training_data when the
    design matrix is empty."""
    learner = learner or BoostedTrees()
    design = design.persist()
    n_train = design.count()
    if not n_train:
        design.unpersist()
        return {"ok": False, "reason": "no_training_data"}
    features = feature_names(design)
    fitted = learner.predict_many(with_fits(design), KEYS, features, final_fits(1))
    design.unpersist()
    oof = fitted.predictions.withColumnRenamed("fit", "fold")
    metrics = [tuple(r) for r in fold_metrics(oof).orderBy("fold").collect()]
    radius = radius_of(oof)
    q_alpha = FALLBACK_RADIUS if radius is None else radius
    model_id = new_model_id(learner.name)
    artifact = {"trees": fitted.trees(FITS - 1), "q_alpha": q_alpha, "features": features}
    merge_into_table(spark, f"{store}/model_artifacts", spark.createDataFrame(
        [(model_id, json.dumps(artifact))], "model_id string, artifact string"),
        ["model_id"], partition_by=["model_id"])
    cv_mae = sum(m[2] for m in metrics) / len(metrics) if metrics else None
    doc = {"cv_mae": cv_mae, "q_alpha": q_alpha, "alpha": ALPHA,
           "folds": [{"fold": f, "mae": m, "n_val": n} for f, n, m in metrics],
           "features": features}
    row = spark.createDataFrame(
        [(model_id, label or "cvplus", json.dumps(doc), False, None, None)],
        "model_id string, label string, metrics string, is_prod boolean, prod_week int, prod_season int")
    merge_into_table(spark, f"{store}/model_registry", row, ["model_id"])
    return {"ok": True, "model_id": model_id, "q_alpha": q_alpha, "folds": metrics,
            "features": features, "n_train": n_train}


def train_cvplus(spark: SparkSession, root: str, store: str | None = None, learner=None) -> DataFrame:
    """Run the training job into ``store`` and return its per-fold report
    (fold, n_val, mae)."""
    store = store or fresh_store(spark, "train")
    report = run_train_cvplus(spark, design_matrix(spark, root), store, learner)
    return spark.createDataFrame(report.get("folds", []), "fold int, n_val long, mae double")


def season_backtest(spark: SparkSession, root: str, learner=None,
                    store: str | None = None) -> DataFrame:
    """Season-origin backtest of a learner: for each season with earlier
    rows, fit on earlier seasons, take q from that training set's blocked
    out-of-fold residuals, score the season.  The fits of all origins grow
    together.  A season whose earlier rows allow no out-of-fold prediction
    is left out.  One run row per origin (stage backtest, metrics JSON) is
    appended to ``store/model_runs``."""
    store = store or fresh_store(spark, "backtest")
    learner = learner or BoostedTrees()
    design = design_matrix(spark, root).persist()
    sizes = dict(design.groupBy("season").count().collect())
    origins = sorted(sizes)[1:]
    report = "season int, n_train long, n long, q_alpha double, mae double, coverage double"
    if not origins:
        design.unpersist()
        return spark.createDataFrame([], report)
    told = learner.predict_many(with_fits(design, origins), KEYS, feature_names(design),
                                final_fits(len(origins))).predictions
    design.unpersist()
    told = told.select("y", "p50", (F.col("fit") % FITS == FITS - 1).alias("last"),
                       F.floor(F.col("fit") / FITS).cast("int").alias("origin"))
    radii = fit_many([lambda i=i: radius_of(told.where(~F.col("last") & (F.col("origin") == i)))
                      for i in range(len(origins))])
    known = [(i, s, sum(n for t, n in sizes.items() if t < s), q)
             for i, (s, q) in enumerate(zip(origins, radii)) if q is not None]
    told = told.where("last").join(F.broadcast(spark.createDataFrame(
        known, "origin int, season int, n_train long, q_alpha double")), "origin")
    q = F.col("q_alpha")
    out = told.groupBy("season", "n_train", "q_alpha").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("y") - F.col("p50"))).alias("mae"),
        F.avg(covered(F.col("y"), F.col("p50") - q, F.col("p50") + q)).alias("coverage")).select(
        "season", "n_train", "n", "q_alpha", "mae", "coverage").collect()
    runs = [(f"backtest-{r['season']}-{new_model_id('run')}", r["season"], None, "backtest",
             "finished", json.dumps(r.asDict())) for r in out]
    spark.createDataFrame(
        runs, "run_id string, season int, week int, stage string, status string, metrics string"
    ).write.mode("append").parquet(f"{store}/model_runs")
    return spark.createDataFrame(out, report)


def backtest_rolling_learned(spark: SparkSession, root: str, learner=None,
                             store: str | None = None) -> DataFrame:
    """The season-origin backtest with the production learner."""
    return season_backtest(spark, root, learner, store).drop("q_alpha")


#: Trees of each fit in the quick backtest: with a learning rate of 0.07, the mean's share
#: of a prediction has faded to 0.3 % by then.
BACKTEST_TREES = 80


def backtest_rolling_learned_fast(spark: SparkSession, root: str, learner=None,
                                  store: str | None = None) -> DataFrame:
    """The season-origin backtest of boosted trees over all seasons and rows, with
    fewer trees than in production, and with each season's radius."""
    learner = learner or BoostedTrees(n_trees=BACKTEST_TREES, final_trees=BACKTEST_TREES)
    return season_backtest(spark, root, learner, store)


def backtest_rolling_linear(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The season-origin backtest with the linear learner: the same origins,
    training rows, interval rule and report as the boosted-tree backtest, at
    a cost of a few passes per origin."""
    return backtest_rolling_learned(spark, root, learner=Linear(), store=store)

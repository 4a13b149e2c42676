"""Interval radii for any run of seasons, from one stored summary per season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.operators.learners import TrailingMean
from weekcast.operators.upsert import merge_into_table, read_if_exists
from weekcast.plans.model import ALPHA, design_matrix
from weekcast.plans.stores import fresh_store

#: Size of a sketch's levels: ranks are then off by about a thousandth of the rows.
SKETCH_SIZE = 4000


def run_summarise_residuals(spark: SparkSession, design: DataFrame, store: str) -> int:
    """Summarise the trailing mean's absolute residuals of each season in ``design`` and
    upsert them into ``store/residual_summaries``: season, n and a quantile sketch.
    Returns the number of seasons.  Earlier summaries of other seasons stay."""
    r = F.abs(F.col("y") - F.col("p50"))
    told = TrailingMean().fit(design, []).transform(design).groupBy("season").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(r, F.lit(SKETCH_SIZE)).alias("sketch"))
    return merge_into_table(spark, f"{store}/residual_summaries", told, ["season"], partition_by=["season"])


def radii_of_runs(summaries: DataFrame) -> DataFrame:
    """The radius of every run of seasons, and how well it covers the season after.

    Each season's sketch goes to the runs that hold it and is merged there, so the rows
    are not read again.  The number of runs depends on the calendar alone.
    """
    seasons = F.collect_set("season").over(Window.partitionBy())
    runs = (summaries.withColumn("all", seasons)
            .withColumn("first_season", F.explode(F.filter("all", lambda s: s <= F.col("season"))))
            .withColumn("last_season", F.explode(F.filter("all", lambda s: s >= F.col("season"))))
            .groupBy("first_season", "last_season")
            .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("merged"))
            .withColumn("q_alpha", F.kll_sketch_get_quantile_double("merged", F.lit(1.0 - ALPHA))))
    # A season's thousand quantiles tell which share of its rows a radius covers.
    levels = F.array(*[F.lit((i + 0.5) / 1000) for i in range(1000)])
    after = summaries.select((F.col("season") - 1).alias("last_season"), F.col("n").alias("n_next"),
                             F.kll_sketch_get_quantile_double("sketch", levels).alias("points"))
    return runs.join(after, "last_season", "left").select(
        F.col("first_season").cast("int"), F.col("last_season").cast("int"), "n", "q_alpha",
        F.coalesce("n_next", F.lit(0)).cast("long").alias("n_next"),
        (F.size(F.filter("points", lambda p: p <= F.col("q_alpha"))) / F.size("points")).alias("next_coverage"))


def calibration_ranges(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Summarise all seasons into ``store``, and compare the calibration windows."""
    store = store or fresh_store(spark, "calibration")
    run_summarise_residuals(spark, design_matrix(spark, root), store)
    summaries = read_if_exists(spark, f"{store}/residual_summaries")
    if summaries is None:
        return spark.createDataFrame([], "first_season int, last_season int, n long, q_alpha double,"
                                         " n_next long, next_coverage double")
    return radii_of_runs(summaries)

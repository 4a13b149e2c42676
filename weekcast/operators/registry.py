"""Model registry rules.

Model ids look like ``<learner>-<epoch seconds>-<8 hex>`` and are compared
as text, so a legacy 9-digit epoch sorts after newer 10-digit ones.  The
registry is small (one row per trained model); every rule is still a plain
aggregation or equi-join, with no collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_model(registry: DataFrame) -> DataFrame:
    """One row (model_id, source): the largest production id, else the
    largest id overall ("latest"); no row for an empty registry."""
    agg = registry.agg(F.max(F.when(F.col("is_prod"), F.col("model_id"))).alias("prod"),
                       F.max("model_id").alias("latest"))
    return agg.select(
        F.coalesce("prod", "latest").alias("model_id"),
        F.when(F.col("prod").isNotNull(), F.lit("prod")).otherwise(F.lit("latest")).alias("source"),
    ).where(F.col("model_id").isNotNull())


def promote_latest(registry: DataFrame, season: int, week: int) -> DataFrame:
    """Registry after promoting the latest id for (season, week): it becomes
    the only production row; demoted rows keep prod_season/prod_week."""
    latest = registry.agg(F.max("model_id").alias("model_id")).where(
        F.col("model_id").isNotNull()).withColumn("__latest", F.lit(True))
    r = registry.join(F.broadcast(latest), "model_id", "left")
    hit = F.coalesce(F.col("__latest"), F.lit(False))
    return r.select(
        "model_id", "label",
        *[c for c in ["metrics"] if c in registry.columns],
        hit.alias("is_prod"),
        F.when(hit, F.lit(season)).otherwise(F.col("prod_season")).cast("int").alias("prod_season"),
        F.when(hit, F.lit(week)).otherwise(F.col("prod_week")).cast("int").alias("prod_week"),
    )


def model_features(registry: DataFrame, chosen: DataFrame) -> DataFrame:
    """(model_id, q_alpha, features) of the chosen model, read from its
    metrics JSON; q_alpha null and features null when absent."""
    meta = F.from_json("metrics", "struct<q_alpha:double, features:array<string>>")
    return (registry.join(F.broadcast(chosen.select("model_id")), "model_id")
            .select("model_id", meta.alias("m"))
            .select("model_id", F.col("m.q_alpha").alias("q_alpha"), F.col("m.features").alias("features")))

"""Registered models side by side on the same player-weeks."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.forest import Forest
from weekcast.plans.model import FALLBACK_RADIUS, design_matrix
from weekcast.sources.tables import read_table


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Error and interval coverage of every registered tree model in each season.

    All models score a row of the design matrix together, so it is built and read
    once, and each batch of rows leaves only sums for each model and season.  The
    registry holds one row for each trained model.
    """
    rows = design_matrix(spark, root).drop("week", "player_id")
    columns = [c for c in rows.columns if c not in ("season", "y")]
    models = read_table(spark, root, "model_registry").groupBy("model_id").agg(
        F.max("is_prod").alias("is_prod"))
    stored = read_table(spark, root, "model_artifacts").select("model_id", "artifact").join(
        models, "model_id").dropDuplicates(["model_id"]).collect()
    documents = {r["model_id"]: json.loads(r["artifact"]) for r in stored}
    forests = {model_id: Forest(told["trees"], columns) for model_id, told in documents.items()}
    radii = {model_id: float(FALLBACK_RADIUS if told.get("q_alpha") is None else told["q_alpha"])
             for model_id, told in documents.items()}

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, y = batch[columns].to_numpy(float), batch["y"].to_numpy()
            for model_id, forest in forests.items():
                p50 = forest.predict(x)
                radius = radii[model_id]
                inside = (p50 - radius <= y) & (y <= p50 + radius)
                yield pd.DataFrame({"season": batch["season"], "n": 1, "error": np.abs(y - p50),
                                    "inside": inside.astype(int)}).groupby(
                    "season", as_index=False).sum().assign(model_id=model_id)

    sums = rows.mapInPandas(judge, "season int, n long, error double, inside long, model_id string")
    return (sums.groupBy("model_id", "season")
            .agg(F.sum("n").alias("n"), F.sum("error").alias("error"), F.sum("inside").alias("inside"))
            .join(models, "model_id")
            .select("model_id", "season", "is_prod", "n", (F.col("error") / F.col("n")).alias("mae"),
                    (F.col("inside") / F.col("n")).alias("coverage")))

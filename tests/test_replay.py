"""A season replayed through one store."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from weekcast.plans import features, model


@pytest.mark.parametrize("season, week", [(None, None), (2020, None), (2020, 3)])
def test_stored_features_of_a_part(spark, data_dir, scratch_dir, season, week):
    features.run_features_history(spark, os.path.join(data_dir, "sf0.01"), scratch_dir)
    rows = features.stored_features(spark, scratch_dir, season, week)
    everything = spark.read.parquet(scratch_dir)
    wanted = everything.where((F.lit(season is None) | (F.col("season") == season))
                              & (F.lit(week is None) | (F.col("week") == week)))
    assert sorted(rows.columns) == sorted(everything.columns)
    assert rows.select(everything.columns).exceptAll(wanted).isEmpty() and rows.count() == wanted.count()
    assert features.stored_features(spark, scratch_dir, 1990) is None

"""Radii from merged sketches against the residuals themselves."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.plans import calibration, model


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1"])
def test_every_run_has_its_radius(spark, data_dir, scratch_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = model.design_matrix(spark, root).select(
        "season", F.abs(F.col("y") - F.coalesce("rolling_fp3", F.lit(0.0)))).collect()
    season, r = (np.array(c) for c in zip(*map(tuple, rows)))
    seasons = sorted(set(season.tolist()))
    got = {(t["first_season"], t["last_season"]): t
           for t in calibration.calibration_ranges(spark, root, scratch_dir).collect()}
    assert set(got) == {(a, b) for a in seasons for b in seasons if a <= b}
    for (first, last), t in got.items():
        run, after = r[(season >= first) & (season <= last)], r[season == last + 1]
        assert (t["n"], t["n_next"]) == (len(run), len(after))
        assert (run < t["q_alpha"]).sum() <= 0.855 * len(run) + 1
        assert (run <= t["q_alpha"]).sum() >= 0.845 * len(run) - 1
        if len(after):
            exact = (after <= t["q_alpha"]).mean()
            assert abs(t["next_coverage"] - exact) <= 0.005 + 1 / len(after)
        else:
            assert t["next_coverage"] is None


def test_new_season_leaves_other_summaries(spark, scratch_dir):
    def season(number, *points):
        return spark.createDataFrame([(number, p, 0.0) for p in points], "season int, y double, rolling_fp3 double")

    calibration.run_summarise_residuals(spark, season(2001, 1.0, 2.0).union(season(2002, 9.0)), scratch_dir)
    calibration.run_summarise_residuals(spark, season(2002, 4.0, 5.0, 6.0), scratch_dir)
    told = calibration.radii_of_runs(spark.read.parquet(f"{scratch_dir}/residual_summaries"))
    assert {(r["first_season"], r["last_season"], r["n"], r["n_next"]) for r in told.collect()} == {
        (2001, 2001, 2, 3), (2001, 2002, 5, 0), (2002, 2002, 3, 0)}

"""Time-ordered features on small histories built here, checked against the
worked example and against a plain row loop."""

from __future__ import annotations

import contextlib
import io
import random

from pyspark.sql import functions as F

from weekcast.operators.history import history_features, team_stints

SCHEMA = ("player_id string, season int, week int, team string, fantasy_points_ppr double,"
          " snap_share double, targets double, rush_attempts double")


def _rows(df):
    return {(r["season"], r["week"]): r for r in df.collect()}


def test_worked_example(spark):
    data = [("p", 2023, w, t, y, s, 1.0, 1.0) for w, t, y, s in
            [(1, "A", 10.0, 5.0), (2, "A", 20.0, 0.0), (3, "B", 30.0, 5.0),
             (4, "B", 40.0, 5.0), (5, "A", 50.0, 5.0)]]
    out = _rows(history_features(spark.createDataFrame(data, SCHEMA)))

    def col(c):
        return [out[(2023, w)][c] for w in range(1, 6)]

    assert col("team_change") == [1.0, 0.0, 1.0, 0.0, 1.0]
    assert col("rolling_fp3") == [None, 10.0, 15.0, 20.0, 30.0]
    assert col("rolling_fp3_same_team") == [None, 10.0, 15.0, 30.0, 35.0]
    assert col("dnp_prev") == [1.0, 0.0, 1.0, 0.0, 0.0]
    assert col("games_played_last3") == [0.0, 1.0, 1.0, 2.0, 2.0]


def test_history_crosses_seasons_and_skips_null_targets(spark):
    data = [("p", 2023, 17, "A", 10.0, 1.0, 2.0, None),
            ("p", 2023, 18, "A", None, None, 3.0, 1.0),
            ("p", 2024, 1, "A", 30.0, 0.5, None, 2.0)]
    out = _rows(history_features(spark.createDataFrame(data, SCHEMA)))
    first = out[(2024, 1)]
    assert first["team_change"] == 0.0
    assert first["rolling_fp3"] == 10.0           # previous rows, null skipped
    assert first["rolling_fp3_same_team"] == 10.0
    assert first["dnp_prev"] == 1.0               # previous snap share null
    assert first["delta_targets"] is None and first["delta_rush_att"] == 1.0


def test_leak_safe_deltas_use_previous_rows(spark):
    data = [("p", 2024, w, "A", 1.0, s, 0.0, 0.0) for w, s in [(1, 0.5), (2, 0.7), (3, 0.2)]]
    out = _rows(history_features(spark.createDataFrame(data, SCHEMA), leak_safe=True))
    assert out[(2024, 2)]["delta_snap"] is None
    assert abs(out[(2024, 3)]["delta_snap"] - 0.2) < 1e-12


def _mean_of_last_stint(rows, i):
    """Mean of the last three known targets in the stint that row i - 1 belongs to."""
    if i == 0:
        return None
    team = rows[i - 1][0]
    first = max((k + 1 for k in range(i) if rows[k][0] != team), default=0)
    known = [y for _, y in rows[first:i] if y is not None][-3:]
    return sum(known) / len(known) if known else None


def test_same_team_mean_matches_row_loop(spark):
    rng = random.Random(7)
    data, expected = [], {}
    for p in range(40):
        rows = [(rng.choice("AB"), rng.choice([None, float(rng.randint(0, 30))]))
                for _ in range(rng.randint(1, 25))]
        for i, (team, y) in enumerate(rows):
            data.append((f"p{p}", 2020 + i // 10, i % 10 + 1, team, y, 1.0, 1.0, 1.0))
        for i in range(len(rows)):
            expected[(f"p{p}", 2020 + i // 10, i % 10 + 1)] = _mean_of_last_stint(rows, i)
    got = history_features(spark.createDataFrame(data, SCHEMA)).collect()
    assert len(got) == len(expected)
    for r in got:
        want = expected[(r["player_id"], r["season"], r["week"])]
        assert (r["rolling_fp3_same_team"] is None) == (want is None)
        if want is not None:
            assert abs(r["rolling_fp3_same_team"] - want) < 1e-9


def test_team_stints(spark):
    data = [("p", 2023, w, t, y, 1.0, 0.0, 0.0) for w, t, y in
            [(1, "A", 1.0), (2, "A", None), (3, "B", 3.0), (4, "A", None)]]
    rows = sorted(team_stints(spark.createDataFrame(data, SCHEMA)).collect(), key=lambda r: r["stint_no"])
    assert [(r["stint_no"], r["team"], r["first_week"], r["last_week"], r["rows"], r["points"])
            for r in rows] == [(1, "A", 1, 2, 2, 1.0), (2, "B", 3, 3, 1, 3.0), (3, "A", 4, 4, 1, None)]


def test_one_exchange_for_all_windows(spark):
    data = [("p", 2023, 1, "A", 1.0, 1.0, 1.0, 1.0)]
    df = history_features(spark.createDataFrame(data, SCHEMA).repartition(3))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = buf.getvalue()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert df.where(F.col("team_change") == 1.0).count() == 1

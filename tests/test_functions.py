"""Column functions on rows built here, odd values included."""

from __future__ import annotations

from weekcast.functions import (
    decode_player_key,
    implied_win_prob,
    normalize_team_feed,
    normalize_team_master,
    normalize_team_schedule,
    player_key,
    strip_spaces,
    week_key,
)
from weekcast.functions.numeric import nan_to_null


def test_team_rules(spark):
    raw = [(None,), ("",), ("   ",), (" SD ",), ("sd",), ("OAK",), ("STL",), ("WSH",), (" LA\t",)]
    df = spark.createDataFrame(raw, "raw string").select(
        "raw", normalize_team_feed("raw").alias("a"), normalize_team_master("raw").alias("b"),
        normalize_team_schedule("raw").alias("s"))
    got = {r["raw"]: (r["a"], r["b"], r["s"]) for r in df.collect()}
    assert got[None] == ("", None, None)
    assert got[""] == ("", None, "")
    assert got["   "] == ("", "   ", "")
    assert got[" SD "] == ("LAC", " SD ", "LAC")
    assert got["sd"] == ("sd", "sd", "sd")
    assert got["OAK"] == ("LV", "LV", "LV")
    assert got["STL"] == ("LA", "LA", "LA")
    assert got["WSH"] == ("WSH", "WAS", "WSH")
    assert got[" LA\t"] == ("LA", " LA\t", "LA")


def test_strip_keeps_inner_spaces(spark):
    df = spark.createDataFrame([("　 Jo  Ann O'Neil  ",)], "s string")
    assert df.select(strip_spaces("s")).first()[0] == "Jo  Ann O'Neil"


def test_implied_probability(spark):
    df = spark.createDataFrame([(None,), (-135,), (115,), (100,), (-100,), (0,)], "m int")
    got = [r[0] for r in df.select(implied_win_prob("m")).collect()]
    assert got[0] is None
    assert abs(got[1] - 135 / 235) < 1e-12 and abs(got[2] - 100 / 215) < 1e-12
    assert got[3:] == [0.5, 0.5, 0.0]


def test_keys_round_trip(spark):
    df = spark.createDataFrame([("00-1",), ("player#00-2",)], "p string")
    out = df.select(week_key(2025, 3).alias("pk"), player_key("p").alias("sk"))
    out = out.select("pk", "sk", decode_player_key("sk").alias("back")).collect()
    assert out[0]["pk"] == "season#2025#week#3"
    assert [r["back"] for r in out] == ["00-1", "00-2"]


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"), 1.0), (2.0, None)], "a double, b double")
    assert [tuple(r) for r in nan_to_null(df).collect()] == [(None, 1.0), (2.0, None)]

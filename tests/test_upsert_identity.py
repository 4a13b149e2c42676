"""Keyed upserts (idempotent, touched partitions only) and identity
matching tiers, on rows built here."""

from __future__ import annotations

import os

from weekcast.operators.identity import match_identities, resolve_links
from weekcast.operators.upsert import merge_into_table, partial_update, upsert_rows

ROWS = "k string, part int, v double"


def test_upsert_replaces_and_keeps(spark):
    target = spark.createDataFrame([("a", 1, 1.0), ("b", 1, 2.0)], ROWS)
    batch = spark.createDataFrame([("b", 1, 20.0), ("c", 2, 3.0)], ROWS)
    once = upsert_rows(target, batch, ["k"])
    twice = upsert_rows(once, batch, ["k"])
    assert sorted(map(tuple, once.collect())) == [("a", 1, 1.0), ("b", 1, 20.0), ("c", 2, 3.0)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    assert sorted(map(tuple, upsert_rows(target, batch.limit(0), ["k"]).collect())) == \
        sorted(map(tuple, target.collect()))


def test_versioned_upsert_ignores_older_batches(spark):
    target = spark.createDataFrame([("a", 5, 1.0)], ROWS)
    older = spark.createDataFrame([("a", 3, 9.0)], ROWS)
    assert [tuple(r) for r in upsert_rows(target, older, ["k"], ["part"]).collect()] == [("a", 5, 1.0)]


def test_merge_into_table_rewrites_touched_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    merge_into_table(spark, path, spark.createDataFrame([("a", 1, 1.0), ("b", 2, 2.0)], ROWS),
                     ["k"], partition_by=["part"])
    merge_into_table(spark, path, spark.createDataFrame([("a", 1, 10.0)], ROWS), ["k"],
                     partition_by=["part"])
    assert merge_into_table(spark, path, spark.createDataFrame([], ROWS), ["k"]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "part", "v").collect())
    assert got == [("a", 1, 10.0), ("b", 2, 2.0)]


def test_partial_update_changes_one_column(spark):
    target = spark.createDataFrame([("p1", "Ann", None), ("p2", "Bo", "x")], "player_id string, name string, ext_id string")
    batch = spark.createDataFrame([("p1", "e1"), ("p3", "e3")], "player_id string, ext_id string")
    got = sorted(tuple(r) for r in partial_update(target, batch, ["player_id"], ["ext_id"]).collect())
    assert got == [("p1", "Ann", "e1"), ("p2", "Bo", "x")]


OURS = "player_id string, name string, position string, team string"
THEIRS = "ext_id string, name string, position string, team string"


def test_identity_tiers(spark):
    ours = spark.createDataFrame([
        ("p1", "Al", "QB", None),      # null team matches a null team only
        ("p2", "Bo", "RB", ""),        # "" is not null: tier 2 only
        ("p3", "Cy", "WR", "NE"),      # tier 1 with e3
        ("p4", "Cy", "WR", "KC"),      # same name/position matched in tier 1: dropped
        ("p5", "Di", "TE", "GB"),      # two ext ids in tier 2
    ], OURS)
    theirs = spark.createDataFrame([
        ("e1", "Al", "QB", None), ("e2", "Bo", "RB", None), ("e3", "Cy", "WR", "NE"),
        ("e5", "Di", "TE", None), ("e6", "Di", "TE", "LV"),
    ], THEIRS)
    m = match_identities(ours, theirs)
    assert sorted(tuple(r) for r in m.collect()) == [
        ("p1", "e1", 1), ("p2", "e2", 2), ("p3", "e3", 1), ("p5", "e5", 2), ("p5", "e6", 2)]
    links = {r["player_id"]: (r["ext_id"], r["tier"], r["n_candidates"])
             for r in resolve_links(ours, m).collect()}
    assert links["p4"] == (None, None, 0)
    assert links["p5"] == ("e5", 2, 2)

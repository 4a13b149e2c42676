"""League document flattening on documents made up for the test: latest
fetch wins per key, keys missing from later documents keep their values,
null and absent arrays become empty, malformed bodies are quarantined."""

from __future__ import annotations

import json
from datetime import datetime

from weekcast.operators import league as L
from weekcast.plans.league import run_sync_league_index, run_sync_league_week
from weekcast.sources.league_docs import quarantined_documents

SNAP = "snapshot_id long, league_id string, season int, week int, endpoint string, fetched_at timestamp, body string"


def _snap(spark, rows):
    return spark.createDataFrame(rows, SNAP)


def t(day):
    return datetime(2024, 9, day)


def test_rosters_latest_wins_and_defaults(spark):
    first = [{"roster_id": 1, "owner_id": "u1", "players": ["a", "b"], "starters": ["a", "0"],
              "settings": {"wins": 1}},
             {"roster_id": 2, "owner_id": None, "players": None, "starters": []}]
    later = [{"roster_id": 1, "owner_id": "u9", "players": ["c"], "starters": ["c"], "taxi": None}]
    docs = _snap(spark, [(1, "L1", 2024, None, "rosters", t(1), json.dumps(first)),
                         (2, "L1", 2024, None, "rosters", t(5), json.dumps(later)),
                         (3, "L1", 2024, None, "rosters", t(3), "{not json")])
    rows = {r["roster_id"]: r for r in L.league_rosters_flat(docs).collect()}
    assert rows[1]["owner_id"] == "u9" and rows[1]["players"] == ["c"] and rows[1]["taxi"] == []
    assert rows[1]["settings"] == "{}"
    assert rows[2]["players"] == [] and rows[2]["reserve"] == [] and rows[2]["settings"] == "{}"
    assert [r["snapshot_id"] for r in quarantined_documents(docs).collect()] == [3]
    slots = L.roster_slots_long(L.league_rosters_flat(docs)).collect()
    assert sorted((r["roster_id"], r["slot"], r["player_id"]) for r in slots) == [
        (1, "players", "c"), (1, "starters", "c")]


def test_transactions_timestamp_and_payload(spark):
    txs = [{"transaction_id": "t1", "type": "waiver", "status": "complete", "created": 1000,
            "status_updated": 0},
           {"transaction_id": "t2", "type": "trade", "status": "complete", "created": 1000,
            "status_updated": 5000},
           {"transaction_id": "t3", "type": "trade", "status": "failed", "created": 1000}]
    docs = _snap(spark, [(1, "L1", 2024, 2, "transactions", t(1), json.dumps(txs))])
    rows = {r["tx_id"]: r for r in L.transactions_flat(docs).collect()}
    assert rows["t1"]["ts"] == rows["t3"]["ts"]
    assert (rows["t2"]["ts"] - rows["t1"]["ts"]).total_seconds() == 4.0
    assert json.loads(rows["t2"]["payload"]) == txs[1]
    coll = L.transaction_ts_collisions(L.transactions_flat(docs)).collect()
    assert [(r["league_id"], r["n_tx"]) for r in coll] == [("L1", 2)]


def test_matchups_null_matchup_is_a_key(spark):
    m = [{"roster_id": 1, "matchup_id": None, "points": 10.5, "starters": ["a"]},
         {"roster_id": 2, "matchup_id": 1, "points": None, "starters": None, "players": ["b"]}]
    docs = _snap(spark, [(1, "L1", 2024, 3, "matchups", t(1), json.dumps(m)),
                         (2, "L1", 2024, 3, "matchups", t(1), json.dumps(m))])
    rows = L.matchups_flat(docs).collect()
    assert len(rows) == 2
    by = {r["roster_id"]: r for r in rows}
    assert by[1]["matchup_id"] is None and by[1]["players"] == []
    assert by[2]["starters"] == [] and by[2]["points"] is None


def test_league_users_and_leagues(spark):
    users = [{"user_id": "u1", "display_name": "ÉMOJI 🏈", "is_owner": True,
              "metadata": {"team_name": "Otters"}}, {"user_id": "u2", "display_name": "b"}]
    league = {"name": "Made-up League", "total_rosters": 12, "scoring_settings": {"rec": 1.0}}
    docs = _snap(spark, [(1, "L1", 2024, None, "users", t(1), json.dumps(users)),
                         (2, "L1", 2024, None, "league", t(1), json.dumps(league))])
    u = {r["user_id"]: r for r in L.league_users_flat(docs).collect()}
    assert u["u1"]["team_name"] == "Otters" and u["u1"]["display_name"] == "ÉMOJI 🏈"
    assert u["u2"]["is_owner"] is None and u["u2"]["team_name"] is None
    lg = L.leagues_flat(docs).first()
    assert lg["name"] == "Made-up League" and lg["scoring_settings"] == {"rec": 1.0}
    assert lg["roster_settings"] is None


def test_sync_jobs_hold_no_documents(spark, scratch_dir, monkeypatch):
    """Only rejected documents are held in memory between a merge's steps."""
    held, persist = [], type(spark.range(0)).persist
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: held.append(df.columns) or persist(df))
    matchups = [{"roster_id": 1, "matchup_id": 1, "points": 5.0}, {"roster_id": 2, "matchup_id": 1, "points": 7.0}]
    docs = _snap(spark, [(1, "L1", 2024, 1, "matchups", t(1), json.dumps(matchups)),
                         (2, "L1", 2024, 1, "users", t(1), json.dumps([{"user_id": "u1"}]))])
    assert run_sync_league_week(spark, docs, scratch_dir)["matchups"] == 2
    assert run_sync_league_index(spark, docs, scratch_dir)["league_users"] == 1
    assert held and all("reject_reason" in columns for columns in held)

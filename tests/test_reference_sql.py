"""Every query with reference SQL returns the same rows as DuckDB running
that SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from weekcast.plans import (
    advice,
    backfill,
    facts,
    features,
    identity,
    league,
    model,
    quality,
    reference_sql,
    refresh,
    serving,
    streams,
)

PLANS = {
    "waiver_targets": advice.waiver_targets,
    "trade_outcomes": advice.trade_outcomes,
    "rate_defenses": refresh.rate_defenses,
    "rescore_matchups": league.rescore_matchups,
    "refresh_week": refresh.refresh_week,
    "conform_player_weeks": facts.conform_player_weeks,
    "lag_team_change": facts.lag_team_change,
    "rolling_fp3": facts.rolling_fp3,
    "rolling_fp3_same_team": facts.rolling_fp3_same_team,
    "team_stints": facts.team_stints,
    "dnp_flags": facts.dnp_flags,
    "usage_deltas": facts.usage_deltas,
    "schedule_long": facts.schedule_long,
    "schedule_attach": facts.schedule_attach,
    "dvp_attach": facts.dvp_attach,
    "opponent_strength": facts.opponent_strength,
    "players_dim": facts.players_dim,
    "position_counts": facts.position_counts,
    "weeks_with_target": facts.weeks_with_target,
    "time_folds": model.time_folds,
    "baseline_fold_metrics": model.baseline_fold_metrics,
    "conformal_radius_baseline": model.conformal_radius_baseline,
    "select_model": serving.select_model,
    "promote_registry": serving.promote_registry,
    "validate_all_weeks": serving.validate_all_weeks,
    "coverage_by_position": serving.coverage_by_position,
    "odds_implied": serving.odds_implied,
    "raw_key_duplicates": facts.raw_key_duplicates,
    "normalize_team_codes": facts.normalize_team_codes,
    "week_range_violations": quality.week_range_violations,
    "not_null_violations": quality.not_null_violations,
    "features_history": features.features_history,
    "build_features": features.build_features,
    "leak_safe_features": features.leak_safe_features,
    "design_matrix": model.design_matrix,
    "backtest_rolling_origin": model.backtest_rolling_origin,
    "validate_promote": serving.validate_promote,
    "odds_current": serving.odds_current,
    "ext_master_parse": identity.ext_master_parse,
    "match_identities": identity.match_identities,
    "players_ext_link": identity.players_ext_link,
    "league_rosters_flat": league.league_rosters_flat,
    "roster_slots_long": league.roster_slots_long,
    "roster_ownership": league.roster_ownership,
    "matchups_flat": league.matchups_flat,
    "transaction_ts_collisions": league.transaction_ts_collisions,
    "score_baseline_interval": serving.score_baseline_interval,
    "pred_cache_upsert": serving.pred_cache_upsert,
    "ttl_active_predictions": serving.ttl_active_predictions,
    "fk_orphans": quality.fk_orphans,
    "fk_cascade_delete": quality.fk_cascade_delete,
    "league_users_flat": league.league_users_flat,
    "raw_snapshot_store": league.raw_snapshot_store,
    "transactions_flat": league.transactions_flat,
    "backfill_history": backfill.backfill_history,
    "leagues_flat": league.leagues_flat,
    "reindex_to_model_features": serving.reindex_to_model_features,
    "waiver_evor": serving.waiver_evor,
    "week_view": serving.week_view,
    "line_movement": serving.line_movement,
    "matchup_results": league.matchup_results,
    "league_standings": league.league_standings,
    "sync_league_index": league.sync_league_index,
    "sync_league_week": league.sync_league_week,
    "stream_league_week": streams.stream_league_week,
    "stream_player_weeks": streams.stream_player_weeks,
}


def test_every_reference_has_a_plan():
    assert set(reference_sql.BY_QUERY) == set(PLANS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_reference(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    df = PLANS[name](spark, root)
    got = spark_rows(df)
    want = duck_rows(duck(root), reference_sql.BY_QUERY[name], df.columns)
    assert_same_rows(got, want)

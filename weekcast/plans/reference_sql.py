"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant computes one query's result from the landed tables, registered
as views under their table names.  The tests run these through DuckDB and
compare them with the Spark plans; they are independent formulations (list
slicing instead of range frames, ``row_number`` instead of grouped maxima).
Default parameters are resolved the same way as in the plans: the latest
conformed (season, week), or the latest week named by the prediction cache.
"""

from __future__ import annotations

# Leading/trailing white space of any kind (RE2 syntax).
_EDGES = r"^[\s\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{1C}-\x{1F}]+$"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '{_EDGES}', '', 'g')"


def _feed_team(expr: str) -> str:
    t = f"coalesce({_strip(expr)}, '')"
    return (f"(CASE {t} WHEN 'SD' THEN 'LAC' WHEN 'OAK' THEN 'LV' WHEN 'STL' THEN 'LA' "
            f"ELSE {t} END)")


def _schedule_team(expr: str) -> str:
    t = _strip(expr)
    return (f"(CASE {t} WHEN 'SD' THEN 'LAC' WHEN 'OAK' THEN 'LV' WHEN 'STL' THEN 'LA' "
            f"ELSE {t} END)")


def _master_team(expr: str) -> str:
    t = f"nullif({expr}, '')"
    return (f"(CASE {t} WHEN 'OAK' THEN 'LV' WHEN 'STL' THEN 'LA' WHEN 'SD' THEN 'LAC' "
            f"WHEN 'WSH' THEN 'WAS' ELSE {t} END)")


_STATS = ["completions", "attempts", "passing_yards", "passing_tds", "interceptions",
          "rush_attempts", "rushing_yards", "rushing_tds", "targets", "receptions",
          "receiving_yards", "receiving_tds", "air_yards", "offensive_snaps", "snap_share",
          "route_participation"]


def _nan(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)::DOUBLE AS {c}"


# Rows tied on the version are ordered by the remaining columns, largest
# first, nulls last (the plans' deterministic choice).
_TIEBREAK = ", ".join(f"{c} DESC NULLS LAST" for c in
                      ["name", "position", "team", "season_type", "fantasy_points_ppr"] + _STATS)

CONFORMED_FACTS_SQL = f"""
SELECT season, week, player_id, name, position, team, season_type, fantasy_points_ppr,
       {", ".join(_STATS)}, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY season, week, player_id
                               ORDER BY loaded_at DESC, {_TIEBREAK}) AS rn
  FROM (
    SELECT season, week, {_strip('player_id')} AS player_id, {_strip('player_name')} AS name,
           {_strip('position')} AS position, {_feed_team('recent_team')} AS team, season_type,
           {_nan('fantasy_points_ppr')}, {", ".join(_nan(c) for c in _STATS)}, loaded_at
    FROM player_weeks
    WHERE player_id IS NOT NULL AND week BETWEEN 1 AND 23
  ) c
) r
WHERE rn = 1
"""

_WITH_FACTS = f"WITH facts AS ({CONFORMED_FACTS_SQL})"

STREAMED_FACTS_SQL = f"""{_WITH_FACTS}
SELECT season, week, player_id, fantasy_points_ppr, loaded_at FROM facts
"""
_W = "(PARTITION BY player_id ORDER BY season, week)"

LATEST_PERIOD_SQL = "(SELECT max(season * 100 + week) FROM facts)"

LAG_TEAM_CHANGE_SQL = f"""{_WITH_FACTS}
SELECT season, week, player_id, team, lag(team) OVER {_W} AS prev_team,
       (CASE WHEN row_number() OVER {_W} = 1 OR team IS DISTINCT FROM lag(team) OVER {_W}
             THEN 1 ELSE 0 END)::FLOAT AS team_change
FROM facts
"""

ROLLING_FP3_SQL = f"""{_WITH_FACTS}
SELECT season, week, player_id,
       avg(fantasy_points_ppr) OVER (PARTITION BY player_id ORDER BY season, week
                                     ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_fp3
FROM facts
"""

_STINTS = f"""{_WITH_FACTS},
flagged AS (
  SELECT *, CASE WHEN row_number() OVER {_W} = 1 OR team IS DISTINCT FROM lag(team) OVER {_W}
                 THEN 1 ELSE 0 END AS tc
  FROM facts),
stints AS (
  SELECT *, sum(tc) OVER (PARTITION BY player_id ORDER BY season, week
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stint_no
  FROM flagged)"""

ROLLING_FP3_SAME_TEAM_SQL = f"""{_STINTS},
vals AS (
  SELECT *, list_filter(list(fantasy_points_ppr) OVER (
              PARTITION BY player_id, stint_no ORDER BY season, week
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), lambda x: x IS NOT NULL) AS l
  FROM stints),
state AS (
  SELECT *, list_avg(list_slice(l, greatest(len(l) - 2, 1), len(l))) AS m FROM vals)
SELECT season, week, player_id, lag(m) OVER {_W} AS rolling_fp3_same_team FROM state
"""

TEAM_STINTS_SQL = f"""{_STINTS}
SELECT player_id, stint_no::INT AS stint_no, min(team) AS team,
       arg_min(season, season * 100 + week) AS first_season,
       arg_min(week, season * 100 + week) AS first_week,
       arg_max(season, season * 100 + week) AS last_season,
       arg_max(week, season * 100 + week) AS last_week,
       count(*) AS rows, sum(fantasy_points_ppr) AS points
FROM stints GROUP BY player_id, stint_no
"""

DNP_FLAGS_SQL = f"""{_WITH_FACTS},
d AS (
  SELECT season, week, player_id,
         CASE WHEN row_number() OVER {_W} = 1 OR lag(snap_share) OVER {_W} IS NULL
                   OR lag(snap_share) OVER {_W} = 0 THEN 1 ELSE 0 END AS dnp
  FROM facts)
SELECT season, week, player_id, dnp::FLOAT AS dnp_prev,
       sum(1 - dnp) OVER (PARTITION BY player_id ORDER BY season, week
                          ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DOUBLE AS games_played_last3
FROM d
"""

USAGE_DELTAS_SQL = f"""{_WITH_FACTS}
SELECT season, week, player_id,
       snap_share - lag(snap_share) OVER {_W} AS delta_snap,
       targets - lag(targets) OVER {_W} AS delta_targets,
       rush_attempts - lag(rush_attempts) OVER {_W} AS delta_rush_att
FROM facts
"""

SCHEDULE_LONG_SQL = f"""
WITH g AS (
  SELECT season, week, {_schedule_team('home_team')} AS h, {_schedule_team('away_team')} AS a
  FROM game_schedule),
long AS (
  SELECT season, week, h AS team, a AS opp, true AS home FROM g
  UNION ALL
  SELECT season, week, a AS team, h AS opp, false AS home FROM g)
SELECT season, week, team, opp, home FROM (
  SELECT *, row_number() OVER (PARTITION BY season, week, team
                               ORDER BY home DESC, opp ASC NULLS LAST) AS rn
  FROM long) x
WHERE rn = 1
"""

_WITH_ATTACHED = f"""{_WITH_FACTS},
sched AS ({SCHEDULE_LONG_SQL}),
attached AS (
  SELECT f.*, s.opp, s.home FROM facts f LEFT JOIN sched s
    ON f.season = s.season AND f.week = s.week AND f.team IS NOT DISTINCT FROM s.team)"""

SCHEDULE_ATTACH_SQL = f"""{_WITH_ATTACHED}
SELECT season, week, player_id, team, opp, home FROM attached
"""

DVP_ATTACH_SQL = f"""{_WITH_ATTACHED},
dvp AS (SELECT DISTINCT season, week, team, position, dvp FROM pos_defense)
SELECT a.season, a.week, a.player_id, a.opp, a.position, d.dvp AS opp_dvp
FROM attached a LEFT JOIN dvp d
  ON a.season = d.season AND a.week = d.week AND a.opp = d.team AND a.position = d.position
"""

OPPONENT_STRENGTH_SQL = f"""{_WITH_ATTACHED}
SELECT season, week, opp AS team, position, sum(fantasy_points_ppr) AS points_allowed,
       count(*) AS n_players,
       sum(fantasy_points_ppr) / nullif(count(fantasy_points_ppr), 0) AS avg_allowed
FROM attached WHERE opp IS NOT NULL AND position IS NOT NULL
GROUP BY season, week, opp, position
"""

PLAYERS_DIM_SQL = f"""{_WITH_FACTS}
SELECT player_id, name, coalesce(position, '') AS position, coalesce(team, '') AS team FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season DESC, week ASC) AS rn
  FROM facts WHERE name IS NOT NULL) x
WHERE rn = 1
"""

POSITION_COUNTS_SQL = f"""{_WITH_FACTS}
SELECT position, count(*) AS n FROM facts
WHERE season * 100 + week = {LATEST_PERIOD_SQL} AND position IS NOT NULL
GROUP BY position
"""

WEEKS_WITH_TARGET_SQL = f"""{_WITH_FACTS}
SELECT season, week, count(*) AS rows, count(fantasy_points_ppr) AS with_target
FROM facts WHERE week BETWEEN 1 AND 18
GROUP BY season, week HAVING count(fantasy_points_ppr) > 0
"""

_PERIODS = f"""{_WITH_FACTS},
periods AS (
  SELECT season, week FROM facts WHERE week BETWEEN 1 AND 18
  GROUP BY season, week HAVING count(fantasy_points_ppr) > 0),
ranked AS (
  SELECT season, week, row_number() OVER (ORDER BY season, week) - 1 AS r,
         count(*) OVER () AS n FROM periods),
sized AS (
  SELECT *, CASE WHEN n < 5 THEN greatest(2, n) ELSE 5 END AS k FROM ranked),
folds AS (
  SELECT season, week, least(r // greatest(1, n // k), k - 1)::INT AS fold FROM sized)"""

TIME_FOLDS_SQL = f"""{_PERIODS}
SELECT season, week, fold FROM folds
"""

_BASELINE_OOF = f"""{_PERIODS},
roll AS (
  SELECT season, week, player_id, fantasy_points_ppr AS y,
         avg(fantasy_points_ppr) OVER (PARTITION BY player_id ORDER BY season, week
                                       ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_fp3
  FROM facts),
rows_ AS (
  SELECT r.season, r.week, r.player_id, r.y, coalesce(r.rolling_fp3, 0.0) AS p50, f.fold
  FROM roll r JOIN folds f ON r.season = f.season AND r.week = f.week
  WHERE r.y IS NOT NULL AND r.week BETWEEN 1 AND 18),
sizes AS (SELECT fold, count(*) AS n_val FROM rows_ GROUP BY fold),
usable AS (SELECT fold FROM sizes WHERE (SELECT sum(n_val) FROM sizes) - n_val > 0),
oof AS (SELECT r.* FROM rows_ r JOIN usable u ON r.fold = u.fold)"""

BASELINE_FOLD_METRICS_SQL = f"""{_BASELINE_OOF}
SELECT fold, count(*) AS n_val, avg(abs(y - p50)) AS mae FROM oof GROUP BY fold
"""

CONFORMAL_RADIUS_BASELINE_SQL = f"""{_BASELINE_OOF}
SELECT count(*) AS n, quantile_cont(abs(y - p50), 0.85) AS q_alpha FROM oof
"""

SELECT_MODEL_SQL = """
SELECT coalesce(max(model_id) FILTER (WHERE is_prod), max(model_id)) AS model_id,
       CASE WHEN max(model_id) FILTER (WHERE is_prod) IS NOT NULL THEN 'prod' ELSE 'latest' END AS source
FROM model_registry
HAVING max(model_id) IS NOT NULL
"""

_CACHE = """cache AS (
  SELECT DISTINCT pk, sk, p50, lo, hi, valid_until,
         try_cast(regexp_extract(pk, '^season#(-?\\d+)#week#(-?\\d+)$', 1) AS INT) AS season,
         try_cast(regexp_extract(pk, '^season#(-?\\d+)#week#(-?\\d+)$', 2) AS INT) AS week,
         replace(sk, 'player#', '') AS player_id
  FROM pred_cache)"""

PROMOTE_REGISTRY_SQL = f"""WITH {_CACHE},
latest_week AS (SELECT max(season * 100 + week) AS p FROM cache WHERE season IS NOT NULL),
latest AS (SELECT max(model_id) AS id FROM model_registry)
SELECT model_id, label, (model_id = (SELECT id FROM latest)) AS is_prod,
       CASE WHEN model_id = (SELECT id FROM latest) THEN (SELECT p // 100 FROM latest_week)
            ELSE prod_season END::INT AS prod_season,
       CASE WHEN model_id = (SELECT id FROM latest) THEN (SELECT p % 100 FROM latest_week)
            ELSE prod_week END::INT AS prod_week
FROM model_registry
"""

_JOINED = f"""{_WITH_FACTS}, {_CACHE},
joined AS (
  SELECT c.season, c.week, c.player_id, c.p50, c.lo, c.hi, f.position,
         f.fantasy_points_ppr AS y
  FROM cache c JOIN facts f
    ON c.season = f.season AND c.week = f.week AND c.player_id = f.player_id
  WHERE f.fantasy_points_ppr IS NOT NULL)"""

VALIDATE_ALL_WEEKS_SQL = f"""{_JOINED}
SELECT season, week, count(*) AS n, avg(abs(y - p50)) AS mae,
       avg(greatest(0.1 * (y - p50), -0.9 * (y - p50))) AS pinball_10,
       avg(greatest(0.5 * (y - p50), -0.5 * (y - p50))) AS pinball_50,
       avg(greatest(0.9 * (y - p50), -0.1 * (y - p50))) AS pinball_90,
       avg(CASE WHEN y >= lo AND y <= hi THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(CASE WHEN y >= lo AND y <= hi THEN 1.0 ELSE 0.0 END) BETWEEN 0.82 AND 0.88 AS promote
FROM joined GROUP BY season, week
"""

COVERAGE_BY_POSITION_SQL = f"""{_JOINED}
SELECT season, position, count(*) AS n,
       avg(CASE WHEN y >= lo AND y <= hi THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(abs(y - p50)) AS mae
FROM joined GROUP BY season, position
"""

ODDS_IMPLIED_SQL = """
SELECT season, week, game_id, team, moneyline,
       CASE WHEN moneyline IS NULL THEN NULL
            WHEN moneyline > 0 THEN 100.0 / (moneyline + 100.0)
            ELSE -moneyline / (-moneyline + 100.0) END AS implied_win_prob
FROM (
  SELECT *, row_number() OVER (PARTITION BY season, week, game_id, team
                               ORDER BY updated_at DESC, opp DESC NULLS LAST,
                                        spread DESC NULLS LAST, moneyline DESC NULLS LAST,
                                        total DESC NULLS LAST) AS rn
  FROM odds_lines) x
WHERE rn = 1
"""

RAW_KEY_DUPLICATES_SQL = """
SELECT season, week, player_id, count(*) AS n_rows,
       count(DISTINCT (coalesce(fantasy_points_ppr::VARCHAR, 'null'), loaded_at)) AS n_versions
FROM player_weeks WHERE player_id IS NOT NULL
GROUP BY season, week, player_id HAVING count(*) > 1
"""

NORMALIZE_TEAM_CODES_SQL = f"""
WITH raw AS (
  SELECT recent_team AS raw FROM player_weeks
  UNION SELECT home_team FROM game_schedule
  UNION SELECT away_team FROM game_schedule
  UNION SELECT json_extract_string(payload, '$.team') FROM ext_player_master)
SELECT raw, {_feed_team('raw')} AS team_a, {_master_team('raw')} AS team_b FROM raw
"""

WEEK_RANGE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, season, week, count(*) AS n FROM {t} "
    f"WHERE week IS NULL OR week NOT BETWEEN 1 AND 23 GROUP BY season, week"
    for t in ["player_weeks", "game_schedule", "pos_defense", "odds_lines"])

NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null "
    f"FROM {t}"
    for t, cols in [("player_weeks", ["player_id", "player_name", "position"]),
                    ("game_schedule", ["season", "week", "home_team", "away_team"]),
                    ("odds_lines", ["season", "week", "game_id", "team", "opp"])]
    for c in cols)

_FEATURE_STATS = ", ".join(f"f.{c}" for c in _STATS)

_FEATURES = f"""{_STINTS},
sched AS ({SCHEDULE_LONG_SQL}),
dvp AS (SELECT DISTINCT season, week, team, position, dvp FROM pos_defense),
vals AS (
  SELECT *, list_filter(list(fantasy_points_ppr) OVER (
              PARTITION BY player_id, stint_no ORDER BY season, week
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), lambda x: x IS NOT NULL) AS l
  FROM stints),
eng AS (
  SELECT *,
         list_avg(list_slice(l, greatest(len(l) - 2, 1), len(l))) AS m,
         avg(fantasy_points_ppr) OVER (PARTITION BY player_id ORDER BY season, week
                                       ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_fp3,
         CASE WHEN row_number() OVER {_W} = 1 OR lag(snap_share) OVER {_W} IS NULL
                   OR lag(snap_share) OVER {_W} = 0 THEN 1 ELSE 0 END AS dnp,
         snap_share - lag(snap_share) OVER {_W} AS delta_snap,
         targets - lag(targets) OVER {_W} AS delta_targets,
         rush_attempts - lag(rush_attempts) OVER {_W} AS delta_rush_att,
         lag(snap_share) OVER {_W} - lag(snap_share, 2) OVER {_W} AS safe_delta_snap,
         lag(targets) OVER {_W} - lag(targets, 2) OVER {_W} AS safe_delta_targets,
         lag(rush_attempts) OVER {_W} - lag(rush_attempts, 2) OVER {_W} AS safe_delta_rush_att
  FROM vals),
eng2 AS (
  SELECT *, lag(m) OVER {_W} AS rolling_fp3_same_team,
         sum(1 - dnp) OVER (PARTITION BY player_id ORDER BY season, week
                            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DOUBLE AS games_played_last3
  FROM eng),
feats AS (
  SELECT f.season, f.week, f.player_id, f.team, f.position, s.opp,
         (CASE WHEN s.home THEN 1.0 WHEN NOT s.home THEN 0.0 END)::FLOAT AS home,
         f.tc::FLOAT AS team_change, f.dnp::FLOAT AS dnp_prev, d.dvp AS opp_dvp, f.rolling_fp3,
         f.rolling_fp3_same_team, f.games_played_last3, f.delta_snap, f.delta_targets,
         f.delta_rush_att, f.safe_delta_snap, f.safe_delta_targets, f.safe_delta_rush_att,
         {_FEATURE_STATS}, f.fantasy_points_ppr
  FROM eng2 f
  LEFT JOIN sched s ON f.season = s.season AND f.week = s.week AND f.team IS NOT DISTINCT FROM s.team
  LEFT JOIN dvp d ON f.season = d.season AND f.week = d.week AND s.opp = d.team
                 AND f.position = d.position)"""

_FEATURE_SELECT = ("season, week, player_id, team, position, opp, home, team_change, dnp_prev, "
                   "opp_dvp, rolling_fp3, rolling_fp3_same_team, games_played_last3, delta_snap, "
                   "delta_targets, delta_rush_att, " + ", ".join(_STATS) + ", fantasy_points_ppr")

FEATURES_HISTORY_SQL = f"""{_FEATURES}
SELECT {_FEATURE_SELECT} FROM feats
"""

BUILD_FEATURES_SQL = f"""{_FEATURES}
SELECT {_FEATURE_SELECT} FROM feats WHERE season * 100 + week = {LATEST_PERIOD_SQL}
"""

LEAK_SAFE_FEATURES_SQL = f"""{_FEATURES}
SELECT season, week, player_id, team, position, opp, home, team_change, dnp_prev, opp_dvp,
       rolling_fp3, rolling_fp3_same_team, games_played_last3, safe_delta_snap AS delta_snap,
       safe_delta_targets AS delta_targets, safe_delta_rush_att AS delta_rush_att,
       fantasy_points_ppr
FROM feats
"""

# Model inputs in design-matrix order (the feed has no pass_attempts).
_DESIGN_FEATURES = ["opp_dvp", "team_change", "rolling_fp3", "rolling_fp3_same_team",
                    "games_played_last3", "dnp_prev", "delta_snap", "delta_targets",
                    "delta_rush_att", "home", "attempts", "completions", "passing_yards",
                    "passing_tds", "interceptions", "rush_attempts", "rushing_yards",
                    "rushing_tds", "targets", "receptions", "receiving_yards", "receiving_tds",
                    "snap_share", "route_participation", "air_yards"]

DESIGN_MATRIX_SQL = f"""{_FEATURES}
SELECT season, week, player_id, fantasy_points_ppr AS y,
       {", ".join(f"coalesce({c}::DOUBLE, 0.0) AS {c}" for c in _DESIGN_FEATURES)}
FROM feats WHERE week BETWEEN 1 AND 18 AND fantasy_points_ppr IS NOT NULL
"""

BACKTEST_ROLLING_ORIGIN_SQL = f"""{_FEATURES},
design AS (
  SELECT season, week, abs(fantasy_points_ppr - coalesce(rolling_fp3, 0.0)) AS r
  FROM feats WHERE week BETWEEN 1 AND 18 AND fantasy_points_ppr IS NOT NULL),
periods AS (SELECT DISTINCT season, week FROM design),
radius AS (
  SELECT p.season, p.week, count(*) AS n_train, quantile_cont(d.r, 0.85) AS q_alpha
  FROM periods p JOIN design d ON d.season * 100 + d.week < p.season * 100 + p.week
  GROUP BY p.season, p.week)
SELECT d.season, d.week, any_value(q.n_train) AS n_train, count(*) AS n,
       any_value(q.q_alpha) AS q_alpha, avg(d.r) AS mae,
       avg(CASE WHEN d.r <= q.q_alpha THEN 1.0 ELSE 0.0 END) AS coverage
FROM design d JOIN radius q ON d.season = q.season AND d.week = q.week
GROUP BY d.season, d.week
"""

VALIDATE_PROMOTE_SQL = f"""{_JOINED},
latest AS (SELECT max(season * 100 + week) AS p FROM cache WHERE season IS NOT NULL)
SELECT season, week, count(*) AS n, avg(abs(y - p50)) AS mae,
       avg(greatest(0.1 * (y - p50), -0.9 * (y - p50))) AS pinball_10,
       avg(greatest(0.5 * (y - p50), -0.5 * (y - p50))) AS pinball_50,
       avg(greatest(0.9 * (y - p50), -0.1 * (y - p50))) AS pinball_90,
       avg(CASE WHEN y >= lo AND y <= hi THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(CASE WHEN y >= lo AND y <= hi THEN 1.0 ELSE 0.0 END) BETWEEN 0.82 AND 0.88 AS promote
FROM joined WHERE season * 100 + week = (SELECT p FROM latest)
GROUP BY season, week
"""

ODDS_CURRENT_SQL = """
SELECT season, week, game_id, team, opp, spread, moneyline, total, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY season, week, game_id, team
                               ORDER BY updated_at DESC, opp DESC NULLS LAST,
                                        spread DESC NULLS LAST, moneyline DESC NULLS LAST,
                                        total DESC NULLS LAST) AS rn
  FROM odds_lines) x
WHERE rn = 1
"""

_MASTER = f"""master AS (
  SELECT ext_id,
         {_strip("coalesce(nullif(json_extract_string(payload, '$.full_name'), ''), "
                 "nullif(json_extract_string(payload, '$.search_full_name'), ''), "
                 "nullif(json_extract_string(payload, '$.first_name'), ''))")} AS name,
         {_strip("json_extract_string(payload, '$.position')")} AS position,
         {_master_team("json_extract_string(payload, '$.team')")} AS team
  FROM ext_player_master
  WHERE coalesce(nullif(json_extract_string(payload, '$.full_name'), ''),
                 nullif(json_extract_string(payload, '$.search_full_name'), ''),
                 nullif(json_extract_string(payload, '$.first_name'), '')) IS NOT NULL
    AND nullif(json_extract_string(payload, '$.position'), '') IS NOT NULL)"""

EXT_MASTER_PARSE_SQL = f"""WITH {_MASTER}
SELECT ext_id, name, position, team FROM master
"""

_MATCHES = f"""{_WITH_FACTS}, {_MASTER},
ours AS ({PLAYERS_DIM_SQL.split(_WITH_FACTS, 1)[1]}),
t1 AS (SELECT o.player_id, m.ext_id, o.name, o.position FROM ours o JOIN master m
         ON o.name = m.name AND o.position = m.position AND o.team IS NOT DISTINCT FROM m.team),
t2 AS (SELECT o.player_id, m.ext_id FROM ours o JOIN master m
         ON o.name = m.name AND o.position = m.position
       WHERE (o.name, o.position) NOT IN (SELECT (name, position) FROM t1)
         AND NOT (o.team IS NOT DISTINCT FROM m.team)),
matches AS (
  SELECT player_id, ext_id, min(tier)::INT AS tier FROM (
    SELECT player_id, ext_id, 1 AS tier FROM t1 UNION ALL SELECT player_id, ext_id, 2 FROM t2) u
  GROUP BY player_id, ext_id)"""

MATCH_IDENTITIES_SQL = f"""{_MATCHES}
SELECT player_id, ext_id, tier FROM matches
"""

PLAYERS_EXT_LINK_SQL = f"""{_MATCHES},
best AS (
  SELECT player_id, min(ext_id) AS ext_id, min(tier) AS tier, count(*)::INT AS n_candidates
  FROM (SELECT *, min(tier) OVER (PARTITION BY player_id) AS b FROM matches) x
  WHERE tier = b GROUP BY player_id)
SELECT o.player_id, o.name, o.position, o.team, b.ext_id, b.tier::INT AS tier,
       coalesce(b.n_candidates, 0)::INT AS n_candidates
FROM ours o LEFT JOIN best b ON o.player_id = b.player_id
"""

_ROSTERS = """rosters AS (
  SELECT league_id, season, roster_id, owner_id, starters, players, taxi, reserve, settings FROM (
    SELECT s.league_id, s.season,
           json_extract(e, '$.roster_id')::INT AS roster_id,
           json_extract_string(e, '$.owner_id') AS owner_id,
           json_extract_string(e, '$.starters[*]') AS starters,
           json_extract_string(e, '$.players[*]') AS players,
           json_extract_string(e, '$.taxi[*]') AS taxi,
           json_extract_string(e, '$.reserve[*]') AS reserve,
           coalesce(CASE WHEN json_type(e, '$.settings') = 'OBJECT'
                         THEN json_extract(e, '$.settings')::VARCHAR END, '{}') AS settings,
           row_number() OVER (PARTITION BY s.league_id, s.season, json_extract(e, '$.roster_id')::INT
                              ORDER BY s.fetched_at DESC, s.snapshot_id DESC) AS rn
    FROM (SELECT *, unnest(json_extract(body, '$[*]')) AS e FROM league_snapshots
          WHERE endpoint = 'rosters' AND json_valid(body) AND json_type(body) = 'ARRAY') s) x
  WHERE rn = 1)"""

LEAGUE_ROSTERS_FLAT_SQL = f"""WITH {_ROSTERS}
SELECT * FROM rosters
"""

_SLOTS = """
  SELECT * FROM (
    SELECT league_id, season, roster_id, 'starters' AS slot, unnest(list_distinct(starters)) AS player_id, owner_id FROM rosters
    UNION ALL SELECT league_id, season, roster_id, 'players', unnest(list_distinct(players)), owner_id FROM rosters
    UNION ALL SELECT league_id, season, roster_id, 'taxi', unnest(list_distinct(taxi)), owner_id FROM rosters
    UNION ALL SELECT league_id, season, roster_id, 'reserve', unnest(list_distinct(reserve)), owner_id FROM rosters) u
  WHERE player_id <> '0'"""

ROSTER_SLOTS_LONG_SQL = f"""WITH {_ROSTERS}
{_SLOTS}
"""

ROSTER_OWNERSHIP_SQL = f"""WITH {_ROSTERS},
leagues AS (SELECT season, count(DISTINCT league_id) AS n FROM rosters GROUP BY season),
owned AS (
  SELECT season, player_id, count(DISTINCT league_id) AS n_leagues FROM (
    SELECT season, league_id, unnest(players) AS player_id FROM rosters) x
  WHERE player_id <> '0' GROUP BY season, player_id)
SELECT o.season, o.player_id, o.n_leagues, o.n_leagues / l.n AS rate
FROM owned o JOIN leagues l ON o.season = l.season
"""

MATCHUPS_FLAT_SQL = """
SELECT league_id, season, week, matchup_id, roster_id, points, starters, players FROM (
  SELECT s.league_id, s.season, s.week,
         json_extract(e, '$.matchup_id')::INT AS matchup_id,
         json_extract(e, '$.roster_id')::INT AS roster_id,
         json_extract(e, '$.points')::DOUBLE AS points,
         json_extract_string(e, '$.starters[*]') AS starters,
         json_extract_string(e, '$.players[*]') AS players,
         row_number() OVER (PARTITION BY s.league_id, s.season, s.week,
                                         json_extract(e, '$.matchup_id')::INT,
                                         json_extract(e, '$.roster_id')::INT
                            ORDER BY s.fetched_at DESC, s.snapshot_id DESC) AS rn
  FROM (SELECT *, unnest(json_extract(body, '$[*]')) AS e FROM league_snapshots
        WHERE endpoint = 'matchups' AND json_valid(body) AND json_type(body) = 'ARRAY') s) x
WHERE rn = 1
"""

TRANSACTION_TS_COLLISIONS_SQL = """
WITH tx AS (
  SELECT league_id, tx_id, ts FROM (
    SELECT s.league_id, json_extract_string(e, '$.transaction_id') AS tx_id,
           make_timestamp(coalesce(nullif(json_extract(e, '$.status_updated')::BIGINT, 0),
                                   json_extract(e, '$.created')::BIGINT) * 1000) AS ts,
           row_number() OVER (PARTITION BY s.league_id, json_extract_string(e, '$.transaction_id')
                              ORDER BY s.fetched_at DESC, s.snapshot_id DESC) AS rn
    FROM (SELECT *, unnest(json_extract(body, '$[*]')) AS e FROM league_snapshots
          WHERE endpoint = 'transactions' AND json_valid(body) AND json_type(body) = 'ARRAY') s) x
  WHERE rn = 1)
SELECT league_id, ts, count(DISTINCT tx_id) AS n_tx FROM tx
GROUP BY league_id, ts HAVING count(DISTINCT tx_id) > 1
"""

_KICKOFF = """(SELECT min(kickoff) FROM game_schedule
               WHERE season * 100 + week = {period})"""

SCORE_BASELINE_INTERVAL_SQL = f"""{_FEATURES},
target AS (SELECT {LATEST_PERIOD_SQL} AS p),
rows_ AS (
  SELECT season, week, player_id, coalesce(rolling_fp3, 0.0) AS p50 FROM feats
  WHERE season * 100 + week = (SELECT p FROM target))
SELECT 'season#' || season || '#week#' || week AS pk, 'player#' || player_id AS sk, p50,
       p50 - 4.0 AS lo, p50 + 4.0 AS hi,
       {_KICKOFF.format(period="(SELECT p FROM target)")} + INTERVAL 6 HOURS AS valid_until
FROM rows_
"""

PRED_CACHE_UPSERT_SQL = f"""WITH batch AS ({SCORE_BASELINE_INTERVAL_SQL}),
cache AS (SELECT DISTINCT pk, sk, p50, lo, hi, valid_until FROM pred_cache)
SELECT * FROM cache c WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.pk = c.pk AND b.sk = c.sk)
UNION ALL
SELECT pk, sk, p50, lo, hi, valid_until FROM batch
"""

TTL_ACTIVE_PREDICTIONS_SQL = f"""WITH {_CACHE},
latest AS (SELECT max(season * 100 + week) AS p FROM cache WHERE season IS NOT NULL)
SELECT pk, sk, p50, lo, hi, valid_until FROM cache
WHERE valid_until > {_KICKOFF.format(period="(SELECT p FROM latest)")}
"""

_REFS = f"""{_WITH_FACTS}, {_ROSTERS},
dim AS ({PLAYERS_DIM_SQL.split(_WITH_FACTS, 1)[1]}),
refs AS (
  SELECT 'rosters' AS source, player_id FROM (
    SELECT unnest(list_concat(starters, players, taxi, reserve)) AS player_id FROM rosters) x
  WHERE player_id <> '0'
  UNION ALL
  SELECT 'pred_cache', replace(sk, 'player#', '') FROM pred_cache)"""

FK_ORPHANS_SQL = f"""{_REFS}
SELECT source, player_id, count(*) AS n FROM refs
WHERE player_id NOT IN (SELECT player_id FROM dim)
GROUP BY source, player_id
"""

FK_CASCADE_DELETE_SQL = f"""{_WITH_FACTS}, {_ROSTERS},
last AS (SELECT player_id, max(season) AS s FROM facts GROUP BY player_id),
doomed AS (SELECT player_id FROM last WHERE s < (SELECT max(season) FROM facts) - 2),
slots AS ({_SLOTS})
SELECT 'rosters' AS kind,
       league_id || '|' || season || '|' || roster_id || '|' || slot || '|' || player_id AS key
FROM slots WHERE player_id NOT IN (SELECT player_id FROM doomed)
UNION ALL
SELECT 'pred_cache', pk || '|' || sk FROM pred_cache
WHERE replace(sk, 'player#', '') NOT IN (SELECT player_id FROM doomed)
"""

LEAGUE_USERS_FLAT_SQL = """
SELECT league_id, user_id, display_name, team_name, is_owner FROM (
  SELECT s.league_id, json_extract_string(e, '$.user_id') AS user_id,
         json_extract_string(e, '$.display_name') AS display_name,
         json_extract_string(e, '$.metadata.team_name') AS team_name,
         json_extract(e, '$.is_owner')::BOOLEAN AS is_owner,
         row_number() OVER (PARTITION BY s.league_id, json_extract_string(e, '$.user_id')
                            ORDER BY s.fetched_at DESC, s.snapshot_id DESC) AS rn
  FROM (SELECT *, unnest(json_extract(body, '$[*]')) AS e FROM league_snapshots
        WHERE endpoint = 'users' AND json_valid(body) AND json_type(body) = 'ARRAY') s) x
WHERE rn = 1
"""

RAW_SNAPSHOT_STORE_SQL = """
SELECT league_id, season, week, endpoint, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY league_id, season, week, endpoint
                               ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
  FROM league_snapshots) x
WHERE rn = 1
"""

TRANSACTIONS_FLAT_SQL = """
SELECT league_id, tx_id, week, type, status, ts, payload FROM (
  SELECT s.league_id, json_extract_string(e, '$.transaction_id') AS tx_id, s.week,
         json_extract_string(e, '$.type') AS type, json_extract_string(e, '$.status') AS status,
         make_timestamp(coalesce(nullif(json_extract(e, '$.status_updated')::BIGINT, 0),
                                 json_extract(e, '$.created')::BIGINT) * 1000) AS ts,
         e::VARCHAR AS payload,
         row_number() OVER (PARTITION BY s.league_id, json_extract_string(e, '$.transaction_id')
                            ORDER BY s.fetched_at DESC, s.snapshot_id DESC) AS rn
  FROM (SELECT *, unnest(json_extract(body, '$[*]')) AS e FROM league_snapshots
        WHERE endpoint = 'transactions' AND json_valid(body) AND json_type(body) = 'ARRAY') s) x
WHERE rn = 1
"""

BACKFILL_HISTORY_SQL = f"""WITH sched AS ({SCHEDULE_LONG_SQL}),
weekly AS (
  SELECT season, count(*) AS weekly,
         count(DISTINCT CASE WHEN player_name IS NOT NULL THEN player_id END) AS players
  FROM player_weeks GROUP BY season),
s AS (SELECT season, count(*) AS schedule FROM sched GROUP BY season)
SELECT w.season, w.weekly, w.players, coalesce(s.schedule, 0) AS schedule
FROM weekly w LEFT JOIN s ON w.season = s.season
"""

LINE_MOVEMENT_SQL = """
WITH lines AS (SELECT DISTINCT season, week, game_id, team, opp, spread, moneyline, total, updated_at
               FROM odds_lines),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season, week, game_id, team
                               ORDER BY updated_at, spread NULLS FIRST, moneyline NULLS FIRST) AS f,
            row_number() OVER (PARTITION BY season, week, game_id, team
                               ORDER BY updated_at DESC, spread DESC NULLS LAST,
                                        moneyline DESC NULLS LAST) AS l
  FROM lines)
SELECT season, week, game_id, team,
       max(spread) FILTER (WHERE f = 1) AS open_spread, max(spread) FILTER (WHERE l = 1) AS spread,
       max(moneyline) FILTER (WHERE f = 1) AS open_moneyline,
       max(moneyline) FILTER (WHERE l = 1) AS moneyline, count(*) AS n_updates,
       max(spread) FILTER (WHERE l = 1) - max(spread) FILTER (WHERE f = 1) AS spread_move
FROM ranked GROUP BY season, week, game_id, team
"""

_RESULTS = f"""WITH m AS ({MATCHUPS_FLAT_SQL}),
pairs AS (
  SELECT league_id, season, week, matchup_id, count(*) AS n, sum(points) AS total
  FROM m WHERE matchup_id IS NOT NULL GROUP BY league_id, season, week, matchup_id),
results AS (
  SELECT m.league_id, m.season, m.week, m.matchup_id, m.roster_id, m.points,
         p.total - m.points AS opp_points,
         CASE WHEN m.points > p.total - m.points THEN 'W'
              WHEN m.points < p.total - m.points THEN 'L'
              WHEN m.points = p.total - m.points THEN 'T' END AS outcome
  FROM m JOIN pairs p ON m.league_id = p.league_id AND m.season = p.season AND m.week = p.week
                     AND m.matchup_id = p.matchup_id
  WHERE p.n = 2)"""

MATCHUP_RESULTS_SQL = f"""{_RESULTS}
SELECT * FROM results
"""

LEAGUE_STANDINGS_SQL = f"""{_RESULTS}
SELECT league_id, season, roster_id, count(*) FILTER (WHERE outcome = 'W') AS wins,
       count(*) FILTER (WHERE outcome = 'L') AS losses,
       count(*) FILTER (WHERE outcome = 'T') AS ties,
       sum(points) AS points_for, sum(opp_points) AS points_against
FROM results GROUP BY league_id, season, roster_id
"""

_LATEST_CACHED = f"""{_WITH_FACTS}, {_CACHE}, {_ROSTERS},
dim AS ({PLAYERS_DIM_SQL.split(_WITH_FACTS, 1)[1]}),
target AS (SELECT max(season * 100 + week) AS p FROM cache WHERE season IS NOT NULL),
tkey AS (SELECT 'season#' || (p // 100) || '#week#' || (p % 100) AS pk, p // 100 AS s, p % 100 AS w
         FROM target)"""

WAIVER_EVOR_SQL = f"""{_LATEST_CACHED},
preds AS (SELECT player_id, max(p50) AS p50 FROM cache
          WHERE pk = (SELECT pk FROM tkey) GROUP BY player_id),
season_rosters AS (SELECT * FROM rosters WHERE season = (SELECT s FROM tkey)),
leagues AS (SELECT DISTINCT league_id FROM season_rosters),
owned AS (SELECT DISTINCT league_id, player_id FROM (
            SELECT league_id, unnest(players) AS player_id FROM season_rosters) x
          WHERE player_id <> '0'),
free AS (
  SELECT l.league_id, p.player_id, d.position, p.p50
  FROM leagues l CROSS JOIN preds p LEFT JOIN dim d ON p.player_id = d.player_id
  WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.league_id = l.league_id
                                            AND o.player_id = p.player_id))
SELECT league_id, player_id, position, p50,
       p50 - nth_value(p50, 3) OVER (PARTITION BY league_id, position ORDER BY p50 DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS evor
FROM free
"""

WEEK_VIEW_SQL = f"""{_LATEST_CACHED},
sched AS ({SCHEDULE_LONG_SQL}),
as_of AS (SELECT min(kickoff) AS t FROM game_schedule
          WHERE season = (SELECT s FROM tkey) AND week = (SELECT w FROM tkey)),
members AS (
  SELECT league_id, roster_id, owner_id, player_id, list_contains(starters, player_id) AS starter
  FROM (SELECT league_id, roster_id, owner_id, starters, unnest(list_distinct(players)) AS player_id
        FROM rosters WHERE season = (SELECT s FROM tkey)) x
  WHERE player_id <> '0'),
preds AS (SELECT sk, p50, lo, hi FROM cache
          WHERE pk = (SELECT pk FROM tkey) AND valid_until > (SELECT t FROM as_of))
SELECT m.league_id, m.roster_id, m.owner_id, m.player_id, m.starter, d.name, d.position, d.team,
       s.opp, s.home, p.p50, p.lo, p.hi
FROM members m
LEFT JOIN dim d ON m.player_id = d.player_id
LEFT JOIN sched s ON s.season = (SELECT s FROM tkey) AND s.week = (SELECT w FROM tkey)
                 AND s.team = d.team
LEFT JOIN preds p ON p.sk = 'player#' || m.player_id
"""

LEAGUES_FLAT_SQL = """
SELECT league_id, season, name, total_rosters, scoring_settings, roster_settings FROM (
  SELECT league_id, season, json_extract_string(body, '$.name') AS name,
         json_extract(body, '$.total_rosters')::INT AS total_rosters,
         CASE WHEN json_type(body, '$.scoring_settings') = 'OBJECT'
              THEN json_extract(body, '$.scoring_settings')::MAP(VARCHAR, DOUBLE) END AS scoring_settings,
         CASE WHEN json_type(body, '$.roster_settings') = 'OBJECT'
              THEN json_extract(body, '$.roster_settings')::MAP(VARCHAR, DOUBLE) END AS roster_settings,
         row_number() OVER (PARTITION BY league_id, season
                            ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
  FROM league_snapshots
  WHERE endpoint = 'league' AND json_valid(body) AND json_type(body) = 'OBJECT') x
WHERE rn = 1
"""

REINDEX_TO_MODEL_FEATURES_SQL = f"""{_FEATURES}
SELECT season, week, player_id, rolling_fp3::DOUBLE AS rolling_fp3, dnp_prev::DOUBLE AS dnp_prev,
       home::DOUBLE AS home
FROM feats WHERE season * 100 + week = {LATEST_PERIOD_SQL}
"""

WAIVER_TARGETS_SQL = f"""{_LATEST_CACHED},
preds AS (SELECT c.season, c.week, c.player_id, d.position, max(c.p50) AS p50
          FROM cache c JOIN dim d ON c.player_id = d.player_id
          WHERE c.season IS NOT NULL AND c.p50 IS NOT NULL GROUP BY ALL),
owned AS (SELECT DISTINCT league_id, season, player_id FROM (
            SELECT league_id, season, unnest(players) AS player_id FROM rosters) x),
depth AS (SELECT o.league_id, o.season, d.position, count(*) AS n
          FROM owned o JOIN dim d ON o.player_id = d.player_id GROUP BY ALL),
levels AS (
  SELECT d.league_id, d.season, p.week, d.position,
         coalesce(min(p.p50) FILTER (p.place = d.n), min(p.p50)) AS replacement
  FROM depth d JOIN (SELECT *, row_number() OVER (PARTITION BY season, week, position
                                                  ORDER BY p50 DESC) AS place FROM preds) p
    ON d.season = p.season AND d.position = p.position
  GROUP BY ALL)
SELECT l.league_id, l.season, l.week, p.player_id, l.position, p.p50, l.replacement,
       p.p50 - l.replacement AS evor
FROM levels l JOIN preds p
  ON l.season = p.season AND l.week = p.week AND l.position = p.position AND p.p50 > l.replacement
WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.league_id = l.league_id AND o.season = l.season
                                          AND o.player_id = p.player_id)
"""

TRADE_OUTCOMES_SQL = f"""{_WITH_FACTS},
done AS (
  SELECT * FROM (
    SELECT s.league_id, s.season, s.week, e, json_extract_string(e, '$.transaction_id') AS tx_id,
           row_number() OVER (PARTITION BY s.league_id, json_extract_string(e, '$.transaction_id')
                              ORDER BY s.fetched_at DESC, s.snapshot_id DESC) AS rn
    FROM (SELECT *, unnest(json_extract(body, '$[*]')) AS e FROM league_snapshots
          WHERE endpoint = 'transactions' AND json_valid(body) AND json_type(body) = 'ARRAY') s) x
  WHERE rn = 1 AND json_extract_string(e, '$.status') = 'complete'),
sides AS (
  SELECT *, unnest([{{'added': true, 'm': json_extract(e, '$.adds')}},
                    {{'added': false, 'm': json_extract(e, '$.drops')}}]) AS side FROM done),
players AS (SELECT *, unnest(json_keys(side.m)) AS player_id FROM sides
            WHERE json_type(side.m) = 'OBJECT'),
moved AS (SELECT league_id, tx_id, season, week, json_extract_string(e, '$.type') AS type,
                 side.added AS added, player_id,
                 json_extract(side.m, '$."' || player_id || '"')::INT AS roster_id
          FROM players WHERE player_id <> '0'),
scored AS (
  SELECT m.*, (SELECT coalesce(sum(f.fantasy_points_ppr), 0) FROM facts f
               WHERE f.season = m.season AND f.week >= m.week AND f.player_id = m.player_id) AS pts
  FROM moved m)
SELECT league_id, tx_id, roster_id, season, week, type,
       count(*) FILTER (added) AS n_added, count(*) FILTER (NOT added) AS n_dropped,
       coalesce(sum(pts) FILTER (added), 0) AS added_points,
       coalesce(sum(pts) FILTER (NOT added), 0) AS dropped_points
FROM scored GROUP BY ALL
"""

REFRESH_WEEK_SQL = """WITH odds AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY season, week, game_id, team
      ORDER BY updated_at DESC, moneyline DESC NULLS LAST, spread DESC NULLS LAST,
               total DESC NULLS LAST, opp DESC NULLS LAST) AS rn
    FROM odds_lines WHERE week BETWEEN 1 AND 23) x
  WHERE rn = 1),
rated AS (
  SELECT season, week, team, max(dvp) FILTER (position = 'QB') AS qb,
         max(dvp) FILTER (position = 'RB') AS rb, max(dvp) FILTER (position = 'WR') AS wr,
         max(dvp) FILTER (position = 'TE') AS te
  FROM pos_defense WHERE week BETWEEN 1 AND 23 GROUP BY ALL)
SELECT o.season, o.week, game_id, o.team, opp, spread, moneyline, total, updated_at,
       CASE WHEN moneyline > 0 THEN 100.0 / (moneyline + 100.0)
            ELSE -moneyline / (-moneyline + 100.0) END AS implied_win_prob,
       qb AS opp_dvp_qb, rb AS opp_dvp_rb, wr AS opp_dvp_wr, te AS opp_dvp_te
FROM odds o LEFT JOIN rated r ON r.season = o.season AND r.week = o.week AND r.team = o.opp
"""

RATE_DEFENSES_SQL = f"""
WITH allowed AS ({OPPONENT_STRENGTH_SQL}), games AS ({SCHEDULE_LONG_SQL})
SELECT g.season, g.week, g.team, a.position, avg(a.points_allowed) AS dvp, count(*) AS n_weeks
FROM games g JOIN allowed a ON a.season = g.season AND a.team = g.team AND a.week < g.week
WHERE g.team <> '' AND a.avg_allowed IS NOT NULL
GROUP BY g.season, g.week, g.team, a.position
"""

RESCORE_MATCHUPS_SQL = f"""
WITH facts AS ({CONFORMED_FACTS_SQL}), matchups AS ({MATCHUPS_FLAT_SQL}), leagues AS ({LEAGUES_FLAT_SQL}),
rosters AS (SELECT *, row_number() OVER () AS row FROM matchups),
starting AS (SELECT DISTINCT row, league_id, season, week, unnest(starters) AS player_id FROM rosters),
scored AS (
  SELECT s.row, count(*) AS n_scored,
         sum({" + ".join(f"coalesce(l.scoring_settings['{k}'], 0) * coalesce(f.{v}, 0)" for k, v in {
             "rec": "receptions", "rec_yd": "receiving_yards", "rec_td": "receiving_tds",
             "rush_yd": "rushing_yards", "rush_td": "rushing_tds", "pass_yd": "passing_yards",
             "pass_td": "passing_tds", "pass_int": "interceptions"}.items())}) AS points
  FROM starting s JOIN facts f USING (season, week, player_id)
  LEFT JOIN leagues l ON l.league_id = s.league_id AND l.season = s.season
  WHERE player_id <> '0' GROUP BY s.row)
SELECT r.league_id, r.season, r.week, r.matchup_id, r.roster_id, coalesce(n_scored, 0) AS n_scored,
       CASE WHEN l.scoring_settings IS NOT NULL THEN coalesce(s.points, 0) END AS computed_points,
       r.points AS reported_points
FROM rosters r LEFT JOIN scored s USING (row)
LEFT JOIN leagues l ON l.league_id = r.league_id AND l.season = r.season
"""

BY_QUERY = {
    "waiver_targets": WAIVER_TARGETS_SQL,
    "trade_outcomes": TRADE_OUTCOMES_SQL,
    "refresh_week": REFRESH_WEEK_SQL,
    "conform_player_weeks": CONFORMED_FACTS_SQL,
    "lag_team_change": LAG_TEAM_CHANGE_SQL,
    "rolling_fp3": ROLLING_FP3_SQL,
    "rolling_fp3_same_team": ROLLING_FP3_SAME_TEAM_SQL,
    "team_stints": TEAM_STINTS_SQL,
    "dnp_flags": DNP_FLAGS_SQL,
    "usage_deltas": USAGE_DELTAS_SQL,
    "schedule_long": SCHEDULE_LONG_SQL,
    "schedule_attach": SCHEDULE_ATTACH_SQL,
    "dvp_attach": DVP_ATTACH_SQL,
    "opponent_strength": OPPONENT_STRENGTH_SQL,
    "rate_defenses": RATE_DEFENSES_SQL,
    "rescore_matchups": RESCORE_MATCHUPS_SQL,
    "players_dim": PLAYERS_DIM_SQL,
    "position_counts": POSITION_COUNTS_SQL,
    "weeks_with_target": WEEKS_WITH_TARGET_SQL,
    "time_folds": TIME_FOLDS_SQL,
    "baseline_fold_metrics": BASELINE_FOLD_METRICS_SQL,
    "conformal_radius_baseline": CONFORMAL_RADIUS_BASELINE_SQL,
    "select_model": SELECT_MODEL_SQL,
    "promote_registry": PROMOTE_REGISTRY_SQL,
    "validate_all_weeks": VALIDATE_ALL_WEEKS_SQL,
    "coverage_by_position": COVERAGE_BY_POSITION_SQL,
    "odds_implied": ODDS_IMPLIED_SQL,
    "raw_key_duplicates": RAW_KEY_DUPLICATES_SQL,
    "normalize_team_codes": NORMALIZE_TEAM_CODES_SQL,
    "week_range_violations": WEEK_RANGE_VIOLATIONS_SQL,
    "not_null_violations": NOT_NULL_VIOLATIONS_SQL,
    "features_history": FEATURES_HISTORY_SQL,
    "build_features": BUILD_FEATURES_SQL,
    "leak_safe_features": LEAK_SAFE_FEATURES_SQL,
    "design_matrix": DESIGN_MATRIX_SQL,
    "backtest_rolling_origin": BACKTEST_ROLLING_ORIGIN_SQL,
    "validate_promote": VALIDATE_PROMOTE_SQL,
    "odds_current": ODDS_CURRENT_SQL,
    "ext_master_parse": EXT_MASTER_PARSE_SQL,
    "match_identities": MATCH_IDENTITIES_SQL,
    "players_ext_link": PLAYERS_EXT_LINK_SQL,
    "league_rosters_flat": LEAGUE_ROSTERS_FLAT_SQL,
    "roster_slots_long": ROSTER_SLOTS_LONG_SQL,
    "roster_ownership": ROSTER_OWNERSHIP_SQL,
    "matchups_flat": MATCHUPS_FLAT_SQL,
    "transaction_ts_collisions": TRANSACTION_TS_COLLISIONS_SQL,
    "score_baseline_interval": SCORE_BASELINE_INTERVAL_SQL,
    "pred_cache_upsert": PRED_CACHE_UPSERT_SQL,
    "ttl_active_predictions": TTL_ACTIVE_PREDICTIONS_SQL,
    "fk_orphans": FK_ORPHANS_SQL,
    "fk_cascade_delete": FK_CASCADE_DELETE_SQL,
    "league_users_flat": LEAGUE_USERS_FLAT_SQL,
    "raw_snapshot_store": RAW_SNAPSHOT_STORE_SQL,
    "transactions_flat": TRANSACTIONS_FLAT_SQL,
    "backfill_history": BACKFILL_HISTORY_SQL,
    "leagues_flat": LEAGUES_FLAT_SQL,
    "reindex_to_model_features": REINDEX_TO_MODEL_FEATURES_SQL,
    "waiver_evor": WAIVER_EVOR_SQL,
    "week_view": WEEK_VIEW_SQL,
    "line_movement": LINE_MOVEMENT_SQL,
    "matchup_results": MATCHUP_RESULTS_SQL,
    "league_standings": LEAGUE_STANDINGS_SQL,
    # Jobs and streams end at the batch tables.
    "sync_league_index": LEAGUE_ROSTERS_FLAT_SQL,
    "sync_league_week": MATCHUPS_FLAT_SQL,
    "stream_league_week": MATCHUPS_FLAT_SQL,
    "stream_player_weeks": STREAMED_FACTS_SQL,
}

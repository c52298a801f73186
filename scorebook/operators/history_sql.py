"""Reference SQL (DuckDB dialect) for team history, form, standings and venue queries."""

from scorebook.operators.scorecards_sql import DELIVERIES_CTE, DOCS_CTE, HEADERS_CTE, MATCH_TABLE_CTE, TOTALS_CTE

TEAM_HISTORY_CTE = r"""
th AS (
  SELECT league_id, match_id, team_a AS team, team_b AS opponent, venue, date, season,
         CAST(COALESCE(winner = team_a, false) AS INTEGER) AS win,
         team_a_runs AS runs_for, team_b_runs AS runs_against, a_pp_runs AS powerplay_runs,
         a_pp_wkts AS powerplay_wickets,
         team_a_runs * 6.0 / greatest(a_balls, 1) - team_b_runs * 6.0 / greatest(b_balls, 1) AS nrr
  FROM mt WHERE date IS NOT NULL AND a_inn IS NOT NULL AND b_inn IS NOT NULL
  UNION ALL
  SELECT league_id, match_id, team_b, team_a, venue, date, season,
         CAST(COALESCE(winner = team_b, false) AS INTEGER),
         team_b_runs, team_a_runs, b_pp_runs, b_pp_wkts,
         team_b_runs * 6.0 / greatest(b_balls, 1) - team_a_runs * 6.0 / greatest(a_balls, 1)
  FROM mt WHERE date IS NOT NULL AND a_inn IS NOT NULL AND b_inn IS NOT NULL
)"""

_BASE = "WITH " + ",".join([DOCS_CTE, DELIVERIES_CTE, TOTALS_CTE, HEADERS_CTE, MATCH_TABLE_CTE])
_WITH_TH = _BASE + "," + TEAM_HISTORY_CTE

TEAM_HISTORY_SQL = _WITH_TH + "\nSELECT * FROM th\n"

_PRIOR = "PARTITION BY league_id, team{extra} ORDER BY date, match_id ROWS BETWEEN {start} PRECEDING AND 1 PRECEDING"


def _w(extra: str = "", start: str = "UNBOUNDED") -> str:
    return _PRIOR.format(extra=extra, start=start)


RECENT_FORM_SQL = _WITH_TH + f"""
SELECT league_id, match_id, team,
  COALESCE(AVG(win) OVER ({_w(start='5')}), 0.5) AS recent_win_rate,
  COALESCE(AVG(nrr) OVER ({_w(start='5')}), 0.0) AS recent_nrr,
  COALESCE(AVG(runs_for) OVER ({_w(start='5')}), 160.0) AS recent_runs_for,
  COALESCE(AVG(runs_against) OVER ({_w(start='5')}), 160.0) AS recent_runs_against,
  COALESCE(AVG(powerplay_runs) OVER ({_w(start='5')}), 45.0) AS recent_powerplay_runs,
  COALESCE(AVG(powerplay_wickets) OVER ({_w(start='5')}), 1.5) AS recent_powerplay_wickets
FROM th
"""

SEASON_FORM_SQL = _WITH_TH + f"""
SELECT league_id, match_id, team,
  COALESCE(AVG(win) OVER ({_w(', season')}), 0.5) AS season_win_rate,
  COALESCE(AVG(nrr) OVER ({_w(', season')}), 0.0) AS season_nrr,
  COALESCE(AVG(runs_for) OVER ({_w(', season')}), 160.0) AS season_runs_for,
  COALESCE(AVG(runs_against) OVER ({_w(', season')}), 160.0) AS season_runs_against,
  CAST(COUNT(*) OVER ({_w(', season')}) AS DOUBLE) AS season_matches_played
FROM th
"""

HISTORICAL_WIN_RATES_SQL = _WITH_TH + f"""
SELECT league_id, match_id, team,
  COALESCE(AVG(win) OVER ({_w()}), 0.5) AS historical_win_rate,
  COALESCE(AVG(win) OVER ({_w(', venue')}), 0.5) AS venue_win_rate
FROM th
"""

HEAD_TO_HEAD_SQL = _WITH_TH + f"""
SELECT league_id, match_id, team, opponent, COALESCE(AVG(win) OVER ({_w(', opponent')}), 0.5) AS head_to_head
FROM th
"""

REST_DAYS_SQL = _WITH_TH + """
SELECT league_id, match_id, team,
  greatest(COALESCE(CAST(date_diff('day', LAG(date) OVER (PARTITION BY league_id, team ORDER BY date, match_id), date)
                         AS DOUBLE), 14.0), 0.0) AS days_since_last_match
FROM th
"""

STREAKS_SQL = _WITH_TH + """,
flagged AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, team ORDER BY date, match_id) AS rn,
         CASE WHEN COALESCE(LAG(win) OVER (PARTITION BY league_id, team ORDER BY date, match_id), -1) <> win
              THEN 1 ELSE 0 END AS starts
  FROM th
),
runs AS (
  SELECT *, SUM(starts) OVER (PARTITION BY league_id, team ORDER BY date, match_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM flagged
),
post AS (
  SELECT *, CASE WHEN win = 1 THEN 1 ELSE -1 END
            * row_number() OVER (PARTITION BY league_id, team, run_id ORDER BY date, match_id) AS streak_after
  FROM runs
)
SELECT league_id, match_id, team,
  CAST(COALESCE(LAG(streak_after) OVER (PARTITION BY league_id, team ORDER BY date, match_id), 0) AS INTEGER)
    AS current_streak
FROM post
"""

POINTS_TABLE_SQL = _BASE + """,
sides AS (
  SELECT league_id, winner, result_type, team_a AS team, COALESCE(team_a_runs, 0) AS own, COALESCE(team_b_runs, 0) AS opp
  FROM mt WHERE season = 2026
  UNION ALL
  SELECT league_id, winner, result_type, team_b, COALESCE(team_b_runs, 0), COALESCE(team_a_runs, 0)
  FROM mt WHERE season = 2026
),
standing AS (
  SELECT league_id, team, COUNT(*) AS matches,
         SUM(CASE WHEN winner = team THEN 1 ELSE 0 END) AS wins,
         SUM(CASE WHEN winner IS NOT NULL AND winner <> team THEN 1 ELSE 0 END) AS losses,
         SUM(CASE WHEN result_type = 'no_result' THEN 1 ELSE 0 END) AS nr,
         SUM(own) AS runs_for, SUM(opp) AS runs_against, SUM(own - opp) AS margin
  FROM sides WHERE team IS NOT NULL GROUP BY league_id, team
)
SELECT league_id, team, CAST(matches AS BIGINT) AS matches, CAST(wins AS BIGINT) AS wins,
       CAST(losses AS BIGINT) AS losses, CAST(2 * wins + nr AS BIGINT) AS points,
       CAST(runs_for AS BIGINT) AS runs_for, CAST(runs_against AS BIGINT) AS runs_against,
       CAST(margin AS DOUBLE) / matches AS nrr_proxy,
       CAST(row_number() OVER (PARTITION BY league_id ORDER BY 2 * wins + nr DESC,
                               CAST(margin AS DOUBLE) / matches DESC, team) AS INTEGER) AS rank
FROM standing
"""

RUN_RATE_TABLE_SQL = _WITH_TH + """,
standing AS (
  SELECT league_id, team, COUNT(*) AS matches, SUM(win) AS wins, AVG(nrr) AS nrr,
         SUM(runs_for) AS runs_for, SUM(runs_against) AS runs_against
  FROM th WHERE season = 2026 GROUP BY league_id, team
)
SELECT league_id, team, CAST(matches AS BIGINT) AS matches, CAST(wins AS BIGINT) AS wins,
       CAST(matches - wins AS BIGINT) AS losses, CAST(2 * wins AS BIGINT) AS points, nrr,
       CAST(runs_for AS BIGINT) AS runs_for, CAST(runs_against AS BIGINT) AS runs_against,
       CAST(row_number() OVER (PARTITION BY league_id ORDER BY 2 * wins DESC, nrr DESC, team) AS INTEGER) AS rank
FROM standing
"""

VENUE_PRIORS_SQL = _BASE + """
SELECT m.league_id, m.match_id, m.venue,
       COALESCE(p.avg_first_innings_score, 170.0) AS venue_avg_first_innings_score,
       COALESCE(p.chase_win_pct, 0.5) AS venue_chase_win_pct,
       COALESCE(p.spin_bias, 0.45) AS venue_spin_bias,
       COALESCE(p.pace_bias, 0.55) AS venue_pace_bias
FROM mt m LEFT JOIN venue_profiles p ON p.venue = m.venue
"""

HOME_ADVANTAGE_SQL = _BASE + """,
sides AS (
  SELECT DISTINCT league_id, match_id, venue, team FROM (
    SELECT league_id, match_id, venue, team_a AS team FROM mt
    UNION ALL SELECT league_id, match_id, venue, team_b FROM mt)
),
homes AS (SELECT DISTINCT team, venue FROM home_grounds)
SELECT s.league_id, s.match_id, s.team, s.venue,
       CASE WHEN h.team IS NOT NULL THEN 1.0 ELSE 0.0 END AS home_advantage
FROM sides s LEFT JOIN homes h ON h.team = s.team AND h.venue = s.venue
"""

# Elo ratings as a recursive walk over each league's matches in order, carrying a team -> rating map.
ELO_RATINGS_SQL = "WITH RECURSIVE " + ",".join([DOCS_CTE, DELIVERIES_CTE, TOTALS_CTE, HEADERS_CTE, MATCH_TABLE_CTE]) + r""",
hg AS (SELECT DISTINCT team, venue FROM home_grounds),
games AS (
  SELECT m.league_id, m.match_id, m.team_a, m.team_b, m.winner,
         CAST(m.team_a_runs AS DOUBLE) AS ra, CAST(m.team_b_runs AS DOUBLE) AS rb,
         CASE WHEN ha.team IS NULL THEN 0.0 ELSE 1.0 END AS home_a,
         CASE WHEN hb.team IS NULL THEN 0.0 ELSE 1.0 END AS home_b,
         row_number() OVER (PARTITION BY m.league_id ORDER BY m.date, m.match_id) AS n
  FROM mt m
  LEFT JOIN hg ha ON ha.team = m.team_a AND ha.venue = m.venue
  LEFT JOIN hg hb ON hb.team = m.team_b AND hb.venue = m.venue
  WHERE m.date IS NOT NULL AND m.a_inn IS NOT NULL AND m.b_inn IS NOT NULL
),
steps AS (
  SELECT DISTINCT league_id, CAST(0 AS BIGINT) AS n, MAP {}::MAP(VARCHAR, DOUBLE) AS ratings,
         NULL::VARCHAR AS match_id, NULL::VARCHAR AS team_a, NULL::VARCHAR AS team_b,
         NULL::DOUBLE AS pre_a, NULL::DOUBLE AS pre_b, NULL::DOUBLE AS post_a, NULL::DOUBLE AS post_b
  FROM games
  UNION ALL
  SELECT s.league_id, g.n,
         map_concat(s.ratings, MAP {g.team_a: p.pa + q.d, g.team_b: p.pb - q.d}),
         g.match_id, g.team_a, g.team_b, p.pa, p.pb, p.pa + q.d, p.pb - q.d
  FROM steps s
  JOIN games g ON g.league_id = s.league_id AND g.n = s.n + 1,
  LATERAL (SELECT COALESCE(s.ratings[g.team_a], 1500.0) AS pa, COALESCE(s.ratings[g.team_b], 1500.0) AS pb) p,
  LATERAL (SELECT CASE WHEN g.winner IS NULL THEN 0.0 ELSE
             28.0 * least(1.75, 1.0 + abs(g.ra - g.rb) / 80.0)
             * ((CASE WHEN g.winner = g.team_a THEN 1.0 ELSE 0.0 END)
                - 1.0 / (1.0 + pow(10.0, -(p.pa - p.pb + 35.0 * (g.home_a - g.home_b)) / 400.0))) END AS d) q
)
SELECT league_id, match_id, team_a AS team, pre_a AS elo_pre, post_a AS elo_post FROM steps WHERE n > 0
UNION ALL
SELECT league_id, match_id, team_b, pre_b, post_b FROM steps WHERE n > 0
"""

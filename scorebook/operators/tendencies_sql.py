"""Reference SQL (DuckDB dialect) for the league tendency reports."""

from scorebook.operators.scorecards_sql import (DELIVERIES_CTE, DOCS_CTE, HEADERS_CTE, MATCH_TABLE_CTE,
                                                 TOTALS_CTE)

TOSS_EFFECT_SQL = "WITH " + DOCS_CTE + "," + DELIVERIES_CTE + "," + TOTALS_CTE + "," + HEADERS_CTE + "," \
    + MATCH_TABLE_CTE + r""",
m AS (
  SELECT league_id, season, toss_decision, CASE WHEN toss_winner = winner THEN 1 ELSE 0 END AS won
  FROM mt WHERE toss_winner IS NOT NULL AND winner IS NOT NULL AND season IS NOT NULL
),
g AS (
  SELECT league_id, season, COUNT(*) AS matches, SUM(won) AS wins,
         SUM(CASE WHEN toss_decision = 'bat' THEN 1 ELSE 0 END) AS chose_bat,
         SUM(CASE WHEN toss_decision = 'bat' THEN won ELSE 0 END) AS bat_wins,
         SUM(CASE WHEN toss_decision = 'field' THEN 1 ELSE 0 END) AS chose_field,
         SUM(CASE WHEN toss_decision = 'field' THEN won ELSE 0 END) AS field_wins
  FROM m GROUP BY league_id, season
)
SELECT CAST(league_id AS BIGINT) AS league_id, CAST(season AS INTEGER) AS season, CAST(matches AS BIGINT) AS matches,
       CAST(wins AS BIGINT) AS toss_winner_wins, wins / matches AS toss_win_rate,
       CAST(chose_bat AS BIGINT) AS chose_bat, CASE WHEN chose_bat = 0 THEN 0.0 ELSE bat_wins / chose_bat END
         AS bat_win_rate,
       CAST(chose_field AS BIGINT) AS chose_field,
       CASE WHEN chose_field = 0 THEN 0.0 ELSE field_wins / chose_field END AS field_win_rate
FROM g
"""

VENUE_SCORING_SQL = "WITH " + DOCS_CTE + "," + DELIVERIES_CTE + "," + HEADERS_CTE + r""",
inn12 AS (
  SELECT d.league_id, d.match_id, d.innings_no, l.batting_team, SUM(d.total_runs) AS runs,
         SUM(CASE WHEN d.over < 6 THEN d.total_runs ELSE 0 END) AS pp_runs
  FROM deliv d JOIN inn_list l USING (league_id, match_id, innings_no)
  WHERE d.innings_no IN (1, 2)
  GROUP BY ALL
),
j AS (
  SELECT h.league_id, h.venue, h.season, h.winner, f.runs AS first_runs, f.pp_runs AS first_pp_runs,
         s.batting_team AS chaser
  FROM hdr h
  JOIN inn12 f ON f.league_id = h.league_id AND f.match_id = h.match_id AND f.innings_no = 1
  LEFT JOIN inn12 s ON s.league_id = h.league_id AND s.match_id = h.match_id AND s.innings_no = 2
  WHERE h.season IS NOT NULL
),
g AS (
  SELECT league_id, venue, season, COUNT(*) AS matches, AVG(first_runs) AS avg_first_innings_runs,
         AVG(first_pp_runs) AS avg_first_powerplay_runs,
         SUM(CASE WHEN chaser IS NOT NULL AND winner IS NOT NULL THEN 1 ELSE 0 END) AS chases,
         SUM(CASE WHEN chaser IS NOT NULL AND winner IS NOT NULL AND winner = chaser THEN 1 ELSE 0 END) AS chase_wins
  FROM j GROUP BY league_id, venue, season
)
SELECT CAST(league_id AS BIGINT) AS league_id, venue, CAST(season AS INTEGER) AS season,
       CAST(matches AS BIGINT) AS matches, avg_first_innings_runs, avg_first_powerplay_runs,
       CAST(chases AS BIGINT) AS chases, CAST(chase_wins AS BIGINT) AS chase_wins,
       CASE WHEN chases = 0 THEN 0.0 ELSE chase_wins / chases END AS chase_win_rate
FROM g
"""

PLAYER_OF_MATCH_LEADERS_SQL = "WITH " + DOCS_CTE + "," + HEADERS_CTE + r""",
named AS (
  SELECT league_id, match_id, info.registry.people AS people, UNNEST(info.player_of_match) AS name FROM docs
),
ids AS (
  SELECT league_id, match_id, name,
         COALESCE(list_filter(COALESCE(people, []), lambda p: p.name = name)[1].id, name) AS player_id
  FROM named WHERE name IS NOT NULL
),
per_match AS (
  SELECT league_id, match_id, player_id, MIN(name) AS name FROM ids GROUP BY ALL
),
awards AS (
  SELECT p.league_id, h.season, p.player_id, COUNT(*) AS awards, MIN(p.name) AS player_name
  FROM per_match p JOIN hdr h USING (league_id, match_id) WHERE h.season IS NOT NULL GROUP BY ALL
),
sheets AS (
  SELECT league_id, match_id, info.registry.people AS people, UNNEST(info.players) AS s FROM docs
),
listed AS (
  SELECT league_id, match_id, people, UNNEST(s.names) AS player_name FROM sheets
),
played AS (
  SELECT l.league_id, h.season, l.player_id, COUNT(*) AS matches_played
  FROM (SELECT DISTINCT league_id, match_id,
               CASE WHEN player_name IS NULL THEN NULL ELSE
                 COALESCE(list_filter(COALESCE(people, []), lambda p: p.name = player_name)[1].id, player_name) END
                 AS player_id
        FROM listed) l
  JOIN hdr h USING (league_id, match_id) WHERE h.season IS NOT NULL GROUP BY ALL
),
j AS (
  SELECT a.*, COALESCE(p.matches_played, 0) AS matches_played,
         CASE WHEN COALESCE(p.matches_played, 0) = 0 THEN 0.0 ELSE a.awards / p.matches_played END AS award_rate
  FROM awards a LEFT JOIN played p USING (league_id, season, player_id)
)
SELECT CAST(league_id AS BIGINT) AS league_id, CAST(season AS INTEGER) AS season, player_id, player_name,
       CAST(awards AS BIGINT) AS awards, CAST(matches_played AS BIGINT) AS matches_played, award_rate,
       CAST(row_number() OVER (PARTITION BY league_id, season ORDER BY awards DESC, award_rate DESC, player_id)
            AS INTEGER) AS rank
FROM j
"""

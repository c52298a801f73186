"""Reference SQL (DuckDB dialect) for the reports on players across leagues and documents."""

from scorebook.operators.register import PRIOR_BALLS
from scorebook.operators.scorecards_sql import (BATTING_CARDS_SQL, BOWLING_CARDS_SQL, DELIVERIES_CTE, DELIVERY_ROWS_CTE,
                                                DOCS_CTE, LINEUPS_SQL, MATCH_HEADERS_SQL, TOTALS_CTE)

PLAYER_REGISTRY_SQL = "WITH " + DOCS_CTE + ", lineups AS (" + LINEUPS_SQL + r"""),
pairs AS (
  SELECT league_id, match_id, p.name AS name, p.id AS id
  FROM (SELECT league_id, match_id, UNNEST(info.registry.people) AS p FROM docs)
  WHERE p.name IS NOT NULL AND p.id IS NOT NULL
),
listed AS (SELECT DISTINCT player_name, league_id, match_id FROM lineups WHERE player_name IS NOT NULL)
SELECT player_name,
       CASE WHEN (SELECT COUNT(DISTINCT id) FROM pairs WHERE name = player_name) = 1
            THEN (SELECT MIN(id) FROM pairs WHERE name = player_name) END AS player_id,
       CASE (SELECT COUNT(DISTINCT id) FROM pairs WHERE name = player_name)
            WHEN 0 THEN 'unknown' WHEN 1 THEN 'known' ELSE 'ambiguous' END AS status,
       (SELECT COUNT(DISTINCT id) FROM pairs WHERE name = player_name) AS known_ids,
       COUNT(*) AS matches,
       COUNT(*) FILTER (WHERE (league_id, match_id, player_name) NOT IN (SELECT (league_id, match_id, name) FROM pairs))
         AS unregistered_matches
FROM listed GROUP BY player_name
"""

BATTER_BOWLER_MATCHUPS_SQL = "WITH " + DOCS_CTE + "," + DELIVERIES_CTE + "," + TOTALS_CTE + "," + DELIVERY_ROWS_CTE + r""",
balls AS (
  SELECT *, len(list_filter(COALESCE(wickets, []), lambda w:
           COALESCE(list_filter(COALESCE(people, []), lambda p: p.name = w.player_out)[1].id, w.player_out) = batter_id
           AND w.kind IN ('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket'))) AS outs
  FROM drows
),
met AS (
  SELECT league_id, batter_id, bowler_id, COUNT(*) FILTER (WHERE wides = 0) AS balls, SUM(bat_runs) AS runs, SUM(outs) AS dismissals
  FROM balls WHERE batter_id IS NOT NULL AND bowler_id IS NOT NULL GROUP BY ALL
),
team AS (
  SELECT s.league_id, s.batter_id, 100.0 * SUM(d.bat_runs) / NULLIF(COUNT(*) FILTER (WHERE d.wides = 0), 0) AS rate
  FROM (SELECT DISTINCT league_id, batter_id, batting_team FROM drows WHERE batter_id IS NOT NULL) s
  JOIN drows d ON d.league_id = s.league_id AND d.batting_team = s.batting_team GROUP BY ALL
)
SELECT CAST(league_id AS BIGINT) AS league_id, batter_id, bowler_id, balls, CAST(runs AS BIGINT) AS runs,
       CAST(dismissals AS BIGINT) AS dismissals, 100.0 * runs / NULLIF(balls, 0) AS strike_rate,
       dismissals / NULLIF(balls, 0) AS dismissal_rate,
       CASE WHEN balls = 0 THEN rate ELSE (100.0 * runs + """ + str(PRIOR_BALLS) + r""" * rate) / (balls + """ + str(PRIOR_BALLS) + r""") END
         AS expected_strike_rate
FROM met LEFT JOIN team USING (league_id, batter_id)
"""

PLAYER_OF_MATCH_LINES_SQL = "WITH " + DOCS_CTE + ", lineups AS (" + LINEUPS_SQL + "), headers AS (" + MATCH_HEADERS_SQL \
    + "), batting AS (" + BATTING_CARDS_SQL + "), bowling AS (" + BOWLING_CARDS_SQL + r"""),
named AS (SELECT league_id, match_id, info.registry.people AS people, UNNEST(info.player_of_match) AS name FROM docs),
won AS (
  SELECT league_id, match_id, MIN(name) AS player_name,
         COALESCE(list_filter(COALESCE(people, []), lambda p: p.name = named.name)[1].id, name) AS player_id
  FROM named WHERE name IS NOT NULL GROUP BY ALL
),
winners AS (SELECT league_id, match_id, player_id, MIN(player_name) AS player_name FROM won GROUP BY ALL),
side AS (SELECT league_id, match_id, player_id, MIN(team) AS team FROM lineups GROUP BY ALL),
bat AS (
  SELECT league_id, match_id, player_id, SUM(runs) AS runs, SUM(balls) AS balls, SUM(fours) AS fours, SUM(sixes) AS sixes,
         MAX(dismissed) AS dismissed
  FROM batting GROUP BY ALL
),
bowl AS (
  SELECT league_id, match_id, player_id, SUM(balls) AS balls_bowled, SUM(runs_conceded) AS runs_conceded,
         SUM(wickets) AS wickets, SUM(dot_balls) AS dot_balls
  FROM bowling GROUP BY ALL
)
SELECT CAST(w.league_id AS BIGINT) AS league_id, w.match_id, w.player_id, w.player_name, h.season, side.team,
       CAST(bat.runs AS BIGINT) AS runs, CAST(bat.balls AS BIGINT) AS balls, CAST(bat.fours AS BIGINT) AS fours,
       CAST(bat.sixes AS BIGINT) AS sixes, bat.dismissed, CAST(balls_bowled AS BIGINT) AS balls_bowled,
       CAST(runs_conceded AS BIGINT) AS runs_conceded, CAST(wickets AS BIGINT) AS wickets,
       CAST(dot_balls AS BIGINT) AS dot_balls,
       CASE WHEN balls_bowled = 0 THEN 0.0 ELSE 6.0 * runs_conceded / balls_bowled END AS economy
FROM winners w LEFT JOIN headers h USING (league_id, match_id) LEFT JOIN side USING (league_id, match_id, player_id)
LEFT JOIN bat USING (league_id, match_id, player_id) LEFT JOIN bowl USING (league_id, match_id, player_id)
"""

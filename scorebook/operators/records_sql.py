"""Reference SQL (DuckDB dialect) for the quality rules and the merged match record, used to test them."""

from scorebook.operators.scorecards_sql import DELIVERIES_SQL, DOCS_CTE, LINEUPS_SQL, MATCH_HEADERS_SQL
from scorebook.sources.info_files_sql import INGEST_INFO_CSV_SQL
from scorebook.sources.schedule_sql import INGEST_SCHEDULE_FEEDS_SQL

RULE_BREACHES_SQL = "WITH h AS (" + MATCH_HEADERS_SQL + "), l AS (" + LINEUPS_SQL + "), d AS (" + DELIVERIES_SQL + ")," + DOCS_CTE + r""",
i AS (
  SELECT x.league_id, x.match_id, COALESCE(a.canonical, x.inn.team) AS team
  FROM (SELECT league_id, match_id, UNNEST(innings) AS inn FROM docs) x LEFT JOIN team_aliases a ON a.alias = x.inn.team
),
names AS (
  SELECT DISTINCT league_id, match_id, people, player_name FROM (
    SELECT league_id, match_id, people, UNNEST(s.names) AS player_name FROM (
      SELECT league_id, match_id, info.registry.people AS people, UNNEST(info.players) AS s FROM docs))
  WHERE player_name IS NOT NULL
),
sides AS (SELECT league_id, match_id, team_a AS team FROM h UNION ALL SELECT league_id, match_id, team_b FROM h),
seen AS (
  SELECT league_id, match_id, batter_id AS id FROM d WHERE batter_id IS NOT NULL
  UNION SELECT league_id, match_id, bowler_id FROM d WHERE bowler_id IS NOT NULL
),
found AS (
  SELECT league_id, match_id, 'no_date' AS issue, 1 AS n FROM h WHERE date IS NULL
  UNION ALL SELECT league_id, match_id, 'no_toss', 1 FROM h WHERE toss_winner IS NULL OR toss_decision IS NULL
  UNION ALL SELECT league_id, match_id, 'no_lineup', 1 FROM sides s WHERE NOT EXISTS (
    SELECT 1 FROM l WHERE l.league_id = s.league_id AND l.match_id = s.match_id AND l.team = s.team)
  UNION ALL SELECT league_id, match_id, 'foreign_winner', 1 FROM h
    WHERE winner IS NOT NULL AND winner IS DISTINCT FROM team_a AND winner IS DISTINCT FROM team_b
  UNION ALL SELECT i.league_id, i.match_id, 'foreign_innings', 1 FROM i JOIN h USING (league_id, match_id)
    WHERE i.team IS NULL OR (i.team IS DISTINCT FROM h.team_a AND i.team IS DISTINCT FROM h.team_b)
  UNION ALL SELECT h.league_id, h.match_id, 'missing_innings', GREATEST(2 - COALESCE(p.n, 0), 0)
    FROM h LEFT JOIN (SELECT league_id, match_id, COUNT(DISTINCT innings_no) AS n FROM d GROUP BY ALL) p
    USING (league_id, match_id) WHERE h.result_type = 'completed'
  UNION ALL SELECT league_id, match_id, 'unregistered_player', 1 FROM names
    WHERE list_filter(COALESCE(people, []), lambda p: p.name = player_name)[1].id IS NULL
  UNION ALL SELECT league_id, match_id, 'unlisted_player', 1 FROM seen s WHERE NOT EXISTS (
    SELECT 1 FROM l WHERE l.league_id = s.league_id AND l.match_id = s.match_id AND l.player_id = s.id)
  UNION ALL SELECT league_id, match_id, 'wrong_total', 1 FROM d
    WHERE COALESCE(total_runs, 0) <> COALESCE(bat_runs, 0) + wides + noballs + byes + legbyes
)
SELECT league_id, match_id, issue, CAST(SUM(n) AS BIGINT) AS occurrences FROM found GROUP BY ALL HAVING SUM(n) > 0
"""

MATCH_MASTER_SQL = "WITH h AS (" + MATCH_HEADERS_SQL + "), raw_info AS (" + INGEST_INFO_CSV_SQL + "), s AS (" + INGEST_SCHEDULE_FEEDS_SQL + r"""),
latest AS (
  SELECT r.* FROM raw_info r JOIN info_csv f USING (file_name)
  QUALIFY row_number() OVER (PARTITION BY r.match_id ORDER BY f.landed_at DESC, r.file_name) = 1
),
matches AS (SELECT league_id, match_id FROM h UNION SELECT league_id, match_id FROM s),
info AS (
  SELECT m.league_id, l.match_id, l.match_date, COALESCE(a1.canonical, l.team1) AS team_a, COALESCE(a2.canonical, l.team2) AS team_b,
         COALESCE(av.canonical, l.venue) AS venue, l.city, COALESCE(atw.canonical, l.toss_winner) AS toss_winner,
         l.toss_decision, COALESCE(aw.canonical, l.winner) AS winner
  FROM latest l LEFT JOIN matches m ON m.match_id = l.match_id
  LEFT JOIN team_aliases a1 ON a1.alias = l.team1 LEFT JOIN team_aliases a2 ON a2.alias = l.team2
  LEFT JOIN team_aliases av ON av.alias = l.venue LEFT JOIN team_aliases atw ON atw.alias = l.toss_winner
  LEFT JOIN team_aliases aw ON aw.alias = l.winner
),
stacked AS (
  SELECT league_id, match_id, date, team_a, team_b, venue, city, toss_winner, toss_decision, winner, 1 AS trust FROM h
  UNION ALL SELECT *, 2 FROM info
  UNION ALL SELECT league_id, match_id, match_date, team_a, team_b, venue, city, NULL, NULL, NULL, 3 FROM s
),
cells AS (
  SELECT league_id, match_id, 'date' AS field, strftime(date, '%Y-%m-%d') AS value, trust FROM stacked
  UNION ALL SELECT league_id, match_id, 'teams', CASE WHEN team_a <> '' AND team_b <> ''
    THEN LEAST(team_a, team_b) || ' v ' || GREATEST(team_a, team_b) END, trust FROM stacked
  UNION ALL SELECT league_id, match_id, 'venue', venue, trust FROM stacked
  UNION ALL SELECT league_id, match_id, 'city', city, trust FROM stacked
  UNION ALL SELECT league_id, match_id, 'toss_winner', toss_winner, trust FROM stacked
  UNION ALL SELECT league_id, match_id, 'toss_decision', toss_decision, trust FROM stacked
  UNION ALL SELECT league_id, match_id, 'winner', winner, trust FROM stacked
)
SELECT league_id, match_id, field, arg_min(value, trust) AS value,
       ['documents', 'info', 'schedule'][min(trust)] AS source, CAST(COUNT(*) AS INTEGER) AS sources,
       COUNT(DISTINCT value) > 1 AS conflict
FROM cells WHERE value <> '' AND value <> 'Unknown Venue' GROUP BY league_id, match_id, field
"""

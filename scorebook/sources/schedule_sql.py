"""Reference SQL (DuckDB dialect) for the schedule feed ingestion, used to test it."""

INGEST_SCHEDULE_FEEDS_SQL = r"""
WITH f AS (
  SELECT feed_file, fetched_at, CAST(regexp_extract(feed_file, 'feeds/(\d+)/', 1) AS BIGINT) AS league_id,
         regexp_replace(body, '^\s+|\s+$', '', 'g') AS b
  FROM schedule_feed
),
w AS (
  SELECT *, regexp_extract(b, '^[A-Za-z_$][A-Za-z0-9_$.]*\((.*)\);?$', 1, 's') AS payload
  FROM f WHERE regexp_full_match(b, '^[A-Za-z_$][A-Za-z0-9_$.]*\((.*)\);?$', 's')
),
ok AS (
  SELECT * FROM w WHERE json_valid(payload) AND json_type(payload, '$.Matchsummary') = 'ARRAY'
),
recs AS (
  SELECT league_id, feed_file, fetched_at, UNNEST(json_extract(payload, '$.Matchsummary[*]')) AS r,
         generate_subscripts(json_extract(payload, '$.Matchsummary[*]'), 1) AS pos
  FROM ok
),
rows AS (
  SELECT league_id, feed_file, fetched_at, pos,
         regexp_replace(trim(json_extract_string(r, '$.MatchID')), '\.0+$', '') AS match_id,
         TRY_CAST(replace(trim(json_extract_string(r, '$.MatchDate')), '/', '-') AS DATE) AS match_date,
         lower(trim(json_extract_string(r, '$.MatchStatus'))) AS match_status,
         json_extract_string(r, '$.FirstBattingTeamName') AS ta,
         json_extract_string(r, '$.SecondBattingTeamName') AS tb,
         json_extract_string(r, '$.GroundName') AS v,
         NULLIF(json_extract_string(r, '$.city'), '') AS city,
         NULLIF(regexp_extract(json_extract_string(r, '$.MatchOrder'), '(\d+)', 1), '') AS digits
  FROM recs
),
latest AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY league_id, match_id ORDER BY fetched_at DESC, feed_file DESC, pos DESC)
           AS rk
    FROM rows)
  WHERE rk = 1
)
SELECT l.league_id, l.match_id, l.match_date, CAST(year(l.match_date) AS INTEGER) AS season, l.match_status,
       COALESCE(a1.canonical, l.ta) AS team_a, COALESCE(a2.canonical, l.tb) AS team_b,
       COALESCE(av.canonical, l.v) AS venue, l.city, CAST(l.digits AS DOUBLE) AS match_number
FROM latest l
LEFT JOIN team_aliases a1 ON a1.alias = l.ta
LEFT JOIN team_aliases a2 ON a2.alias = l.tb
LEFT JOIN team_aliases av ON av.alias = l.v
"""

UPCOMING_FIXTURES_SQL = (
    "WITH s AS (" + INGEST_SCHEDULE_FEEDS_SQL + ")\n"
    + "SELECT league_id, match_id, match_date, season, team_a, team_b, venue, city, match_number FROM s\n"
    + "WHERE season = 2026 AND match_status = 'upcoming' AND match_date >= DATE '2026-05-10'\n"
)


def _reconciliation_sql() -> str:
    from scorebook.operators.scorecards_sql import MATCH_HEADERS_SQL

    return (
        "WITH s AS (" + INGEST_SCHEDULE_FEEDS_SQL + "),\n"
        + "h AS (" + MATCH_HEADERS_SQL + "),\n"
        + r"""
seasons AS (SELECT DISTINCT league_id, season FROM s),
j AS (
  SELECT COALESCE(s.league_id, h.league_id) AS league_id, COALESCE(s.match_id, h.match_id) AS match_id,
         s.match_status, s.team_a AS sa, s.team_b AS sb, h.team_a AS da, h.team_b AS db, h.season AS d_season,
         s.match_id IS NOT NULL AS in_s, h.match_id IS NOT NULL AS in_d
  FROM s FULL OUTER JOIN h ON s.league_id = h.league_id AND s.match_id = h.match_id
)
SELECT j.league_id, j.match_id,
       CASE WHEN in_s AND in_d THEN 'both' WHEN in_s THEN 'schedule_only' ELSE 'document_only' END AS status,
       j.match_status AS schedule_status,
       CASE WHEN in_s AND in_d THEN list_sort([sa, sb]) = list_sort([da, db]) END AS teams_agree
FROM j LEFT JOIN seasons c ON c.league_id = j.league_id AND c.season = j.d_season
WHERE in_s OR c.season IS NOT NULL
""")


SCHEDULE_RECONCILIATION_SQL = _reconciliation_sql()

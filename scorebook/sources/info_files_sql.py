"""Reference SQL (DuckDB dialect) for the key/value match info files, used to test them."""

INGEST_INFO_CSV_SQL = r"""
WITH lines AS (
  SELECT file_name, UNNEST(regexp_split_to_array(body, '\r?\n')) AS line,
         generate_subscripts(regexp_split_to_array(body, '\r?\n'), 1) AS line_no
  FROM info_csv
),
info AS (
  SELECT file_name, line_no, regexp_extract(line, '^info,([^,]*)', 1) AS key,
         regexp_extract(line, '^info,[^,]*,(.*)$', 1) AS raw
  FROM lines WHERE starts_with(line, 'info,')
),
vals AS (
  SELECT file_name, line_no, key,
         CASE WHEN starts_with(raw, '"') THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)"', 1), '""', '"')
              ELSE NULLIF(split_part(raw, ',', 1), '') END AS value
  FROM info
),
per AS (
  SELECT file_name,
         list(value ORDER BY line_no) FILTER (WHERE key = 'team') AS teams,
         count(*) FILTER (WHERE key = 'winner') AS winners,
         (list(value ORDER BY line_no DESC) FILTER (WHERE key = 'venue'))[1] AS venue,
         (list(value ORDER BY line_no DESC) FILTER (WHERE key = 'city'))[1] AS city,
         (list(value ORDER BY line_no DESC) FILTER (WHERE key = 'toss_winner'))[1] AS toss_winner,
         (list(value ORDER BY line_no DESC) FILTER (WHERE key = 'toss_decision'))[1] AS toss_decision,
         (list(value ORDER BY line_no DESC) FILTER (WHERE key = 'winner'))[1] AS winner,
         (list(value ORDER BY line_no DESC) FILTER (WHERE key = 'season'))[1] AS season,
         (list(value ORDER BY line_no DESC) FILTER (WHERE key = 'date'))[1] AS date
  FROM vals GROUP BY file_name
)
SELECT file_name, regexp_extract(file_name, '^([^_.]*)', 1) AS match_id,
       CAST(CASE WHEN regexp_full_match(COALESCE(season, ''), '\d+') THEN TRY_CAST(season AS INTEGER)
                 WHEN regexp_full_match(COALESCE(season, ''), '\d{4}/\d{2}') THEN CAST(season[1:4] AS INTEGER) + 1
                 ELSE 2020 END AS INTEGER) AS season,
       CAST(TRY_STRPTIME(date, '%Y/%m/%d') AS DATE) AS match_date,
       teams[1] AS team1,
       list_filter(teams, lambda t: t != teams[1])[-1] AS team2,
       venue, city, toss_winner, toss_decision, winner
FROM per WHERE winners > 0
"""

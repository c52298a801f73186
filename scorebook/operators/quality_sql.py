"""Reference SQL (DuckDB dialect) for the data-quality reports."""

from scorebook.operators.history_sql import _BASE
from scorebook.operators.scorecards_sql import DOCS_CTE

SEASON_QUALITY_SQL = r"""
WITH rows AS (
  SELECT m.league_id, regexp_replace(m.file_name, '\.json$', '') AS match_id,
         CAST(year(TRY_CAST(replace(trim(m.info.dates[1]), '/', '-') AS DATE)) AS INTEGER) AS season,
         COALESCE(COALESCE(av.canonical, m.info.venue), 'Unknown Venue') AS venue,
         COALESCE(aw.canonical, m.info.outcome.winner) AS winner
  FROM match_docs m
  LEFT JOIN team_aliases av ON av.alias = m.info.venue
  LEFT JOIN team_aliases aw ON aw.alias = m.info.outcome.winner
)
SELECT league_id, season, CAST(COUNT(DISTINCT match_id) AS BIGINT) AS matches,
       CAST(COUNT(DISTINCT CASE WHEN winner IS NOT NULL THEN match_id END) AS BIGINT) AS completed_matches,
       CAST(COUNT(DISTINCT venue) AS BIGINT) AS unique_venues,
       CAST(COUNT(*) - COUNT(DISTINCT match_id) AS BIGINT) AS duplicate_match_ids
FROM rows GROUP BY league_id, season
"""

QUALITY_SUMMARY_SQL = _BASE + """,
landed AS (
  SELECT league_id, COUNT(*) AS landed_rows, COUNT(DISTINCT file_name) AS distinct_matches,
         COUNT(DISTINCT (file_name, landed_at)) AS distinct_rows
  FROM match_docs GROUP BY league_id
),
m AS (
  SELECT league_id, SUM(CASE WHEN winner IS NULL THEN 1 ELSE 0 END) AS nw,
         SUM(CASE WHEN result_type = 'completed' THEN 1 ELSE 0 END) AS fc
  FROM mt GROUP BY league_id
)
SELECT l.league_id, CAST(landed_rows AS BIGINT) AS landed_rows, CAST(distinct_matches AS BIGINT) AS distinct_matches,
       CAST(landed_rows - distinct_rows AS BIGINT) AS exact_duplicate_rows,
       CAST(landed_rows - distinct_matches AS BIGINT) AS duplicate_ids,
       CAST(COALESCE(nw, 0) AS BIGINT) AS matches_without_winner,
       CAST(COALESCE(fc, 0) AS BIGINT) AS feature_candidates
FROM landed l LEFT JOIN m USING (league_id)
"""

LATE_ARRIVALS_SQL = "WITH " + DOCS_CTE + r""",
d AS (
  SELECT league_id, landed_at, TRY_CAST(replace(trim(info.dates[1]), '/', '-') AS DATE) AS match_date FROM docs
)
SELECT league_id, CAST(year(match_date) AS INTEGER) AS season, CAST(COUNT(*) AS BIGINT) AS documents,
       CAST(SUM(CASE WHEN landed_at >= CAST(match_date AS TIMESTAMP) + INTERVAL 7 DAY THEN 1 ELSE 0 END) AS BIGINT)
         AS late,
       CAST(COALESCE(MAX(date_diff('day', match_date, CAST(landed_at AS DATE))), 0) AS BIGINT) AS max_lag_days
FROM d WHERE match_date IS NOT NULL GROUP BY ALL
"""


def _missingness_sql() -> str:
    from scorebook.operators.scorecards_sql import (DELIVERIES_CTE, HEADERS_CTE, MATCH_TABLE_CTE,
                                                     TOTALS_CTE)

    # Columns of the match table other than league_id (none of them is floating point).
    cols = ["match_id", "date", "season", "venue", "city", "team_a", "team_b", "winner", "result_type",
            "toss_winner", "toss_decision", "is_playoff", "team_a_runs", "team_a_wickets", "team_b_runs",
            "team_b_wickets"]
    parts = "\n  UNION ALL\n".join(
        f"  SELECT league_id, '{c}' AS \"column\", AVG(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate "
        f"FROM mt GROUP BY league_id" for c in cols)
    return ("WITH " + DOCS_CTE + "," + DELIVERIES_CTE + "," + TOTALS_CTE + "," + HEADERS_CTE + ","
            + MATCH_TABLE_CTE + ",\nlong AS (\n" + parts + "\n)\n"
            + "SELECT league_id, \"column\", missing_rate, CAST(row_number() OVER (PARTITION BY league_id "
            + "ORDER BY missing_rate DESC, \"column\" ASC) AS INTEGER) AS rank FROM long\n")


MISSINGNESS_SQL = _missingness_sql()

"""Reference SQL (DuckDB dialect) for the feature audit."""

FEATURE_AUDIT_SQL = """
WITH sets AS (
  SELECT 'prematch_core' AS feature_set, ['preseason', 'match_eve'] AS levels
  UNION ALL SELECT 'toss_confirmed_xi', ['preseason', 'match_eve', 'toss_confirmed']
)
SELECT s.feature_set, r."column", r.availability, r.family, r.description,
       list_contains(s.levels, r.availability) AND r."column" NOT IN ('match_id', 'date', 'label') AS allowed
FROM feature_registry r, sets s
"""

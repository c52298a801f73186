"""Reference SQL (DuckDB dialect) for the scorecard queries, used to test them.

Each constant is a complete statement over views named like the landed tables
(``match_docs``, ``team_aliases``, ...).  The shared common table expressions
below are plain text pieces of those statements.
"""

# Current documents: the latest landed row per (league, file).
DOCS_CTE = r"""
docs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT m.*, regexp_replace(m.file_name, '\.json$', '') AS match_id,
           row_number() OVER (PARTITION BY m.league_id, m.file_name ORDER BY m.landed_at DESC) AS rn
    FROM match_docs m)
  WHERE rn = 1
)"""

# Innings and deliveries in document order, with canonical batting team.
DELIVERIES_CTE = r"""
inn AS (
  SELECT league_id, match_id, UNNEST(innings) AS inn, generate_subscripts(innings, 1) AS innings_no FROM docs
),
inn_list AS (
  SELECT i.league_id, i.match_id, CAST(i.innings_no AS INTEGER) AS innings_no,
         COALESCE(a.canonical, i.inn.team) AS batting_team, i.inn.overs AS overs
  FROM inn i LEFT JOIN team_aliases a ON a.alias = i.inn.team
),
ov AS (
  SELECT league_id, match_id, innings_no, UNNEST(overs) AS o, generate_subscripts(overs, 1) AS over_pos
  FROM inn_list
),
dl AS (
  SELECT league_id, match_id, innings_no, COALESCE(o.over, 0) AS over, over_pos,
         UNNEST(o.deliveries) AS d, generate_subscripts(o.deliveries, 1) AS del_pos
  FROM ov
),
deliv AS (
  SELECT league_id, match_id, innings_no, over,
         COALESCE(d.runs.total, 0) AS total_runs,
         COALESCE(len(d.wickets), 0) AS n_wickets,
         (COALESCE(d.extras.wides, 0) = 0 AND COALESCE(d.extras.noballs, 0) = 0) AS legal
  FROM dl
)"""

TOTALS_CTE = r"""
agg AS (
  SELECT league_id, match_id, innings_no,
         SUM(total_runs) AS runs, SUM(n_wickets) AS wickets, SUM(CASE WHEN legal THEN 1 ELSE 0 END) AS balls,
         SUM(CASE WHEN over < 6 THEN total_runs ELSE 0 END) AS powerplay_runs,
         SUM(CASE WHEN over < 6 THEN n_wickets ELSE 0 END) AS powerplay_wickets
  FROM deliv GROUP BY league_id, match_id, innings_no
),
tot AS (
  SELECT * FROM (
    SELECT l.league_id, l.match_id, l.batting_team, l.innings_no,
           CAST(COALESCE(g.runs, 0) AS BIGINT) AS runs, CAST(COALESCE(g.wickets, 0) AS BIGINT) AS wickets,
           CAST(COALESCE(g.balls, 0) AS BIGINT) AS balls,
           CAST(COALESCE(g.powerplay_runs, 0) AS BIGINT) AS powerplay_runs,
           CAST(COALESCE(g.powerplay_wickets, 0) AS BIGINT) AS powerplay_wickets,
           row_number() OVER (PARTITION BY l.league_id, l.match_id, l.batting_team ORDER BY l.innings_no DESC) AS rk
    FROM inn_list l LEFT JOIN agg g USING (league_id, match_id, innings_no))
  WHERE rk = 1
)"""

HEADERS_CTE = r"""
raw AS (
  SELECT league_id, match_id, TRY_CAST(replace(trim(info.dates[1]), '/', '-') AS DATE) AS date,
         info.teams[1] AS ta, info.teams[2] AS tb, info.venue AS v, info.city AS city,
         info.toss.winner AS tw, info.toss.decision AS toss_decision, info.outcome.winner AS w,
         info.outcome.result AS result, info.event.stage AS stage,
         CAST(info.event.match_number AS INTEGER) AS match_number, info.player_of_match[1] AS player_of_match
  FROM docs
),
hdr AS (
  SELECT r.league_id, r.match_id, r.date, CAST(year(r.date) AS INTEGER) AS season,
         COALESCE(a1.canonical, r.ta) AS team_a, COALESCE(a2.canonical, r.tb) AS team_b,
         COALESCE(COALESCE(av.canonical, r.v), 'Unknown Venue') AS venue, r.city,
         COALESCE(atw.canonical, r.tw) AS toss_winner, r.toss_decision,
         COALESCE(aw.canonical, r.w) AS winner,
         CASE WHEN r.result = 'no result' THEN 'no_result'
              WHEN COALESCE(aw.canonical, r.w) IS NULL THEN 'tie' ELSE 'completed' END AS result_type,
         COALESCE(length(r.stage) > 0, false) AS is_playoff, r.match_number, r.player_of_match
  FROM raw r
  LEFT JOIN team_aliases a1 ON a1.alias = r.ta
  LEFT JOIN team_aliases a2 ON a2.alias = r.tb
  LEFT JOIN team_aliases av ON av.alias = r.v
  LEFT JOIN team_aliases atw ON atw.alias = r.tw
  LEFT JOIN team_aliases aw ON aw.alias = r.w
)"""

MATCH_TABLE_CTE = r"""
mt AS (
  SELECT h.*, ta.runs AS team_a_runs, ta.wickets AS team_a_wickets, tb.runs AS team_b_runs,
         tb.wickets AS team_b_wickets, ta.balls AS a_balls, tb.balls AS b_balls,
         ta.powerplay_runs AS a_pp_runs, ta.powerplay_wickets AS a_pp_wkts,
         tb.powerplay_runs AS b_pp_runs, tb.powerplay_wickets AS b_pp_wkts,
         ta.innings_no AS a_inn, tb.innings_no AS b_inn
  FROM hdr h
  LEFT JOIN tot ta ON ta.league_id = h.league_id AND ta.match_id = h.match_id AND ta.batting_team = h.team_a
  LEFT JOIN tot tb ON tb.league_id = h.league_id AND tb.match_id = h.match_id AND tb.batting_team = h.team_b
)"""

INGEST_MATCH_DOCS_SQL = r"""
WITH counts AS (
  SELECT league_id, regexp_replace(file_name, '\.json$', '') AS match_id, COUNT(*) AS copies
  FROM match_docs GROUP BY ALL
), """ + DOCS_CTE + r"""
SELECT d.league_id, d.match_id, d.landed_at,
       TRY_CAST(replace(trim(d.info.dates[1]), '/', '-') AS DATE) AS match_date,
       CAST(COALESCE(len(d.innings), 0) AS INTEGER) AS n_innings,
       CAST(COALESCE((SELECT SUM(COALESCE(len(o.deliveries), 0))
                      FROM (SELECT UNNEST(i.overs) AS o FROM (SELECT UNNEST(d.innings) AS i))), 0) AS BIGINT)
         AS n_deliveries,
       CAST(c.copies AS BIGINT) AS copies
FROM docs d JOIN counts c USING (league_id, match_id)
"""

MATCH_HEADERS_SQL = "WITH " + DOCS_CTE + "," + HEADERS_CTE + "\nSELECT * FROM hdr\n"

INNINGS_TOTALS_SQL = (
    "WITH " + DOCS_CTE + "," + DELIVERIES_CTE + "," + TOTALS_CTE
    + "\nSELECT league_id, match_id, batting_team, innings_no, runs, wickets, balls,"
    + " CAST(balls // 6 AS DOUBLE) + (balls % 6) / 10.0 AS overs, powerplay_runs, powerplay_wickets FROM tot\n"
)

MATCH_TABLE_SQL = (
    "WITH " + DOCS_CTE + "," + DELIVERIES_CTE + "," + TOTALS_CTE + "," + HEADERS_CTE + "," + MATCH_TABLE_CTE
    + """
SELECT league_id, match_id, date, season, venue, city, team_a, team_b, winner, result_type, toss_winner,
       toss_decision, is_playoff, team_a_runs, team_a_wickets, team_b_runs, team_b_wickets
FROM mt
"""
)

CANONICAL_NAMES_SQL = "WITH " + DOCS_CTE + r""",
named AS (
  SELECT DISTINCT league_id, match_id, role, raw_name FROM (
    SELECT league_id, match_id, 'team' AS role, info.teams[1] AS raw_name FROM docs
    UNION ALL SELECT league_id, match_id, 'team', info.teams[2] FROM docs
    UNION ALL SELECT league_id, match_id, 'winner', info.outcome.winner FROM docs
    UNION ALL SELECT league_id, match_id, 'toss_winner', info.toss.winner FROM docs
    UNION ALL SELECT league_id, match_id, 'venue', info.venue FROM docs)
  WHERE raw_name IS NOT NULL
)
SELECT n.league_id, n.match_id, n.role, n.raw_name, COALESCE(a.canonical, n.raw_name) AS canonical,
       COALESCE(a.canonical, n.raw_name) <> n.raw_name AS changed
FROM named n LEFT JOIN team_aliases a ON a.alias = n.raw_name
"""

LINEUPS_SQL = "WITH " + DOCS_CTE + r""",
sheets AS (
  SELECT league_id, match_id, info.registry.people AS people, UNNEST(info.players) AS s FROM docs
),
rows AS (
  SELECT league_id, match_id, people, s.team AS raw_team, UNNEST(s.names) AS player_name,
         generate_subscripts(s.names, 1) - 1 AS slot
  FROM sheets
)
SELECT r.league_id, r.match_id, COALESCE(a.canonical, r.raw_team) AS team, CAST(r.slot AS INTEGER) AS slot,
       CASE WHEN r.player_name IS NULL THEN NULL
            ELSE COALESCE(list_filter(COALESCE(r.people, []), lambda p: p.name = r.player_name)[1].id, r.player_name)
       END AS player_id,
       r.player_name
FROM rows r LEFT JOIN team_aliases a ON a.alias = r.raw_team
"""


def _player_id(name: str) -> str:
    """SQL for the registry id of ``name`` in the row's ``people`` list, falling back to the name."""
    return (f"CASE WHEN {name} IS NULL THEN NULL ELSE "
            f"COALESCE(list_filter(COALESCE(people, []), lambda p: p.name = {name})[1].id, {name}) END")


# Every delivery with resolved ids and extras defaulted, numbered in document order per innings.
DELIVERY_ROWS_CTE = r"""
dinn AS (
  SELECT league_id, match_id, info.registry.people AS people, UNNEST(innings) AS inn,
         generate_subscripts(innings, 1) AS innings_no
  FROM docs
),
dinn2 AS (
  SELECT i.league_id, i.match_id, i.people, CAST(i.innings_no AS INTEGER) AS innings_no,
         COALESCE(a.canonical, i.inn.team) AS batting_team, i.inn.overs AS overs
  FROM dinn i LEFT JOIN team_aliases a ON a.alias = i.inn.team
),
dov AS (
  SELECT league_id, match_id, people, innings_no, batting_team, UNNEST(overs) AS o,
         generate_subscripts(overs, 1) AS over_pos
  FROM dinn2
),
ddl AS (
  SELECT league_id, match_id, people, innings_no, batting_team, COALESCE(o.over, 0) AS over, over_pos,
         UNNEST(o.deliveries) AS d, generate_subscripts(o.deliveries, 1) AS del_pos
  FROM dov
),
drows AS (
  SELECT league_id, match_id, innings_no, batting_team, CAST(over AS INTEGER) AS over,
         CAST(row_number() OVER (PARTITION BY league_id, match_id, innings_no ORDER BY over_pos, del_pos)
              AS INTEGER) AS seq,
         """ + _player_id("d.batter") + r""" AS batter_id,
         """ + _player_id("d.non_striker") + r""" AS non_striker_id,
         """ + _player_id("d.bowler") + r""" AS bowler_id,
         d.batter AS batter_name,
         CAST(COALESCE(d.runs.batter, 0) AS INTEGER) AS bat_runs,
         CAST(COALESCE(d.runs.total, 0) AS INTEGER) AS total_runs,
         CAST(COALESCE(d.extras.wides, 0) AS INTEGER) AS wides,
         CAST(COALESCE(d.extras.noballs, 0) AS INTEGER) AS noballs,
         CAST(COALESCE(d.extras.byes, 0) AS INTEGER) AS byes,
         CAST(COALESCE(d.extras.legbyes, 0) AS INTEGER) AS legbyes,
         CAST(COALESCE(len(d.wickets), 0) AS INTEGER) AS n_wickets,
         """ + _player_id("d.wickets[1].player_out") + r""" AS player_out_id,
         d.wickets[1].kind AS wicket_kind,
         d.wickets AS wickets, people
  FROM ddl
),
kept AS (
  SELECT r.* FROM drows r JOIN tot t USING (league_id, match_id, innings_no)
)"""

_SCORECARD_WITH = "WITH " + DOCS_CTE + "," + DELIVERIES_CTE + "," + TOTALS_CTE + "," + DELIVERY_ROWS_CTE

DELIVERIES_SQL = _SCORECARD_WITH + r"""
SELECT league_id, match_id, innings_no, batting_team, over, seq, batter_id, non_striker_id, bowler_id,
       bat_runs, total_runs, wides, noballs, byes, legbyes, n_wickets, player_out_id, wicket_kind
FROM drows
"""

CLASSIFY_DELIVERIES_SQL = _SCORECARD_WITH + r"""
SELECT league_id, match_id, innings_no, seq,
       CASE WHEN over < 6 THEN 'pp' WHEN over < 15 THEN 'mid' ELSE 'death' END AS phase,
       wides = 0 AS faced,
       wides = 0 AND noballs = 0 AS legal,
       bat_runs + wides + noballs AS conceded,
       wides = 0 AND noballs = 0 AND total_runs = 0 AS dot,
       CAST(len(list_filter(COALESCE(wickets, []), lambda w: w.kind IN
            ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket'))) AS INTEGER)
         AS credited_wickets
FROM drows
"""

BATTING_ORDER_SQL = _SCORECARD_WITH + r""",
apps AS (
  SELECT league_id, match_id, batting_team, batter_id AS player_id, seq * 2 AS k FROM kept
  WHERE batter_id IS NOT NULL
  UNION ALL
  SELECT league_id, match_id, batting_team, non_striker_id, seq * 2 + 1 FROM kept WHERE non_striker_id IS NOT NULL
),
firsts AS (
  SELECT league_id, match_id, batting_team, player_id, MIN(k) AS k FROM apps
  GROUP BY league_id, match_id, batting_team, player_id
)
SELECT league_id, match_id, batting_team, player_id,
       CAST(row_number() OVER (PARTITION BY league_id, match_id, batting_team ORDER BY k) AS INTEGER) AS position
FROM firsts
"""

BATTING_CARDS_SQL = _SCORECARD_WITH + r""",
striker AS (
  SELECT league_id, match_id, batting_team, batter_id AS player_id, MIN(batter_name) AS name,
         SUM(bat_runs) AS runs, SUM(CASE WHEN wides = 0 THEN 1 ELSE 0 END) AS balls,
         SUM(CASE WHEN bat_runs = 4 THEN 1 ELSE 0 END) AS fours,
         SUM(CASE WHEN bat_runs = 6 THEN 1 ELSE 0 END) AS sixes,
         SUM(CASE WHEN over < 6 THEN bat_runs ELSE 0 END) AS pp,
         SUM(CASE WHEN over >= 6 AND over < 15 THEN bat_runs ELSE 0 END) AS mid,
         SUM(CASE WHEN over >= 15 THEN bat_runs ELSE 0 END) AS death
  FROM kept WHERE batter_id IS NOT NULL
  GROUP BY league_id, match_id, batting_team, batter_id
),
wk AS (
  SELECT league_id, match_id, batting_team, people, UNNEST(wickets) AS w FROM kept WHERE wickets IS NOT NULL
),
outs AS (
  SELECT league_id, match_id, batting_team, """ + _player_id("w.player_out") + r""" AS player_id,
         MIN(w.player_out) AS name
  FROM wk WHERE w.player_out IS NOT NULL
  GROUP BY ALL
),
everyone AS (
  SELECT league_id, match_id, batting_team, player_id FROM striker
  UNION
  SELECT league_id, match_id, batting_team, player_id FROM outs
)
SELECT e.league_id, e.match_id, e.batting_team, e.player_id,
       CASE WHEN s.name IS NULL THEN o.name WHEN o.name IS NULL THEN s.name ELSE LEAST(s.name, o.name) END
         AS player_name,
       CAST(COALESCE(s.runs, 0) AS BIGINT) AS runs, CAST(COALESCE(s.balls, 0) AS BIGINT) AS balls,
       CAST(COALESCE(s.fours, 0) AS BIGINT) AS fours, CAST(COALESCE(s.sixes, 0) AS BIGINT) AS sixes,
       CAST(o.player_id IS NOT NULL AS INTEGER) AS dismissed,
       CAST(COALESCE(s.pp, 0) AS BIGINT) AS phase_runs_pp, CAST(COALESCE(s.mid, 0) AS BIGINT) AS phase_runs_mid,
       CAST(COALESCE(s.death, 0) AS BIGINT) AS phase_runs_death
FROM everyone e
LEFT JOIN striker s USING (league_id, match_id, batting_team, player_id)
LEFT JOIN (SELECT league_id, match_id, batting_team, player_id, MIN(name) AS name FROM outs GROUP BY ALL) o
  USING (league_id, match_id, batting_team, player_id)
"""

BOWLING_CARDS_SQL = _SCORECARD_WITH + r""",
cls AS (
  SELECT league_id, match_id, batting_team, bowler_id,
         CASE WHEN over < 6 THEN 'pp' WHEN over < 15 THEN 'mid' ELSE 'death' END AS phase,
         CAST(wides = 0 AND noballs = 0 AS INTEGER) AS legal,
         bat_runs + wides + noballs AS conceded,
         CAST(wides = 0 AND noballs = 0 AND total_runs = 0 AS INTEGER) AS dot,
         len(list_filter(COALESCE(wickets, []), lambda w: w.kind IN
             ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket'))) AS credited
  FROM kept WHERE bowler_id IS NOT NULL
),
g AS (
  SELECT league_id, match_id, batting_team, bowler_id AS player_id,
         CAST(SUM(legal) AS BIGINT) AS balls, CAST(SUM(conceded) AS BIGINT) AS runs_conceded,
         CAST(SUM(credited) AS BIGINT) AS wickets, CAST(SUM(dot) AS BIGINT) AS dot_balls,
         CAST(SUM(CASE WHEN phase = 'pp' THEN conceded ELSE 0 END) AS BIGINT) AS phase_runs_pp,
         CAST(SUM(CASE WHEN phase = 'mid' THEN conceded ELSE 0 END) AS BIGINT) AS phase_runs_mid,
         CAST(SUM(CASE WHEN phase = 'death' THEN conceded ELSE 0 END) AS BIGINT) AS phase_runs_death,
         CAST(SUM(CASE WHEN phase = 'pp' THEN legal ELSE 0 END) AS BIGINT) AS phase_balls_pp,
         CAST(SUM(CASE WHEN phase = 'mid' THEN legal ELSE 0 END) AS BIGINT) AS phase_balls_mid,
         CAST(SUM(CASE WHEN phase = 'death' THEN legal ELSE 0 END) AS BIGINT) AS phase_balls_death
  FROM cls GROUP BY league_id, match_id, batting_team, bowler_id
)
SELECT *, CAST(balls // 6 AS DOUBLE) + (balls % 6) / 10.0 AS overs,
       CASE WHEN balls = 0 THEN 0.0 ELSE 6.0 * runs_conceded / balls END AS economy,
       CASE WHEN balls = 0 THEN 0.0 ELSE dot_balls / balls END AS dot_ball_pct
FROM g
"""

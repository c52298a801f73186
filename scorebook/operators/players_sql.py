"""Reference SQL (DuckDB dialect) for the player career counts, used to test them.

It counts earlier events by brute force: every probe is joined with all of
the same player's events in the league and keeps the strictly earlier ones.
"""

from scorebook.operators.history_sql import TEAM_HISTORY_SQL
from scorebook.operators.scorecards_sql import (BATTING_CARDS_SQL, BATTING_ORDER_SQL, BOWLING_CARDS_SQL,
                                                 LINEUPS_SQL)

PLAYER_HISTORY_SQL = (
    "WITH th AS (" + TEAM_HISTORY_SQL + "),\n"
    + "lu AS (" + LINEUPS_SQL + "),\n"
    + "bc AS (" + BATTING_CARDS_SQL + "),\n"
    + "bw AS (" + BOWLING_CARDS_SQL + "),\n"
    + "bo AS (" + BATTING_ORDER_SQL + "),\n"
    + r"""
hm AS (SELECT DISTINCT league_id, match_id, date FROM th),
probes AS (
  SELECT DISTINCT l.league_id, l.match_id, l.player_id, h.date
  FROM lu l JOIN hm h USING (league_id, match_id) WHERE l.player_id IS NOT NULL
),
bat AS (
  SELECT b.league_id, b.match_id, b.player_id, h.date, COALESCE(o.position, 8) AS position
  FROM bc b JOIN hm h USING (league_id, match_id)
  LEFT JOIN bo o USING (league_id, match_id, batting_team, player_id)
),
bowl AS (
  SELECT w.league_id, w.match_id, w.player_id, h.date FROM bw w JOIN hm h USING (league_id, match_id)
),
app AS (
  SELECT p.league_id, p.match_id, p.player_id, COUNT(e.match_id) AS n
  FROM probes p LEFT JOIN probes e ON e.league_id = p.league_id AND e.player_id = p.player_id
       AND (e.date < p.date OR (e.date = p.date AND e.match_id < p.match_id))
  GROUP BY ALL
),
bi AS (
  SELECT p.league_id, p.match_id, p.player_id, COUNT(e.match_id) AS n, AVG(e.position) AS mean_position
  FROM probes p LEFT JOIN bat e ON e.league_id = p.league_id AND e.player_id = p.player_id
       AND (e.date < p.date OR (e.date = p.date AND e.match_id < p.match_id))
  GROUP BY ALL
),
wi AS (
  SELECT p.league_id, p.match_id, p.player_id, COUNT(e.match_id) AS n
  FROM probes p LEFT JOIN bowl e ON e.league_id = p.league_id AND e.player_id = p.player_id
       AND (e.date < p.date OR (e.date = p.date AND e.match_id < p.match_id))
  GROUP BY ALL
)
SELECT a.league_id, a.match_id, a.player_id, CAST(a.n AS BIGINT) AS appearances,
       CAST(b.n AS BIGINT) AS batting_innings, CAST(w.n AS BIGINT) AS bowling_innings,
       CAST(b.mean_position AS DOUBLE) AS mean_position
FROM app a JOIN bi b USING (league_id, match_id, player_id) JOIN wi w USING (league_id, match_id, player_id)
""")


def _ranked_lineup_sql(order: str, keep: int) -> str:
    return (
        "WITH ph AS (" + PLAYER_HISTORY_SQL + "),\n"
        + "lu AS (" + LINEUPS_SQL + "),\n"
        + "th AS (" + TEAM_HISTORY_SQL + "),\n"
        + r"""
sides AS (SELECT DISTINCT league_id, match_id, team FROM th),
j AS (
  SELECT l.league_id, l.match_id, l.team, l.slot, l.player_id, p.mean_position, p.batting_innings,
         p.bowling_innings, p.appearances
  FROM lu l JOIN sides s USING (league_id, match_id, team) JOIN ph p USING (league_id, match_id, player_id)
)
SELECT league_id, match_id, team, rank, player_id FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY league_id, match_id, team ORDER BY """ + order + r""") AS INTEGER)
         AS rank
  FROM j)
WHERE rank <= """ + str(keep) + "\n")


TOP_BATTERS_SQL = _ranked_lineup_sql(
    "COALESCE(mean_position, 7.5) + CASE WHEN batting_innings = 0 THEN 2 ELSE 0 END, appearances DESC, slot", 7)
TOP_BOWLERS_SQL = _ranked_lineup_sql("bowling_innings DESC, appearances DESC, slot", 6)


def _probable_lineup_sql() -> str:
    from scorebook.sources.schedule_sql import UPCOMING_FIXTURES_SQL

    return (
        "WITH fx AS (" + UPCOMING_FIXTURES_SQL + "),\n"
        + "lu AS (" + LINEUPS_SQL + "),\n"
        + "th AS (" + TEAM_HISTORY_SQL + "),\n"
        + r"""
hm AS (SELECT DISTINCT league_id, match_id, team, date, season FROM th),
sides AS (
  SELECT league_id, match_id AS fixture_id, match_date, season, team_a AS team FROM fx
  UNION
  SELECT league_id, match_id, match_date, season, team_b FROM fx
),
past AS (
  SELECT s.league_id, s.fixture_id, s.team, s.season AS fixture_season, h.match_id, h.date, h.season
  FROM sides s JOIN hm h ON h.league_id = s.league_id AND h.team = s.team AND h.date < s.match_date
),
chosen AS (
  SELECT * FROM past p
  WHERE p.season = p.fixture_season
     OR NOT EXISTS (SELECT 1 FROM past q WHERE q.league_id = p.league_id AND q.fixture_id = p.fixture_id
                    AND q.team = p.team AND q.season = q.fixture_season)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league_id, fixture_id, team ORDER BY date DESC, match_id DESC) AS rk
  FROM chosen
),
pl AS (
  SELECT r.league_id, r.fixture_id, r.team, r.rk, l.player_id, l.slot
  FROM ranked r JOIN lu l ON l.league_id = r.league_id AND l.match_id = r.match_id AND l.team = r.team
  WHERE r.rk <= 5
),
per AS (
  SELECT league_id, fixture_id, team, player_id, SUM(1 + 1.0 / rk) AS score, MIN(rk * 1000 + slot) AS newest
  FROM pl GROUP BY ALL
)
SELECT league_id, match_id, team, rank, player_id, score FROM (
  SELECT league_id, fixture_id AS match_id, team, player_id, CAST(score AS DOUBLE) AS score,
         CAST(row_number() OVER (PARTITION BY league_id, fixture_id, team ORDER BY score DESC, newest) AS INTEGER)
           AS rank
  FROM per)
WHERE rank <= 11
""")


PROBABLE_LINEUP_SQL = _probable_lineup_sql()


def _n(x: str, s: float) -> str:
    return f"least(greatest({x} / {s}, 0.0), 2.0)"


def _last5(where: str, value: str, alias: str) -> str:
    return (f"SELECT league_id, match_id, team, player_id, AVG({value}) AS {alias} FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY league_id, match_id, team, player_id "
            f"ORDER BY hd DESC, hm DESC) AS k FROM pairs WHERE {where}) WHERE k <= 5 GROUP BY ALL")


BATTING_FORM_SQL = (
    "WITH th AS (" + TEAM_HISTORY_SQL + "),\n"
    + "lu AS (" + LINEUPS_SQL + "),\n"
    + "bc AS (" + BATTING_CARDS_SQL + "),\n"
    + r"""
probes AS (
  SELECT DISTINCT l.league_id, l.match_id, l.team, l.player_id, t.date, t.venue, t.opponent
  FROM lu l JOIN th t ON t.league_id = l.league_id AND t.match_id = l.match_id AND t.team = l.team
  WHERE l.player_id IS NOT NULL
),
hist AS (
  SELECT b.league_id, b.match_id, b.player_id, b.runs, b.balls, t.date, t.venue, t.opponent
  FROM bc b JOIN th t ON t.league_id = b.league_id AND t.match_id = b.match_id AND t.team = b.batting_team
),
pairs AS (
  SELECT p.league_id, p.match_id, p.team, p.player_id, p.venue AS pv, p.opponent AS po,
         h.runs, h.balls, h.venue, h.opponent, h.date AS hd, h.match_id AS hm
  FROM probes p JOIN hist h ON h.league_id = p.league_id AND h.player_id = p.player_id
       AND (h.date < p.date OR (h.date = p.date AND h.match_id < p.match_id))
),
r5 AS (""" + _last5("true", "runs", "r") + r"""),
s5 AS (""" + _last5("true", "CASE WHEN balls > 0 THEN 100.0 * runs / balls END", "sr") + r"""),
v5 AS (""" + _last5("venue = pv", "runs", "v") + r"""),
o5 AS (""" + _last5("opponent = po", "runs", "o") + r"""),
vals AS (
  SELECT p.league_id, p.match_id, p.team, p.player_id, COALESCE(r5.r, 20.0) AS r, COALESCE(s5.sr, 110.0) AS sr,
         COALESCE(v5.v, r5.r, 20.0) AS v, COALESCE(o5.o, r5.r, 20.0) AS o
  FROM probes p
  LEFT JOIN r5 USING (league_id, match_id, team, player_id)
  LEFT JOIN s5 USING (league_id, match_id, team, player_id)
  LEFT JOIN v5 USING (league_id, match_id, team, player_id)
  LEFT JOIN o5 USING (league_id, match_id, team, player_id)
)
SELECT league_id, match_id, team, player_id,
       0.45 * """ + _n("r", 35.0) + " + 0.35 * " + _n("sr", 145.0) + " + 0.20 * " + _n("v", 35.0) + r""" AS batting_form,
       0.6 * """ + _n("o", 35.0) + " + 0.4 * " + _n("v", 35.0) + r""" AS batting_matchup
FROM vals
""")


def _inv(x: str, s: float) -> str:
    return f"least(greatest(({s} - {x}) / {s}, 0.0), 2.0)"


BOWLING_FORM_SQL = (
    "WITH th AS (" + TEAM_HISTORY_SQL + "),\n"
    + "lu AS (" + LINEUPS_SQL + "),\n"
    + "bw AS (" + BOWLING_CARDS_SQL + "),\n"
    + r"""
probes AS (
  SELECT DISTINCT l.league_id, l.match_id, l.team, l.player_id, t.date, t.venue, t.opponent
  FROM lu l JOIN th t ON t.league_id = l.league_id AND t.match_id = l.match_id AND t.team = l.team
  WHERE l.player_id IS NOT NULL
),
hist AS (
  SELECT b.league_id, b.match_id, b.player_id, b.wickets, b.balls, b.economy, t.date, t.venue, t.opponent
  FROM bw b JOIN th t ON t.league_id = b.league_id AND t.match_id = b.match_id AND t.team = b.batting_team
),
pairs AS (
  SELECT p.league_id, p.match_id, p.team, p.player_id, p.venue AS pv, p.opponent AS po,
         h.wickets, h.balls, h.economy, h.venue, h.opponent, h.date AS hd, h.match_id AS hm
  FROM probes p JOIN hist h ON h.league_id = p.league_id AND h.player_id = p.player_id
       AND (h.date < p.date OR (h.date = p.date AND h.match_id < p.match_id))
),
w5 AS (""" + _last5("true", "wickets", "w") + r"""),
e5 AS (""" + _last5("true", "CASE WHEN balls > 0 THEN economy END", "e") + r"""),
ve5 AS (""" + _last5("venue = pv", "CASE WHEN balls > 0 THEN economy END", "ve") + r"""),
ow5 AS (""" + _last5("opponent = po", "wickets", "ow") + r"""),
vals AS (
  SELECT p.league_id, p.match_id, p.team, p.player_id, COALESCE(w5.w, 0.4) AS w, COALESCE(e5.e, 8.8) AS e,
         COALESCE(ve5.ve, e5.e, 8.8) AS ve, COALESCE(ow5.ow, w5.w, 0.4) AS ow
  FROM probes p
  LEFT JOIN w5 USING (league_id, match_id, team, player_id)
  LEFT JOIN e5 USING (league_id, match_id, team, player_id)
  LEFT JOIN ve5 USING (league_id, match_id, team, player_id)
  LEFT JOIN ow5 USING (league_id, match_id, team, player_id)
)
SELECT league_id, match_id, team, player_id,
       0.5 * """ + _n("w", 1.5) + " + 0.3 * " + _inv("e", 10.0) + " + 0.2 * " + _inv("ve", 10.0) + r""" AS bowling_form,
       0.6 * """ + _n("ow", 1.5) + " + 0.4 * " + _inv("ve", 10.0) + r""" AS bowling_matchup
FROM vals
""")


LINEUP_STRENGTH_SQL = (
    "WITH th AS (" + TEAM_HISTORY_SQL + "),\n"
    + "lu AS (" + LINEUPS_SQL + "),\n"
    + "ph AS (" + PLAYER_HISTORY_SQL + "),\n"
    + "tb AS (" + TOP_BATTERS_SQL + "),\n"
    + "tw AS (" + TOP_BOWLERS_SQL + "),\n"
    + "bf AS (" + BATTING_FORM_SQL + "),\n"
    + "wf AS (" + BOWLING_FORM_SQL + "),\n"
    + r"""
sides AS (SELECT DISTINCT league_id, match_id, team FROM th),
bat AS (
  SELECT t.league_id, t.match_id, t.team, f.batting_form, f.batting_matchup, p.appearances
  FROM tb t LEFT JOIN bf f USING (league_id, match_id, team, player_id) LEFT JOIN ph p USING (league_id, match_id, player_id)
),
bowl AS (
  SELECT t.league_id, t.match_id, t.team, f.bowling_form, f.bowling_matchup, p.appearances
  FROM tw t LEFT JOIN wf f USING (league_id, match_id, team, player_id) LEFT JOIN ph p USING (league_id, match_id, player_id)
),
ba AS (SELECT league_id, match_id, team, AVG(batting_form) AS f, AVG(batting_matchup) AS m FROM bat GROUP BY ALL),
wa AS (SELECT league_id, match_id, team, AVG(bowling_form) AS f, AVG(bowling_matchup) AS m FROM bowl GROUP BY ALL),
ex AS (
  SELECT league_id, match_id, team, AVG(appearances) AS xp FROM (
    SELECT league_id, match_id, team, appearances FROM bat UNION ALL
    SELECT league_id, match_id, team, appearances FROM bowl) GROUP BY ALL
),
kn AS (
  SELECT l.league_id, l.match_id, l.team, AVG(CASE WHEN p.appearances > 0 THEN 1.0 ELSE 0.0 END) AS ratio
  FROM (SELECT DISTINCT league_id, match_id, team, player_id FROM lu WHERE player_id IS NOT NULL) l
  JOIN sides s USING (league_id, match_id, team)
  LEFT JOIN ph p USING (league_id, match_id, player_id)
  GROUP BY ALL
)
SELECT s.league_id, s.match_id, s.team,
       COALESCE(ba.f, 0.5) AS batting_power, COALESCE(wa.f, 0.5) AS bowling_danger,
       COALESCE(ex.xp, 0.0) AS xi_experience, COALESCE(ba.f, 0.5) AS xi_batting_form,
       COALESCE(wa.f, 0.5) AS xi_bowling_form, COALESCE(ba.m, 0.5) AS xi_batting_vs_opponent,
       COALESCE(wa.m, 0.5) AS xi_bowling_vs_opponent, COALESCE(kn.ratio, 0.0) AS known_xi_ratio
FROM sides s
LEFT JOIN ba USING (league_id, match_id, team)
LEFT JOIN wa USING (league_id, match_id, team)
LEFT JOIN ex USING (league_id, match_id, team)
LEFT JOIN kn USING (league_id, match_id, team)
""")

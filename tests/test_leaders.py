"""Season leaders on made-up scorecards."""

from __future__ import annotations

from scorebook.operators import leaders


def test_ranks_and_rates(spark):
    headers = spark.createDataFrame([(1, "m1", "A", "B", 2026), (1, "m2", "A", "B", 2026), (1, "old", "A", "B", 2025)], "league_id long, match_id string, team_a string, team_b string, season int")
    lineups = spark.createDataFrame([(1, m, p) for m in ("m1", "m2", "old") for p in ("x", "y")], "league_id long, match_id string, player_id string")
    batting = spark.createDataFrame(
        [(1, "m1", "A", "x", "X", 30, 20, 1), (1, "m2", "A", "x", "X", 10, 20, 0), (1, "m1", "B", "y", "Y", 40, 0, 0), (1, "m1", "B", "z", "Z", 5, 5, 1), (1, "old", "B", "z", "Z", 99, 9, 0)],
        "league_id long, match_id string, batting_team string, player_id string, player_name string, runs long, balls long, dismissed int")
    rows = {r.player_id: r for r in leaders.batting_leaders(batting, lineups, headers, 2026).collect()}
    assert {k: (r["rank"], r.runs, r.matches, r.average, r.strike_rate, r.top_score) for k, r in rows.items()} == {
        "x": (1, 40, 2, 40.0, 100.0, 30), "y": (1, 40, 2, None, None, 40), "z": (3, 5, 1, 5.0, 100.0, 5)}
    bowling = spark.createDataFrame(
        [(1, "m1", "A", "y", 3, 22, 24), (1, "m2", "A", "y", 3, 20, 24), (1, "m1", "B", "x", 6, 42, 48), (1, "m2", "B", "w", 0, 1, 0)],
        "league_id long, match_id string, batting_team string, player_id string, wickets long, runs_conceded long, balls long")
    balls = spark.createDataFrame([(1, "x", "X"), (1, "y", "Y"), (1, "w", "W")], "league_id long, bowler_id string, bowler_name string")
    rows = {r.player_id: r for r in leaders.bowling_leaders(bowling, balls, lineups, headers, 2026).collect()}
    assert {k: (r["rank"], r.team, r.wickets, r.economy, r.best, r.player_name) for k, r in rows.items()} == {
        "x": (1, "A", 6, 5.25, "6/42", "X"), "y": (1, "B", 6, 5.25, "3/20", "Y"), "w": (3, "A", 0, None, "0/1", "W")}

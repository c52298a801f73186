"""Lineup values rank batters and bowlers and sum them in one grouping by side."""

from __future__ import annotations

from scorebook.operators import players

FORM = ("league_id bigint, match_id string, team string, slot int, appearances bigint, batting_innings bigint, "
        "bowling_innings bigint, mean_position double, batting_form double, batting_matchup double, "
        "bowling_form double, bowling_matchup double")


def test_players_are_shuffled_once(spark):
    rows = [(1, "7", "A", i, i, i, 11 - i, float(i + 1), i / 10, 0.5, i / 20, 0.25) for i in range(11)]
    out = players.lineup_strength(spark.createDataFrame(rows, FORM))
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    (side,) = out.collect()
    # Slots 0 to 6 bat: slot 0 has no innings and moves back to third place.  Slots 0 to 5 bowl.
    assert abs(side["batting_power"] - 0.3) < 1e-12 and abs(side["bowling_danger"] - 0.125) < 1e-12
    assert abs(side["xi_experience"] - (21 + 15) / 13) < 1e-12 and abs(side["known_xi_ratio"] - 10 / 11) < 1e-12

"""Laws of the season projection and matchup matrix on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorebook.plans import catalog


def test_title_odds_sum_to_one_champion_and_four_qualifiers(spark, sf001):
    odds = catalog.title_odds(spark, sf001)
    sums = odds.groupBy("league_id").agg(F.sum("champion_probability").alias("c"),
                                         F.sum("top4_probability").alias("t")).collect()
    assert sums
    for r in sums:
        assert abs(r["c"] - 1.0) < 1e-9 and abs(r["t"] - 4.0) < 1e-9
    assert odds.where("champion_probability < 0 OR champion_probability > top4_probability + 1e-12").count() == 0


def test_matchup_matrix_covers_every_ordered_pair(spark, sf001):
    m = catalog.matchup_matrix(spark, sf001)
    teams = catalog.points_table(spark, sf001).groupBy("league_id").agg(F.count(F.lit(1)).alias("n"))
    per = m.groupBy("league_id").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct("team_a", "team_b").alias("pairs"))
    j = teams.join(per, "league_id", "left").collect()
    for r in j:
        expected = r["n"] * (r["n"] - 1)
        assert (r["rows"] or 0) == expected and (r["pairs"] or 0) == expected
    assert m.where("p < 0 OR p > 1 OR team_a = team_b OR venue IS NULL").count() == 0

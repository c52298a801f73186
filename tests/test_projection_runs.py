"""Simulated runs are dealt out to tasks before they are repeated, and add up for every run."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorebook.operators import projection

TABLE = "league_id bigint, team string, points bigint, nrr_proxy double, rank int"
FIXTURES = "league_id bigint, match_id string, team_a string, team_b string, p double"


def scenarios(spark, runs):
    """A made-up league of five teams with three fixtures, one against a team outside the table."""
    table = spark.createDataFrame([(1, t, 2 * i, i / 10, 5 - i) for i, t in enumerate("ABCDE")], TABLE)
    fixtures = spark.createDataFrame(
        [(1, "10", "A", "B", 1.0), (1, "11", "C", "D", 0.0), (1, "12", "E", "X", 0.5), (2, "13", "A", "B", 0.5)], FIXTURES)
    return projection.scenario_standings(table, fixtures, runs)


def test_every_run_has_the_whole_table(spark):
    rows = scenarios(spark, 250).collect()
    assert sorted((r["run"], r["team"]) for r in rows) == [(run, t) for run in range(250) for t in "ABCDE"]
    last = {r["team"]: r for r in rows if r["run"] == 249}
    assert [last[t]["points"] for t in "ABCD"] == [2, 2, 4, 8]
    assert abs(last["A"]["proxy"] - 0.05) < 1e-12 and abs(last["B"]["proxy"] - 0.05) < 1e-12
    assert {r["points"] for r in rows if r["team"] == "E"} == {8, 10}
    assert sorted(r["rank"] for r in rows if r["run"] == 0) == [1, 2, 3, 4, 5]


def test_simulated_rows_are_spread_and_not_shuffled(spark):
    out = scenarios(spark, 10_000)
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert out.select(F.spark_partition_id().alias("task")).distinct().count() > 1

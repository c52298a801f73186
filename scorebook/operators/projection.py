"""Season projection: simulated remaining fixtures, final tables, playoffs and title odds.

Runs are rows, not a loop: each fixture is repeated once per run with
``explode(sequence(...))``, after blocks of runs are dealt out to tasks, and every draw is a uniform derived from a hash of
``(seed, league, run, match)``, so results do not depend on partitioning or
task order.  A run's table is a ``groupBy(league, run, team)`` and its
playoff bracket a conditional aggregate over the top four.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.columns import elo_expectation

RUNS = 10_000
RUN_BLOCK = 100
SEED = 42
PROXY_SWING = 0.1
_TWO53 = float(2 ** 53)


def uniform(*parts: Column) -> Column:
    """A deterministic uniform draw in [0, 1) from a hash of the given columns."""
    return F.pmod(F.xxhash64(*parts), F.lit(2 ** 53)).cast("double") / F.lit(_TWO53)


def final_ratings(elo: DataFrame, th: DataFrame) -> DataFrame:
    """Each team's rating after its latest rated match."""
    j = elo.join(th.select("league_id", "match_id", "team", "date"), ["league_id", "match_id", "team"])
    return j.groupBy("league_id", "team").agg(F.max_by("elo_post", F.struct("date", "match_id")).alias("rating"))


def rating_predictions(fixtures: DataFrame, ratings: DataFrame) -> DataFrame:
    """Stand-in fixture probabilities p = E(R_a - R_b), unrated teams at 1500."""
    ra = ratings.select("league_id", F.col("team").alias("team_a"), F.col("rating").alias("_ra"))
    rb = ratings.select("league_id", F.col("team").alias("team_b"), F.col("rating").alias("_rb"))
    j = fixtures.join(ra, ["league_id", "team_a"], "left").join(rb, ["league_id", "team_b"], "left")
    diff = F.coalesce(F.col("_ra"), F.lit(1500.0)) - F.coalesce(F.col("_rb"), F.lit(1500.0))
    return j.select("league_id", "match_id", "team_a", "team_b", elo_expectation(diff).alias("p"))


def scenario_standings(standings: DataFrame, predictions: DataFrame, runs: int = RUNS, seed: int = SEED) -> DataFrame:
    """Final points, proxy and rank of every standings team in each run.

    In each run side A wins a fixture when its draw is below p; the winner
    gains 2 points and 0.1 * |p - 0.5| of proxy moves from loser to winner.
    Ties in the final table go to points, proxy, then current position.
    """
    # Fixtures and table rows are few but each is repeated for every run.  They are dealt out by
    # league and block of runs first, so all cores take part and no simulated row is shuffled.
    # The count is given, as adaptive execution would merge the few small rows into one task.
    tasks = int(standings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fixtures = predictions.where("league_id IS NOT NULL").select("league_id", "match_id", "team_a", "team_b", "p")
    places = standings.select("league_id", "team", "points", "nrr_proxy", F.col("rank").alias("current_rank"))
    rows = fixtures.unionByName(places, allowMissingColumns=True).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit((runs - 1) // RUN_BLOCK)))).repartition(tasks, "league_id", "block")
    first = F.col("block") * RUN_BLOCK
    rows = rows.withColumn("run", F.explode(F.sequence(first, F.least(first + (RUN_BLOCK - 1), F.lit(runs - 1)))))
    a_wins = uniform(F.lit(seed), F.col("league_id"), F.col("run"), F.col("match_id")) < F.col("p")
    swing = PROXY_SWING * F.abs(F.col("p") - 0.5)
    winner = F.when(a_wins, F.col("team_a")).otherwise(F.col("team_b"))
    loser = F.when(a_wins, F.col("team_b")).otherwise(F.col("team_a"))
    place = F.col("current_rank").isNotNull()
    # A table row stands for its own team and adds nothing; a fixture moves two teams.
    moves = rows.select(
        "league_id", "block", "run", "points", "nrr_proxy", "current_rank",
        F.inline(F.when(place, F.array(
            F.struct(F.col("team").alias("team"), F.lit(0).alias("dp"), F.lit(0.0).alias("dx")),
        )).otherwise(F.array(
            F.struct(winner.alias("team"), F.lit(2).alias("dp"), swing.alias("dx")),
            F.struct(loser.alias("team"), F.lit(0).alias("dp"), (-swing).alias("dx")),
        ))),
    ).where(F.col("current_rank").isNotNull() | F.col("team").isNotNull())
    table = moves.groupBy("league_id", "block", "run", "team").agg(
        F.max("current_rank").alias("current_rank"),
        (F.max("points") + F.sum("dp")).cast("bigint").alias("points"),
        (F.max("nrr_proxy") + F.sum("dx")).alias("proxy"),
    ).where(F.col("current_rank").isNotNull())
    w = Window.partitionBy("league_id", "block", "run").orderBy(F.col("points").desc(), F.col("proxy").desc(),
                                                                F.col("current_rank").asc())
    return table.select("league_id", "run", "team", "current_rank", "points", "proxy",
                        F.row_number().over(w).cast("int").alias("rank"))


def playoff_outcomes(scenarios: DataFrame, ratings: DataFrame, seed: int = SEED) -> DataFrame:
    """Champion of each run: 1 v 2, 3 v 4, loser of the first v winner of the second, then the final.

    The first-named side of each game wins with probability E(R_first - R_second).
    """
    top = scenarios.where(F.col("rank") <= 4).join(ratings, ["league_id", "team"], "left").withColumn(
        "rating", F.coalesce(F.col("rating"), F.lit(1500.0)))
    seat = {i: F.max(F.when(F.col("rank") == i, F.struct(F.col("team").alias("t"), F.col("rating").alias("r"))))
            for i in range(1, 5)}
    bracket = top.groupBy("league_id", "run").agg(
        F.count(F.lit(1)).alias("_n"), *[s.alias(f"s{i}") for i, s in seat.items()])

    def game(a: Column, b: Column, k: int) -> tuple[Column, Column]:
        a_wins = uniform(F.lit(seed), F.col("league_id"), F.col("run"), F.lit(f"playoff-{k}")) < elo_expectation(
            a["r"] - b["r"])
        return F.when(a_wins, a).otherwise(b), F.when(a_wins, b).otherwise(a)

    b = bracket.where(F.col("_n") >= 4)
    w1, l1 = game(F.col("s1"), F.col("s2"), 1)
    b = b.withColumns({"w1": w1, "l1": l1})
    w2, _ = game(F.col("s3"), F.col("s4"), 2)
    b = b.withColumn("w2", w2)
    w3, _ = game(F.col("l1"), F.col("w2"), 3)
    b = b.withColumn("w3", w3)
    champ, _ = game(F.col("w1"), F.col("w3"), 4)
    return b.select("league_id", "run", champ["t"].alias("champion"))


def title_odds(scenarios: DataFrame, champions: DataFrame) -> DataFrame:
    """Share of runs each team finishes in the top four and wins the final, zeros included."""
    runs = champions.groupBy("league_id").agg(F.count(F.lit(1)).alias("_runs"))
    top4 = scenarios.groupBy("league_id", "team").agg(F.avg((F.col("rank") <= 4).cast("double")).alias("top4_probability"))
    wins = champions.groupBy("league_id", F.col("champion").alias("team")).agg(F.count(F.lit(1)).alias("_wins"))
    return top4.join(runs, "league_id").join(wins, ["league_id", "team"], "left").select(
        "league_id", "team", "top4_probability",
        (F.coalesce(F.col("_wins"), F.lit(0)) / F.col("_runs")).alias("champion_probability"))


def small_leagues(standings: DataFrame, minimum: int = 4) -> DataFrame:
    """Leagues whose standings hold fewer than ``minimum`` teams: they cannot be projected."""
    return standings.groupBy("league_id").agg(F.count(F.lit(1)).alias("teams")).where(F.col("teams") < minimum)

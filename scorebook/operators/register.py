"""Players across leagues and documents: who is who, who met whom, and who won the award."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.columns import lookup_id

MATCH_KEY = ["league_id", "match_id"]
#: Balls at which a batter's own strike rate and the team's weigh the same.
PRIOR_BALLS = 30


def player_registry(store: DataFrame, lineups: DataFrame) -> DataFrame:
    """Every listed name with the id that registries pair it with, if there is exactly one.

    Names that several ids share stay apart from known ones as ``ambiguous``.
    """
    people = store.select(*MATCH_KEY, F.explode("info.registry.people").alias("p")).select(*MATCH_KEY, F.col("p.name").alias("player_name"), F.col("p.id").alias("id"))
    people = people.where("player_name is not null and id is not null")
    ids = people.groupBy("player_name").agg(F.count_distinct("id").alias("known_ids"), F.min("id").alias("id"))
    listed = lineups.where("player_name is not null").select(*MATCH_KEY, "player_name").distinct()
    named = listed.join(people.select(*MATCH_KEY, "player_name", F.lit(1).alias("registered")).distinct(), [*MATCH_KEY, "player_name"], "left")
    seen = named.groupBy("player_name").agg(F.count("*").alias("matches"), F.count_if(F.col("registered").isNull()).alias("unregistered_matches"))
    known = F.coalesce("known_ids", F.lit(0))
    status = F.when(known == 1, "known").when(known > 1, "ambiguous").otherwise("unknown")
    return seen.join(ids, "player_name", "left").select(
        "player_name", F.when(known == 1, F.col("id")).alias("player_id"), status.alias("status"), known.cast("bigint").alias("known_ids"), "matches", "unregistered_matches")


def batter_bowler_matchups(deliveries: DataFrame, prior_balls: float = PRIOR_BALLS) -> DataFrame:
    """Every batter's record against every bowler, with a strike rate drawn towards the batter's teams' by sample size."""
    ball = F.col("faced").cast("int")
    out = F.size(F.filter(F.arrays_zip("out_ids", "out_credited"), lambda w: (w["out_ids"] == F.col("batter_id")) & w["out_credited"]))
    met = deliveries.where("batter_id is not null and bowler_id is not null").groupBy("league_id", "batter_id", "bowler_id").agg(
        F.sum(ball).alias("balls"), F.sum("bat_runs").alias("runs"), F.sum(out).alias("dismissals"))
    teams = deliveries.groupBy("league_id", "batting_team").agg(F.sum(ball).alias("balls"), F.sum("bat_runs").alias("runs"))
    sides = deliveries.where("batter_id is not null").select("league_id", "batter_id", "batting_team").distinct().join(teams, ["league_id", "batting_team"])
    rate = F.when(F.col("balls") > 0, 100.0 * F.col("runs") / F.col("balls"))
    team = sides.groupBy("league_id", "batter_id").agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs")).select("league_id", "batter_id", rate.alias("team_rate"))
    rows = met.withColumn("strike_rate", rate).join(team, ["league_id", "batter_id"], "left")
    own, other = F.coalesce("strike_rate", "team_rate"), F.coalesce("team_rate", "strike_rate")
    drawn = other + (own - other) * F.col("balls") / (F.col("balls") + prior_balls)
    return rows.select(
        F.col("league_id").cast("bigint").alias("league_id"), "batter_id", "bowler_id", "balls", "runs", "dismissals", "strike_rate",
        F.when(F.col("balls") > 0, F.col("dismissals") / F.col("balls")).alias("dismissal_rate"),
        F.greatest(F.least(own, other), F.least(F.greatest(own, other), drawn)).alias("expected_strike_rate"))


def player_of_match_lines(store: DataFrame, headers: DataFrame, lineups: DataFrame, batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Batting and bowling lines of every player of the match in the match of the award; winners without a line stay."""
    named = store.select(*MATCH_KEY, F.coalesce("info.registry.people", F.array()).alias("people"), F.explode("info.player_of_match").alias("name")).where("name is not null")
    key = [*MATCH_KEY, "player_id"]
    won = named.select(*MATCH_KEY, "name", lookup_id(F.col("people"), F.col("name")).alias("player_id")).groupBy(*key).agg(F.min("name").alias("player_name"))
    sides = lineups.groupBy(*key).agg(F.min("team").alias("team"))
    bat = batting.groupBy(*key).agg(*(F.sum(c).alias(c) for c in ("runs", "balls", "fours", "sixes")), F.max("dismissed").alias("dismissed"))
    bowl = bowling.groupBy(*key).agg(F.sum("balls").alias("balls_bowled"), *(F.sum(c).alias(c) for c in ("runs_conceded", "wickets", "dot_balls")))
    rows = won.join(headers.select(*MATCH_KEY, "season"), MATCH_KEY, "left")
    for lines in (sides, bat, bowl):
        rows = rows.join(lines, key, "left")
    economy = F.when(F.col("balls_bowled") > 0, 6 * F.col("runs_conceded") / F.col("balls_bowled")).when(F.col("balls_bowled") == 0, 0.0)
    return rows.select(
        F.col("league_id").cast("bigint").alias("league_id"), "match_id", "player_id", "player_name", "season", "team", "runs", "balls", "fours", "sixes",
        F.col("dismissed").cast("int").alias("dismissed"), "balls_bowled", "runs_conceded", "wickets", "dot_balls", economy.alias("economy"))

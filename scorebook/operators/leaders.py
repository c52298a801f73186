"""Season leaders: who scored the runs and who took the wickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLAYER = ["league_id", "player_id"]
MATCH = ["league_id", "match_id"]


def _of_season(rows: DataFrame, headers: DataFrame, season: int) -> DataFrame:
    return rows.where(F.col("player_id").isNotNull()).join(headers.where(F.col("season") == season).select(*MATCH), MATCH)


def _matches(cards: DataFrame, lineups: DataFrame) -> DataFrame:
    """Matches in which a player was listed or has a card."""
    both = lineups.select(*MATCH, "player_id").union(cards.select(*MATCH, "player_id")).distinct()
    return both.groupBy(*PLAYER).agg(F.count("*").alias("matches"))


def batting_leaders(cards: DataFrame, lineups: DataFrame, headers: DataFrame, season: int) -> DataFrame:
    """Every batter of a season, ranked by runs; equal runs share a rank."""
    cards = _of_season(cards, headers, season)
    totals = cards.groupBy(*PLAYER).agg(
        F.min("player_name").alias("player_name"), F.min("batting_team").alias("team"), F.sum("runs").alias("runs"),
        F.sum("balls").alias("balls"), F.sum("dismissed").alias("outs"), F.max("runs").cast("bigint").alias("top_score"))
    w = Window.partitionBy("league_id").orderBy(F.desc("runs"))
    return totals.join(_matches(cards, _of_season(lineups, headers, season)), PLAYER).select(
        *PLAYER, "player_name", "team", "matches", "runs", F.try_divide("runs", "outs").alias("average"),
        F.try_divide(F.col("runs") * 100, "balls").alias("strike_rate"), "top_score", F.rank().over(w).alias("rank"))


def bowling_leaders(cards: DataFrame, balls: DataFrame, lineups: DataFrame, headers: DataFrame, season: int) -> DataFrame:
    """Every bowler of a season, ranked by wickets, then economy; equal players share a rank.

    ``balls`` are deliveries, which hold the bowlers' names as written.
    """
    cards = _of_season(cards, headers, season)
    sides = headers.select(*MATCH, "team_a", "team_b")
    own = F.when(F.col("batting_team") == F.col("team_a"), F.col("team_b")).otherwise(F.col("team_a"))
    best = F.max(F.struct("wickets", (-F.col("runs_conceded")).alias("saved")))
    totals = cards.join(sides, MATCH).groupBy(*PLAYER).agg(
        F.min(own).alias("team"), F.sum("wickets").alias("wickets"), F.sum("runs_conceded").alias("conceded"),
        F.sum("balls").alias("balls"), best.alias("best"))
    names = balls.groupBy("league_id", F.col("bowler_id").alias("player_id")).agg(F.min("bowler_name").alias("player_name"))
    found = totals.join(_matches(cards, _of_season(lineups, headers, season)), PLAYER).join(names, PLAYER, "left")
    found = found.withColumn("economy", F.try_divide(F.col("conceded") * 6, "balls"))
    w = Window.partitionBy("league_id").orderBy(F.desc("wickets"), F.asc_nulls_last("economy"))
    figures = F.concat_ws("/", F.col("best.wickets").cast("string"), (-F.col("best.saved")).cast("string"))
    return found.select(*PLAYER, "player_name", "team", "matches", "wickets", "economy", figures.alias("best"), F.rank().over(w).alias("rank"))

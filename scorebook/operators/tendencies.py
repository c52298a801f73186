"""League tendencies: what the toss is worth and how venues play.

Both are grouped aggregates over the match table and the deliveries, with
partial aggregation before the shuffle, keyed by league and season (and
venue), so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.columns import POWERPLAY_OVERS, ratio_or_zero


def toss_effect(match_table: DataFrame) -> DataFrame:
    """Per league and season: how often the toss winner wins, overall and by choice.

    Counts matches with a recorded toss and a winner; ``bat``/``field`` split
    them by the toss winner's decision.
    """
    m = match_table.where(F.col("toss_winner").isNotNull() & F.col("winner").isNotNull()
                          & F.col("season").isNotNull())
    won = (F.col("toss_winner") == F.col("winner")).cast("int")
    bat = F.col("toss_decision") == "bat"
    field = F.col("toss_decision") == "field"
    g = m.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(won).alias("toss_winner_wins"),
        F.sum(bat.cast("int")).alias("chose_bat"),
        F.sum(F.when(bat, won).otherwise(0)).alias("bat_wins"),
        F.sum(field.cast("int")).alias("chose_field"),
        F.sum(F.when(field, won).otherwise(0)).alias("field_wins"),
    )
    return g.select(
        F.col("league_id").cast("bigint").alias("league_id"), F.col("season").cast("int").alias("season"),
        F.col("matches").cast("bigint"), F.col("toss_winner_wins").cast("bigint"),
        ratio_or_zero(F.col("toss_winner_wins"), F.col("matches")).alias("toss_win_rate"),
        F.col("chose_bat").cast("bigint"), ratio_or_zero(F.col("bat_wins"), F.col("chose_bat")).alias("bat_win_rate"),
        F.col("chose_field").cast("bigint"),
        ratio_or_zero(F.col("field_wins"), F.col("chose_field")).alias("field_win_rate"),
    )


def venue_scoring(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    """Per league, venue and season: first-innings scoring and how often chases succeed.

    First and second innings are the document's innings 1 and 2 (super overs
    are left out).  A chase counts when a second innings was batted and the
    match has a winner; it succeeds when the chasing side won.
    """
    inn = deliveries.where(F.col("innings_no").isin(1, 2)).groupBy(
        "league_id", "match_id", "innings_no", "batting_team").agg(
        F.sum("total_runs").alias("runs"),
        F.sum(F.when(F.col("over") < POWERPLAY_OVERS, F.col("total_runs")).otherwise(0)).alias("pp_runs"))
    first = inn.where(F.col("innings_no") == 1).select("league_id", "match_id", F.col("runs").alias("first_runs"),
                                                      F.col("pp_runs").alias("first_pp_runs"))
    second = inn.where(F.col("innings_no") == 2).select("league_id", "match_id",
                                                       F.col("batting_team").alias("chaser"))
    h = headers.where(F.col("season").isNotNull()).select("league_id", "match_id", "venue", "season", "winner")
    j = h.join(first, ["league_id", "match_id"]).join(second, ["league_id", "match_id"], "left")
    chase = F.col("chaser").isNotNull() & F.col("winner").isNotNull()
    g = j.groupBy("league_id", "venue", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("first_runs").alias("avg_first_innings_runs"),
        F.avg("first_pp_runs").alias("avg_first_powerplay_runs"),
        F.sum(chase.cast("int")).alias("chases"),
        F.sum((chase & (F.col("winner") == F.col("chaser"))).cast("int")).alias("chase_wins"),
    )
    return g.select(
        F.col("league_id").cast("bigint").alias("league_id"), "venue", F.col("season").cast("int").alias("season"),
        F.col("matches").cast("bigint"), "avg_first_innings_runs", "avg_first_powerplay_runs",
        F.col("chases").cast("bigint"), F.col("chase_wins").cast("bigint"),
        ratio_or_zero(F.col("chase_wins"), F.col("chases")).alias("chase_win_rate"),
    )


def player_of_match_leaders(store: DataFrame, headers: DataFrame, lineups: DataFrame) -> DataFrame:
    """Per league, season and player: player-of-the-match awards, lineup appearances and award rate.

    Award names resolve to player ids through the document's registry, like
    lineup names; a name listed twice in one match counts once.  Every
    awarded player gets a row, ranked by awards, then award rate, then id.
    """
    from pyspark.sql import Window

    from scorebook.functions.columns import lookup_id

    seasons = headers.where(F.col("season").isNotNull()).select("league_id", "match_id", "season")
    named = store.select("league_id", "match_id", F.col("info.registry.people").alias("people"),
                         F.explode("info.player_of_match").alias("name")).where(F.col("name").isNotNull())
    awards = (named.select("league_id", "match_id", "name", lookup_id(F.col("people"), F.col("name")).alias("player_id"))
              .groupBy("league_id", "match_id", "player_id").agg(F.min("name").alias("name"))
              .join(seasons, ["league_id", "match_id"])
              .groupBy("league_id", "season", "player_id")
              .agg(F.count(F.lit(1)).alias("awards"), F.min("name").alias("player_name")))
    played = (lineups.select("league_id", "match_id", "player_id").distinct().join(seasons, ["league_id", "match_id"])
              .groupBy("league_id", "season", "player_id").agg(F.count(F.lit(1)).alias("matches_played")))
    j = awards.join(played, ["league_id", "season", "player_id"], "left")
    rate = ratio_or_zero(F.col("awards"), F.col("matches_played"))
    w = Window.partitionBy("league_id", "season").orderBy(F.col("awards").desc(), rate.desc(),
                                                          F.col("player_id").asc())
    return j.select(
        F.col("league_id").cast("bigint").alias("league_id"), F.col("season").cast("int").alias("season"),
        "player_id", "player_name", F.col("awards").cast("bigint"),
        F.coalesce(F.col("matches_played"), F.lit(0)).cast("bigint").alias("matches_played"),
        rate.alias("award_rate"), F.row_number().over(w).cast("int").alias("rank"))

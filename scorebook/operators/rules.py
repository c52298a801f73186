"""Quality rules for match documents: what is wrong with which record, before anything trains on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.columns import registry_map

MATCH_KEY = ["league_id", "match_id"]
#: Innings with deliveries that a completed match has.
FULL_INNINGS = 2


def _unregistered(store: DataFrame) -> DataFrame:
    """Per document, how many distinct listed names its own registry gives no id."""
    sheets = F.transform("info.players", lambda s: F.coalesce(s["names"], F.array().cast("array<string>")))
    names = F.filter(F.array_distinct(F.flatten(sheets)), lambda n: n.isNotNull())
    rows = store.select(*MATCH_KEY, names.alias("names"), registry_map(F.col("info.registry.people")).alias("registry"))
    return rows.select(*MATCH_KEY, F.size(F.filter("names", lambda n: F.element_at("registry", n).isNull())).alias("unregistered"))


def rule_breaches(store: DataFrame, headers: DataFrame, lineups: DataFrame, innings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per match and broken rule, with the number of ``occurrences``.

    Every input is reduced to one row per match before they meet, and the lists
    kept on the way hold the teams and players of a single match.  A missing side
    or team equals nothing, so it has no lineup and its innings are foreign.
    """
    runs = [F.coalesce(c, F.lit(0)) for c in ("bat_runs", "wides", "noballs", "byes", "legbyes")]
    played = deliveries.groupBy(*MATCH_KEY).agg(
        F.size(F.collect_set("innings_no")).alias("innings_played"),
        F.array_union(F.collect_set("batter_id"), F.collect_set("bowler_id")).alias("players"),
        F.count_if(F.coalesce("total_runs", F.lit(0)) != sum(runs, F.lit(0))).alias("wrong_totals"))
    listed = lineups.groupBy(*MATCH_KEY).agg(F.collect_set("team").alias("listed_teams"), F.collect_set("player_id").alias("listed_players"))
    batted = innings.groupBy(*MATCH_KEY).agg(F.collect_list(F.struct("batting_team")).alias("batted"))
    rows = headers
    for part in (played, listed, batted, _unregistered(store)):
        rows = rows.join(part, MATCH_KEY, "left")

    def true(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    def is_side(name: Column) -> Column:
        return true(name == F.col("team_a")) | true(name == F.col("team_b"))

    nobody = F.array().cast("array<string>")
    found = {
        "no_date": F.col("date").isNull().cast("int"),
        "no_toss": (F.col("toss_winner").isNull() | F.col("toss_decision").isNull()).cast("int"),
        "no_lineup": sum(((~true(F.array_contains("listed_teams", F.col(side)))).cast("int") for side in ("team_a", "team_b")), F.lit(0)),
        "foreign_winner": (F.col("winner").isNotNull() & ~is_side(F.col("winner"))).cast("int"),
        "foreign_innings": F.size(F.filter("batted", lambda i: ~is_side(i["batting_team"]))),
        "missing_innings": F.when(F.col("result_type") == "completed", FULL_INNINGS - F.coalesce("innings_played", F.lit(0))),
        "unregistered_player": F.col("unregistered"),
        "unlisted_player": F.size(F.array_except("players", F.coalesce("listed_players", nobody))),
        "wrong_total": F.col("wrong_totals"),
    }
    issues = F.array(*[F.struct(F.lit(name).alias("issue"), n.cast("bigint").alias("occurrences")) for name, n in found.items()])
    return rows.select(F.col("league_id").cast("bigint").alias("league_id"), "match_id", F.inline(issues)).where("occurrences > 0")

"""Season standings per league."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CURRENT_SEASON = 2026


def _ranked(df: DataFrame, *order: Column) -> DataFrame:
    w = Window.partitionBy("league_id").orderBy(*order, F.col("team").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def points_table(matches: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    """Points standings from the match table: 2 per win, 1 per no-result, ties none.

    ``nrr_proxy`` is the mean run margin per match; a side that did not bat
    scores 0 runs.
    """
    m = matches.where(F.col("season") == season)

    def side(me: str, other: str) -> Column:
        return F.struct(
            F.col(f"team_{me}").alias("team"),
            F.coalesce(F.col(f"team_{me}_runs"), F.lit(0)).alias("own"),
            F.coalesce(F.col(f"team_{other}_runs"), F.lit(0)).alias("opp"),
        )

    rows = m.select("league_id", "winner", "result_type", F.inline(F.array(side("a", "b"), side("b", "a"))))
    rows = rows.where(F.col("team").isNotNull())
    agg = rows.groupBy("league_id", "team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == F.col("team")).alias("wins"),
        F.count_if(F.col("winner").isNotNull() & (F.col("winner") != F.col("team"))).alias("losses"),
        F.count_if(F.col("result_type") == "no_result").alias("_nr"),
        F.sum("own").cast("bigint").alias("runs_for"),
        F.sum("opp").cast("bigint").alias("runs_against"),
        F.sum(F.col("own") - F.col("opp")).alias("_margin"),
    )
    table = agg.select(
        "league_id",
        "team",
        F.col("matches").cast("bigint").alias("matches"),
        F.col("wins").cast("bigint").alias("wins"),
        F.col("losses").cast("bigint").alias("losses"),
        (F.col("wins") * 2 + F.col("_nr")).cast("bigint").alias("points"),
        "runs_for",
        "runs_against",
        (F.col("_margin") / F.col("matches")).cast("double").alias("nrr_proxy"),
    )
    return _ranked(table, F.col("points").desc(), F.col("nrr_proxy").desc())


def run_rate_table(th: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    """Standings from team history: losses are non-wins, points 2 per win, mean net run rate."""
    agg = th.where(F.col("season") == season).groupBy("league_id", "team").agg(
        F.count(F.lit(1)).cast("bigint").alias("matches"),
        F.sum("win").cast("bigint").alias("wins"),
        F.avg("nrr").alias("nrr"),
        F.sum("runs_for").cast("bigint").alias("runs_for"),
        F.sum("runs_against").cast("bigint").alias("runs_against"),
    )
    table = agg.select(
        "league_id",
        "team",
        "matches",
        "wins",
        (F.col("matches") - F.col("wins")).alias("losses"),
        (F.col("wins") * 2).alias("points"),
        "nrr",
        "runs_for",
        "runs_against",
    )
    return _ranked(table, F.col("points").desc(), F.col("nrr").desc())

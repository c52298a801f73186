"""Zero-sum Elo ratings per league.

An Elo update reads both teams' current ratings, so within a league it is a
true recurrence: it cannot be split by team or season.  It scales across
leagues.  The matches are narrowed to one small row each, hash-partitioned by
league and sorted by ``(league_id, date, match_id)`` inside each partition;
``mapInPandas`` then streams the sorted rows batch by batch keeping only a
``(league, team) -> rating`` map, so memory stays proportional to the number
of teams, never to the number of matches of a league.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elo constants: starting rating, K factor, home shift in rating points,
# run-margin scale and the cap on the margin multiplier.
BASE_RATING = 1500.0
K_FACTOR = 28.0
HOME_SHIFT = 35.0
MARGIN_SCALE = 80.0
MARGIN_CAP = 1.75

ELO_SCHEMA = "league_id bigint, match_id string, team string, elo_pre double, elo_post double"


def elo_inputs(history_matches: DataFrame, home: DataFrame) -> DataFrame:
    """One narrow row per rated match: sides, winner, runs and home flags."""
    ha = home.select("league_id", "match_id", F.col("team").alias("team_a"), F.col("home_advantage").alias("home_a"))
    hb = home.select("league_id", "match_id", F.col("team").alias("team_b"), F.col("home_advantage").alias("home_b"))
    return (
        history_matches.select(
            "league_id", "match_id", "date", "team_a", "team_b", "winner",
            F.col("team_a_runs").alias("runs_a"), F.col("team_b_runs").alias("runs_b"),
        )
        .join(ha, ["league_id", "match_id", "team_a"], "left")
        .join(hb, ["league_id", "match_id", "team_b"], "left")
        .fillna(0.0, subset=["home_a", "home_b"])
    )


def _elo_stream(batches: Iterator[pd.DataFrame], base: float, k: float, home_shift: float) -> Iterator[pd.DataFrame]:
    ratings: dict[tuple[int, str], float] = {}
    for pdf in batches:
        out_league, out_match, out_team, out_pre, out_post = [], [], [], [], []
        for lg, mid, ta, tb, win, ra, rb, hha, hhb in zip(
            pdf["league_id"], pdf["match_id"], pdf["team_a"], pdf["team_b"], pdf["winner"],
            pdf["runs_a"], pdf["runs_b"], pdf["home_a"], pdf["home_b"],
        ):
            pa = ratings.get((lg, ta), base)
            pb = ratings.get((lg, tb), base)
            qa, qb = pa, pb
            if win is not None and not (isinstance(win, float) and pd.isna(win)):
                diff = pa - pb + home_shift * (float(hha) - float(hhb))
                expected_a = 1.0 / (1.0 + 10.0 ** (-diff / 400.0))
                won_a = 1.0 if win == ta else 0.0
                margin = min(MARGIN_CAP, 1.0 + abs(float(ra) - float(rb)) / MARGIN_SCALE)
                delta = k * margin * (won_a - expected_a)
                qa, qb = pa + delta, pb - delta
                ratings[(lg, ta)] = qa
                ratings[(lg, tb)] = qb
            out_league += [lg, lg]
            out_match += [mid, mid]
            out_team += [ta, tb]
            out_pre += [pa, pb]
            out_post += [qa, qb]
        yield pd.DataFrame(
            {"league_id": out_league, "match_id": out_match, "team": out_team, "elo_pre": out_pre, "elo_post": out_post}
        )


def elo_ratings(
    rated: DataFrame,
    base: float = BASE_RATING,
    k: float = K_FACTOR,
    home_shift: float = HOME_SHIFT,
    partitions: int | None = None,
) -> DataFrame:
    """Pre- and post-match ratings for both sides of every rated match.

    ``rated`` comes from :func:`elo_inputs`.  Ties and no-results (null
    winner) leave ratings unchanged.
    """
    n = partitions or int(rated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rated.repartition(n, "league_id").sortWithinPartitions("league_id", "date", "match_id")
    return ordered.mapInPandas(lambda it: _elo_stream(it, base, k, home_shift), ELO_SCHEMA)

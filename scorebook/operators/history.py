"""Team history and point-in-time team form.

``team_history`` holds two perspective rows per match in which both sides
batted.  Every form feature is a window over it partitioned by
``(league_id, team)`` -- or a finer key with that prefix -- and ordered by
``(date, match_id)``, the processing order of the feature build.  Because the
finer keys share the prefix, one hash partitioning by ``(league_id, team)``
serves all of them and only the sort order changes between windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.scorecards import MATCH_KEY

ORDER = ["date", "match_id"]

# Cold-start values used when a team has no earlier matches.
RECENT_DEFAULTS = {
    "win": 0.5,
    "nrr": 0.0,
    "runs_for": 160.0,
    "runs_against": 160.0,
    "powerplay_runs": 45.0,
    "powerplay_wickets": 1.5,
}
SEASON_DEFAULTS = {"win": 0.5, "nrr": 0.0, "runs_for": 160.0, "runs_against": 160.0}
DEFAULT_REST_DAYS = 14.0
RECENT_MATCHES = 5


def team_history(sides: DataFrame) -> DataFrame:
    """Both perspectives of each dated match in which both sides have a kept innings."""
    both = sides.where(
        F.col("date").isNotNull()
        & F.col("team_a_innings_no").isNotNull()
        & F.col("team_b_innings_no").isNotNull()
    )

    def side(me: str, other: str) -> Column:
        return F.struct(
            F.col(f"team_{me}").alias("team"),
            F.col(f"team_{other}").alias("opponent"),
            F.coalesce((F.col("winner") == F.col(f"team_{me}")).cast("int"), F.lit(0)).alias("win"),
            F.col(f"team_{me}_runs").alias("runs_for"),
            F.col(f"team_{other}_runs").alias("runs_against"),
            F.col(f"team_{me}_powerplay_runs").alias("powerplay_runs"),
            F.col(f"team_{me}_powerplay_wickets").alias("powerplay_wickets"),
            F.col(f"team_{me}_balls").alias("balls_for"),
            F.col(f"team_{other}_balls").alias("balls_against"),
        )

    rows = both.select(*MATCH_KEY, "venue", "date", "season", F.inline(F.array(side("a", "b"), side("b", "a"))))
    nrr = F.col("runs_for") * 6.0 / F.greatest(F.col("balls_for"), F.lit(1)) - F.col("runs_against") * 6.0 / F.greatest(
        F.col("balls_against"), F.lit(1)
    )
    return rows.select(
        *MATCH_KEY,
        "team",
        "opponent",
        "venue",
        "date",
        "season",
        F.col("win").cast("int").alias("win"),
        F.col("runs_for").cast("bigint").alias("runs_for"),
        F.col("runs_against").cast("bigint").alias("runs_against"),
        F.col("powerplay_runs").cast("bigint").alias("powerplay_runs"),
        F.col("powerplay_wickets").cast("bigint").alias("powerplay_wickets"),
        nrr.cast("double").alias("nrr"),
    )


def _prior(*keys: str, start=Window.unboundedPreceding) -> Window:
    return Window.partitionBy("league_id", "team", *keys).orderBy(*ORDER).rowsBetween(start, -1)


def recent_form(th: DataFrame, n: int = RECENT_MATCHES) -> DataFrame:
    """Means over each team's last ``n`` matches before this one, across seasons."""
    w = _prior(start=-n)
    return th.select(
        *MATCH_KEY,
        "team",
        *[
            F.coalesce(F.avg(c).over(w), F.lit(d)).alias(f"recent_{'win_rate' if c == 'win' else c}")
            for c, d in RECENT_DEFAULTS.items()
        ],
    )


def season_form(th: DataFrame) -> DataFrame:
    """Season-to-date means before each match and the number of matches played."""
    w = _prior("season")
    return th.select(
        *MATCH_KEY,
        "team",
        F.coalesce(F.avg("win").over(w), F.lit(0.5)).alias("season_win_rate"),
        F.coalesce(F.avg("nrr").over(w), F.lit(0.0)).alias("season_nrr"),
        F.coalesce(F.avg("runs_for").over(w), F.lit(160.0)).alias("season_runs_for"),
        F.coalesce(F.avg("runs_against").over(w), F.lit(160.0)).alias("season_runs_against"),
        F.count(F.lit(1)).over(w).cast("double").alias("season_matches_played"),
    )


def historical_win_rates(th: DataFrame) -> DataFrame:
    """All-time win rate and win rate at this venue before each match."""
    return th.select(
        *MATCH_KEY,
        "team",
        F.coalesce(F.avg("win").over(_prior()), F.lit(0.5)).alias("historical_win_rate"),
        F.coalesce(F.avg("win").over(_prior("venue")), F.lit(0.5)).alias("venue_win_rate"),
    )


def head_to_head(th: DataFrame) -> DataFrame:
    """All-time win rate against this opponent before each match."""
    return th.select(
        *MATCH_KEY,
        "team",
        "opponent",
        F.coalesce(F.avg("win").over(_prior("opponent")), F.lit(0.5)).alias("head_to_head"),
    )


def with_post_streak(th: DataFrame) -> DataFrame:
    """Adds ``streak_after``: the signed run of wins (+) or non-wins (-) including this match.

    Gaps and islands on one ordered window: a run starts where the result
    changes; its length is the distance to the running maximum start.
    """
    w = Window.partitionBy("league_id", "team").orderBy(*ORDER)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    rn = F.row_number().over(w)
    flagged = th.withColumn("_rn", rn).withColumn(
        "_start",
        F.when(F.coalesce(F.lag("win").over(w), F.lit(-1)) != F.col("win"), F.col("_rn")),
    )
    run_len = F.col("_rn") - F.max("_start").over(running) + 1
    return flagged.withColumn(
        "streak_after", F.when(F.col("win") == 1, run_len).otherwise(-run_len).cast("int")
    ).drop("_rn", "_start")


def streaks(th: DataFrame) -> DataFrame:
    """The current run before each match: positive for wins, negative otherwise, 0 at cold start."""
    w = Window.partitionBy("league_id", "team").orderBy(*ORDER)
    post = with_post_streak(th)
    return post.select(
        *MATCH_KEY, "team", F.coalesce(F.lag("streak_after").over(w), F.lit(0)).cast("int").alias("current_streak")
    )


def rest_days(th: DataFrame) -> DataFrame:
    """Whole days since the team's previous recorded match (14 with none)."""
    w = Window.partitionBy("league_id", "team").orderBy(*ORDER)
    gap = F.datediff(F.col("date"), F.lag("date").over(w))
    return th.select(
        *MATCH_KEY,
        "team",
        F.greatest(F.coalesce(gap.cast("double"), F.lit(DEFAULT_REST_DAYS)), F.lit(0.0)).alias(
            "days_since_last_match"
        ),
    )


def home_advantage(sides: DataFrame, home_grounds: DataFrame) -> DataFrame:
    """1.0 when the side plays at one of its home grounds (exact team and venue), else 0.0."""
    homes = home_grounds.select(F.col("team").alias("_ht"), F.col("venue").alias("_hv"), F.lit(1.0).alias("_home")).distinct()
    per_side = sides.select(
        *MATCH_KEY, "venue", F.explode(F.array(F.col("team_a"), F.col("team_b"))).alias("team")
    ).dropDuplicates([*MATCH_KEY, "team"])
    return per_side.join(
        homes, (F.col("team") == F.col("_ht")) & (F.col("venue") == F.col("_hv")), "left"
    ).select(*MATCH_KEY, "team", "venue", F.coalesce(F.col("_home"), F.lit(0.0)).alias("home_advantage"))


VENUE_DEFAULTS = {
    "avg_first_innings_score": 170.0,
    "chase_win_pct": 0.5,
    "spin_bias": 0.45,
    "pace_bias": 0.55,
}


def venue_priors(matches: DataFrame, venue_profiles: DataFrame) -> DataFrame:
    """Static venue priors per match, with fixed defaults for unprofiled venues."""
    prof = venue_profiles.select(
        F.col("venue").alias("_pv"), *[F.col(c).alias(f"_p_{c}") for c in VENUE_DEFAULTS]
    )
    joined = matches.join(prof, F.col("venue") == F.col("_pv"), "left")
    return joined.select(
        *[c for c in matches.columns],
        *[F.coalesce(F.col(f"_p_{c}"), F.lit(d)).alias(f"venue_{c}") for c, d in VENUE_DEFAULTS.items()],
    )

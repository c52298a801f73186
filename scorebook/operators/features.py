"""Team snapshots and the 41-column matchup feature rows.

Played matches and future fixtures share one path: each side is a probe that
takes the latest team state strictly before it (:mod:`scorebook.operators.asof`)
plus the strength of its lineup, so no feature can see its own match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.columns import elo_expectation
from scorebook.operators import players
from scorebook.operators.asof import asof_attach
from scorebook.operators.history import DEFAULT_REST_DAYS, RECENT_DEFAULTS, SEASON_DEFAULTS, VENUE_DEFAULTS
from scorebook.operators.ratings import BASE_RATING, HOME_SHIFT

ORDER = ["date", "match_id"]

# The 26 values describing one side before a match, in snapshot order.
SNAPSHOT_COLUMNS = [
    "elo", "season_win_rate", "season_nrr", "season_runs_for", "season_runs_against",
    "season_matches_played", "current_streak", "days_since_last_match", "recent_win_rate",
    "historical_win_rate", "recent_nrr", "recent_runs_for", "recent_runs_against", "powerplay_runs",
    "powerplay_wickets", "venue_win_rate", "head_to_head", "batting_power", "bowling_danger",
    "xi_experience", "xi_batting_form", "xi_bowling_form", "xi_batting_vs_opponent",
    "xi_bowling_vs_opponent", "home_advantage", "known_xi_ratio",
]

IDENTITY_COLUMNS = ["match_id", "date", "season", "venue", "team_a", "team_b", "is_playoff", "month", "label"]
MATCH_EVE_DIFFS = [
    "elo", "season_win_rate", "season_nrr", "season_runs_for", "season_runs_against", "season_matches_played",
    "current_streak", "days_since_last_match", "recent_win_rate", "historical_win_rate", "recent_nrr",
    "recent_runs_for", "recent_runs_against", "powerplay_runs", "powerplay_wickets", "venue_win_rate",
    "head_to_head", "home_advantage",
]
TOSS_CONFIRMED_DIFFS = [
    "batting_power", "bowling_danger", "xi_experience", "xi_batting_form", "xi_bowling_form",
    "xi_batting_vs_opponent", "xi_bowling_vs_opponent", "known_xi_ratio",
]
VENUE_PRIOR_COLUMNS = [f"venue_{c}" for c in VENUE_DEFAULTS]
FEATURE_COLUMNS = (
    IDENTITY_COLUMNS
    + ["elo_expected_team_a", "elo_home_expected_team_a"]
    + [f"{c}_diff" for c in MATCH_EVE_DIFFS + TOSS_CONFIRMED_DIFFS]
    + VENUE_PRIOR_COLUMNS
)


def team_states(th: DataFrame, elo: DataFrame) -> DataFrame:
    """Post-match state of each team-history row (including that match)."""
    from scorebook.operators.history import with_post_streak

    base = with_post_streak(th).join(elo.select("league_id", "match_id", "team", "elo_post"),
                                     ["league_id", "match_id", "team"], "left")

    def w(*extra: str, start=Window.unboundedPreceding) -> Window:
        return Window.partitionBy("league_id", "team", *extra).orderBy(*ORDER).rowsBetween(start, 0)

    last5 = w(start=-(players.LAST - 1))
    return base.select(
        "league_id", "team", "match_id", "date", "season", "venue", "opponent", "elo_post", "streak_after",
        *[F.avg(c).over(last5).alias(f"recent_{c}") for c in RECENT_DEFAULTS],
        F.avg("win").over(w()).alias("all_win"),
        *[F.avg(c).over(w("season")).alias(f"season_{c}") for c in SEASON_DEFAULTS],
        F.count(F.lit(1)).over(w("season")).alias("season_n"),
        F.avg("win").over(w("venue")).alias("venue_win"),
        F.avg("win").over(w("opponent")).alias("h2h_win"),
    )


def team_form_asof(probes: DataFrame, states: DataFrame) -> DataFrame:
    """Team form values of each probe side from the latest earlier state.

    ``probes``: league_id, match_id, date, _fx, season, team, opponent, venue.
    """
    team_cols = ["date", "elo_post", "streak_after", "all_win"] + [f"recent_{c}" for c in RECENT_DEFAULTS]
    st = states.withColumn("last_date", F.col("date"))
    team_cols[0] = "last_date"
    a = asof_attach(
        probes,
        [(st, [
            ([], "_t", team_cols),
            (["season"], "_s", [f"season_{c}" for c in SEASON_DEFAULTS] + ["season_n"]),
            (["venue"], "_v", ["venue_win"]),
            (["opponent"], "_o", ["h2h_win"]),
        ])],
        by=["league_id", "team"],
    )
    gap = F.datediff(F.col("date"), F.col("_t.last_date")).cast("double")
    out = [
        F.coalesce(F.col("_t.elo_post"), F.lit(BASE_RATING)).alias("elo"),
        *[F.coalesce(F.col(f"_s.season_{c}"), F.lit(d)).cast("double").alias(
            "season_win_rate" if c == "win" else f"season_{c}") for c, d in SEASON_DEFAULTS.items()],
        F.coalesce(F.col("_s.season_n"), F.lit(0)).cast("double").alias("season_matches_played"),
        F.coalesce(F.col("_t.streak_after"), F.lit(0)).cast("double").alias("current_streak"),
        F.greatest(F.coalesce(gap, F.lit(DEFAULT_REST_DAYS)), F.lit(0.0)).alias("days_since_last_match"),
        F.coalesce(F.col("_t.recent_win"), F.lit(RECENT_DEFAULTS["win"])).alias("recent_win_rate"),
        F.coalesce(F.col("_t.all_win"), F.lit(0.5)).alias("historical_win_rate"),
        F.coalesce(F.col("_t.recent_nrr"), F.lit(RECENT_DEFAULTS["nrr"])).alias("recent_nrr"),
        F.coalesce(F.col("_t.recent_runs_for"), F.lit(RECENT_DEFAULTS["runs_for"])).alias("recent_runs_for"),
        F.coalesce(F.col("_t.recent_runs_against"), F.lit(RECENT_DEFAULTS["runs_against"])).alias("recent_runs_against"),
        F.coalesce(F.col("_t.recent_powerplay_runs"), F.lit(RECENT_DEFAULTS["powerplay_runs"])).alias("powerplay_runs"),
        F.coalesce(F.col("_t.recent_powerplay_wickets"), F.lit(RECENT_DEFAULTS["powerplay_wickets"])).alias(
            "powerplay_wickets"),
        F.coalesce(F.col("_v.venue_win"), F.lit(0.5)).alias("venue_win_rate"),
        F.coalesce(F.col("_o.h2h_win"), F.lit(0.5)).alias("head_to_head"),
    ]
    return a.select(*probes.columns, *out)


def side_probes(matches: DataFrame, fx: int = 0) -> DataFrame:
    """Both sides of each match (or fixture) as team probes."""
    return matches.select(
        "league_id", "match_id", "date", "season", "venue",
        F.inline(F.array(
            F.struct(F.col("team_a").alias("team"), F.col("team_b").alias("opponent")),
            F.struct(F.col("team_b").alias("team"), F.col("team_a").alias("opponent")),
        )),
    ).dropDuplicates(["league_id", "match_id", "team"]).withColumn("_fx", F.lit(fx))


def with_home(sides: DataFrame, home_grounds: DataFrame) -> DataFrame:
    homes = home_grounds.select(F.col("team").alias("_ht"), F.col("venue").alias("_hv")).distinct()
    return sides.join(homes, (F.col("team") == F.col("_ht")) & (F.col("venue") == F.col("_hv")), "left").select(
        *sides.columns, F.col("_ht").isNotNull().cast("double").alias("home_advantage")
    )


def team_snapshots(side_rows: DataFrame, states: DataFrame, strength: DataFrame, home_grounds: DataFrame) -> DataFrame:
    """The 26 pre-match values per side: team form as of the probe, lineup strength, home flag."""
    form = team_form_asof(side_rows, states)
    form = with_home(form, home_grounds)
    key = ["league_id", "match_id", "team"]
    joined = form.join(strength, key, "left")
    defaults = {c: 0.5 for c in ("batting_power", "bowling_danger", "xi_batting_form", "xi_bowling_form",
                                 "xi_batting_vs_opponent", "xi_bowling_vs_opponent")}
    defaults.update({"xi_experience": 0.0, "known_xi_ratio": 0.0})
    return joined.select(
        "league_id", "match_id", "team", "opponent", "date", "season", "venue",
        *[F.coalesce(F.col(c), F.lit(d)).alias(c) for c, d in defaults.items()],
        *[c for c in SNAPSHOT_COLUMNS if c not in defaults],
    ).select("league_id", "match_id", "team", "opponent", "date", "season", "venue", *SNAPSHOT_COLUMNS)


def matchup_rows(pairs: DataFrame, snapshots: DataFrame, venue_profiles: DataFrame) -> DataFrame:
    """41-column feature rows: ``pairs`` carry league_id, match_id, date, season, venue, team_a,
    team_b, is_playoff (int) and label; both sides' snapshots are joined on (match, team)."""
    key = ["league_id", "match_id"]
    sa = snapshots.select(*key, F.col("team").alias("team_a"), *[F.col(c).alias(f"_a_{c}") for c in SNAPSHOT_COLUMNS])
    sb = snapshots.select(*key, F.col("team").alias("team_b"), *[F.col(c).alias(f"_b_{c}") for c in SNAPSHOT_COLUMNS])
    j = pairs.join(sa, [*key, "team_a"]).join(sb, [*key, "team_b"])
    from scorebook.operators.history import venue_priors

    j = venue_priors(j, venue_profiles)
    elo_diff = F.col("_a_elo") - F.col("_b_elo")
    home_diff = F.col("_a_home_advantage") - F.col("_b_home_advantage")
    diffs = {f"{c}_diff": (F.col(f"_a_{c}") - F.col(f"_b_{c}")).cast("double") for c in MATCH_EVE_DIFFS + TOSS_CONFIRMED_DIFFS}
    cols = {
        "month": F.month("date").cast("int"),
        "elo_expected_team_a": elo_expectation(elo_diff),
        "elo_home_expected_team_a": elo_expectation(elo_diff + F.lit(HOME_SHIFT) * home_diff),
        **diffs,
    }
    j = j.withColumns(cols)
    return j.select("league_id", *FEATURE_COLUMNS)


def mirrored_pairs(matches: DataFrame) -> DataFrame:
    """Both orientations of each match with its label (1 when side A won; null without winner)."""
    def orient(a: str, b: str) -> Column:
        return F.struct(F.col(a).alias("team_a"), F.col(b).alias("team_b"),
                        F.when(F.col("winner").isNotNull(), (F.col("winner") == F.col(a)).cast("int")).alias("label"))

    return matches.select(
        "league_id", "match_id", "date", "season", "venue", F.col("is_playoff").cast("int").alias("is_playoff"),
        F.inline(F.array(orient("team_a", "team_b"), orient("team_b", "team_a"))),
    )

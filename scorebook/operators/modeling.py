"""Preparing feature rows for models: feature sets, interactions, time splits, weights, scaling.

Statistics are learned per league on training rows only and applied to every
row of that league.  They are small per-league tables joined back on
``league_id``; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.features import FEATURE_COLUMNS

# Availability levels admitted by each feature set.
FEATURE_SETS = {
    "prematch_core": ("preseason", "match_eve"),
    "toss_confirmed_xi": ("preseason", "match_eve", "toss_confirmed"),
}
ALWAYS_IDENTIFIERS = ("match_id", "date", "label")
CATEGORICAL_COLUMNS = ("venue", "team_a", "team_b")
ROW_KEY = ["league_id", "match_id", "team_a"]

# Defaults of the time split: two-season windows, train through 2024, validate on 2025.
WINDOW = 2
TRAIN_END = 2024
VALID_SEASON = 2025
CURRENT_SEASON = 2026
RECENCY_SLOPE = 0.2


def check_feature_set(name: str) -> None:
    if name not in FEATURE_SETS:
        raise ValueError(f"unknown feature set {name!r}; expected one of {sorted(FEATURE_SETS)}")


def feature_audit(registry: DataFrame, feature_sets: Sequence[str] = tuple(FEATURE_SETS),
                  table_columns: Sequence[str] | None = None) -> DataFrame:
    """Per feature set and column: availability, family, description and whether the set admits it.

    Columns of ``table_columns`` missing from the registry count as
    toss-confirmed, so only the wider set admits them.
    """
    for s in feature_sets:
        check_feature_set(s)
    reg = registry.select("column", "availability", "family", "description")
    if table_columns is not None:
        spark = registry.sparkSession
        extra = spark.createDataFrame([(c,) for c in table_columns if c != "league_id"], "column string")
        extra = extra.join(reg, "column", "left_anti").select(
            "column", F.lit("toss_confirmed").alias("availability"), F.lit("unregistered").alias("family"),
            F.lit("column not in the registry").alias("description"))
        reg = reg.unionByName(extra)
    sets = F.array(*[F.struct(F.lit(s).alias("name"), F.array(*[F.lit(a) for a in FEATURE_SETS[s]]).alias("levels"))
                     for s in feature_sets])
    rows = reg.select("*", F.explode(sets).alias("fs"))
    allowed = F.array_contains(F.col("fs.levels"), F.col("availability")) & ~F.col("column").isin(*ALWAYS_IDENTIFIERS)
    return rows.select(F.col("fs.name").alias("feature_set"), "column", "availability", "family", "description",
                       allowed.alias("allowed"))


INTERACTIONS = {
    "elo_x_home": ("elo_diff", "*", "home_advantage_diff"),
    "form_x_venue": ("recent_win_rate_diff", "*", "venue_win_rate_diff"),
    "batting_x_bowling": ("batting_power_diff", "*", "bowling_danger_diff"),
    "streak_x_form": ("current_streak_diff", "*", "recent_win_rate_diff"),
    "elo_x_h2h": ("elo_diff", "*", "head_to_head_diff"),
    "xi_bat_x_bowl": ("xi_batting_form_diff", "*", "xi_bowling_form_diff"),
    "nrr_x_form": ("season_nrr_diff", "*", "recent_win_rate_diff"),
    "pp_runs_x_wkts": ("powerplay_runs_diff", "*", "powerplay_wickets_diff"),
    "venue_score_x_chase": ("venue_avg_first_innings_score", "*", "venue_chase_win_pct"),
    "experience_x_form": ("xi_experience_diff", "*", "xi_batting_form_diff"),
    "matchup_edge": ("xi_batting_vs_opponent_diff", "-", "xi_bowling_vs_opponent_diff"),
}
INTERACTION_COLUMNS = [*INTERACTIONS, "combined_strength"]


def interaction_features(features: DataFrame) -> DataFrame:
    """Adds ten products, one difference and one composite strength; nulls propagate."""
    cols = {}
    for name, (a, op, b) in INTERACTIONS.items():
        cols[name] = F.col(a) * F.col(b) if op == "*" else F.col(a) - F.col(b)
    cols["combined_strength"] = (
        F.col("elo_diff") / 100.0 + F.col("recent_win_rate_diff") + F.col("batting_power_diff")
        + F.col("bowling_danger_diff")
    ) / 4.0
    return features.withColumns({k: v.cast("double") for k, v in cols.items()})


def temporal_split(features: DataFrame, window: int = WINDOW, train_end: int = TRAIN_END,
                   valid: int = VALID_SEASON, current: int = CURRENT_SEASON) -> DataFrame:
    """Rows tagged with every role they take: train, validation and live (roles overlap)."""
    bounds = features.groupBy("league_id").agg(F.min("season").alias("_e"), F.max("season").alias("_l"))
    j = features.join(bounds, "league_id")
    m = F.least(F.col("_l"), F.lit(current))
    roles = F.array(
        F.when(F.col("season").between(F.greatest(F.col("_e"), F.lit(train_end - window + 1)), F.lit(train_end)),
               F.lit("train")),
        F.when(F.col("season") == valid, F.lit("validation")),
        F.when(F.col("season").between(F.greatest(F.col("_e"), m - window + 1), m), F.lit("live")),
    )
    return j.withColumn("role", F.explode(F.filter(roles, lambda r: r.isNotNull()))).drop("_e", "_l")


def recency_weights(rows: DataFrame, slope: float = RECENCY_SLOPE, group: Sequence[str] = ("league_id",)) -> DataFrame:
    """weight = 1 + slope * (season - earliest season of the group's rows)."""
    w = Window.partitionBy(*group)
    return rows.withColumn("weight", 1.0 + slope * (F.col("season") - F.min("season").over(w)))


def numeric_feature_columns(features: DataFrame, registry_order: Sequence[str] | None = None) -> list[str]:
    """Numeric, non-identifier feature columns in registry (or table) order."""
    order = list(registry_order) if registry_order else [c for c in FEATURE_COLUMNS]
    ident = set(["match_id", "date", "season", "venue", "team_a", "team_b", "is_playoff", "month", "label"])
    dtypes = dict(features.dtypes)
    cols = [c for c in order if c in dtypes and c not in ident]
    cols += [c for c in features.columns if c not in cols and c not in ident and c != "league_id"
             and dtypes[c] in ("double", "float", "int", "bigint") and c not in ("weight",)]
    return cols


MEDIAN_ACCURACY = 100_000


def exact_medians(long: DataFrame, keys: Sequence[str], x: str = "x",
                  accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Exact median of ``x`` per ``keys`` (mean of the two middle values; nulls ignored).

    No group's values are gathered in one place.  ``percentile_approx`` first
    brackets the middle ranks (its rank error is at most n / accuracy, so a
    bracket several errors wide on each side holds both middle values); then only
    the values inside the bracket, as (value, count) pairs, are gathered and
    the exact middle values are found from the count of values below it.
    """
    keys = list(keys)
    d = 4.0 / accuracy
    v = F.col(x)
    bounds = long.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("_n"), F.percentile_approx(v, [max(0.0, 0.5 - d), min(1.0, 0.5 + d)], accuracy).alias("_b"))
    j = long.where(v.isNotNull()).join(bounds, keys)
    lo, hi = F.col("_b")[0], F.col("_b")[1]
    below = j.groupBy(*keys).agg(F.sum((v < lo).cast("long")).alias("_below"))
    inside = j.where((v >= lo) & (v <= hi)).groupBy(*keys, x).agg(F.count(F.lit(1)).alias("_c"))
    window = inside.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col(x).alias("v"), "_c"))).alias("_vals"))
    t = bounds.join(below, keys).join(window, keys)
    # 0-based ranks of the two middle values, relative to the first value in the bracket.
    r1 = F.floor((F.col("_n") - 1) / 2) - F.col("_below")
    r2 = F.floor(F.col("_n") / 2) - F.col("_below")

    def kth(r):
        acc = F.aggregate(
            "_vals", F.struct(F.lit(0).cast("long").alias("cum"), F.lit(None).cast("double").alias("hit")),
            lambda a, e: F.struct(
                (a["cum"] + e["_c"]).alias("cum"),
                F.when(a["hit"].isNull() & (a["cum"] + e["_c"] > r), e["v"].cast("double")).otherwise(a["hit"])
                .alias("hit")))
        return acc["hit"]

    return t.select(*keys, ((kth(r1) + kth(r2)) / 2.0).alias("median"))


def scaling_stats(train: DataFrame, columns: Sequence[str], group: Sequence[str] = ("league_id",)) -> DataFrame:
    """Per group and column: exact training median, then mean and population deviation of filled values."""
    long = train.select(*group, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns
    ])).alias("kv")).select(*group, "kv.column", "kv.x")
    med = exact_medians(long, [*group, "column"])
    filled = long.join(med, [*group, "column"], "left").withColumn("xf", F.coalesce(F.col("x"), F.col("median")))
    stats = filled.groupBy(*group, "column").agg(
        F.first("median").alias("median"), F.avg("xf").alias("mean"), F.stddev_pop("xf").alias("sd"))
    return stats.withColumn(
        "scale", F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(1.0)).otherwise(F.col("sd")))


def categorical_modes(train: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS,
                      group: Sequence[str] = ("league_id",)) -> DataFrame:
    """Per group and column: the most frequent training value, ties to the smallest string."""
    long = train.select(*group, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in columns])).alias("kv")
    ).select(*group, "kv.column", "kv.v").where(F.col("v").isNotNull())
    counts = long.groupBy(*group, "column", "v").count()
    w = Window.partitionBy(*group, "column").orderBy(F.col("count").desc(), F.col("v").asc())
    return counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        *group, "column", F.col("v").alias("mode"))


def impute_standardize_long(rows: DataFrame, stats: DataFrame, columns: Sequence[str],
                            key: Sequence[str] = ROW_KEY, group: Sequence[str] = ("league_id",)) -> DataFrame:
    """One row per (feature row, numeric column): filled with the median, then z-scored.

    A group without training rows has no statistics, so its values are null.
    """
    long = rows.select(*key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns
    ])).alias("kv")).select(*key, "kv.column", "kv.x")
    j = long.join(stats, [*group, "column"], "left")
    return j.select(*key, "column",
                    ((F.coalesce(F.col("x"), F.col("median")) - F.col("mean")) / F.col("scale")).alias("value"))

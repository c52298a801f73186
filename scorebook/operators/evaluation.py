"""Prediction metrics by group, one-feature baselines, leaderboards and confidence tiers.

Every metric takes its grouping keys, so one job scores all leagues,
candidates and seasons at once; each is a partial/final hash aggregate (AUC
adds one sort within each group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BY = ("league_id", "baseline", "season")
PROB_CLIP = 1e-6
BASELINES = (
    "elo_expected_team_a",
    "elo_home_expected_team_a",
    "recent_win_rate_diff",
    "season_win_rate_diff",
    "venue_win_rate_diff",
)


def _clip(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(PROB_CLIP)), F.lit(1 - PROB_CLIP))


def baseline_predictions(features: DataFrame) -> DataFrame:
    """Five one-feature predictors per row: two rating expectations and three win-rate signs.

    A zero difference gives 0.55 to both mirrored rows.
    """
    def p(c: str) -> Column:
        if c.startswith("elo"):
            return _clip(F.col(c))
        return F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(F.col(c) >= 0, F.lit(0.55)).otherwise(
            F.lit(0.45))

    rows = features.select(
        "league_id", "match_id", "team_a", "season", "label",
        F.explode(F.array(*[F.struct(F.lit(c).alias("baseline"), p(c).alias("p")) for c in BASELINES])).alias("b"),
    )
    return rows.select("league_id", "match_id", "team_a", "b.baseline", "season", "label", "b.p")


def classification_metrics(pred: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Accuracy with a normal interval, balanced accuracy, precision, recall and F1 at p >= 0.5."""
    hit = (F.col("p") >= 0.5).cast("int")
    agg = pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("match_id").alias("matches"),
        F.sum((hit == F.col("label")).cast("int")).alias("_correct"),
        F.sum(((hit == 1) & (F.col("label") == 1)).cast("int")).alias("_tp"),
        F.sum(((hit == 1) & (F.col("label") == 0)).cast("int")).alias("_fp"),
        F.sum(((hit == 0) & (F.col("label") == 1)).cast("int")).alias("_fn"),
        F.sum(((hit == 0) & (F.col("label") == 0)).cast("int")).alias("_tn"),
    )

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    acc = ratio(F.col("_correct"), F.col("rows"))
    half = 1.96 * F.sqrt(acc * (1 - acc) / F.col("rows"))
    prec = ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    rec = ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    spec = ratio(F.col("_tn"), F.col("_tn") + F.col("_fp"))
    return agg.select(
        *by,
        acc.alias("accuracy"),
        F.greatest(acc - half, F.lit(0.0)).alias("interval_low"),
        F.least(acc + half, F.lit(1.0)).alias("interval_high"),
        ((rec + spec) / 2).alias("balanced_accuracy"),
        prec.alias("precision"),
        rec.alias("recall"),
        ratio(2 * prec * rec, prec + rec).alias("f1"),
        F.col("rows").cast("bigint"),
        F.col("matches").cast("bigint"),
    )


def roc_auc(pred: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Exact ROC AUC (Mann-Whitney) with ties counting one half; null when a class is absent."""
    per_p = pred.groupBy(*by, "p").agg(
        F.sum((F.col("label") == 1).cast("long")).alias("pos"),
        F.sum((F.col("label") == 0).cast("long")).alias("neg"),
    )
    w = Window.partitionBy(*by).orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    scored = per_p.withColumn("_neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = scored.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("_neg_below") + 0.5 * F.col("neg"))).alias("_u"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    return agg.select(*by, F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p") * F.col("_n")))
                      .alias("auc"))


def probability_metrics(pred: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Brier score, clipped log loss, exact ROC AUC and mean confidence."""
    q = _clip(F.col("p"))
    y = F.col("label").cast("double")
    agg = pred.groupBy(*by).agg(
        F.avg(F.pow(F.col("p") - y, 2)).alias("brier"),
        F.avg(-(y * F.log(q) + (1 - y) * F.log(1 - q))).alias("log_loss"),
        F.avg(F.greatest(F.col("p"), 1 - F.col("p"))).alias("mean_confidence"),
    )
    return agg.join(roc_auc(pred, by), list(by)).select(*by, "brier", "log_loss", "auc", "mean_confidence")


def calibration_bin(p: Column, bins: int = 10) -> Column:
    """Index i with e_i <= p < e_(i+1) for double edges e_i = i * (1/bins); p = 1 in the last bin."""
    step = 1.0 / bins if bins != 10 else 0.1
    b0 = F.floor(p * bins).cast("int")
    b1 = F.when(b0 * F.lit(step) > p, b0 - 1).otherwise(b0)
    b2 = F.when((b1 + 1) * F.lit(step) <= p, b1 + 1).otherwise(b1)
    return F.least(F.greatest(b2, F.lit(0)), F.lit(bins - 1))


def calibration_error(pred: DataFrame, by: Sequence[str] = BY, bins: int = 10) -> DataFrame:
    """Expected calibration error over equal-width probability bins."""
    per_bin = pred.groupBy(*by, calibration_bin(F.col("p"), bins).alias("_bin")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("p").alias("_mp"), F.avg(F.col("label").cast("double")).alias("_ml"))
    w = Window.partitionBy(*by)
    return per_bin.withColumn("_tot", F.sum("_n").over(w)).groupBy(*by).agg(
        F.sum(F.col("_n") / F.col("_tot") * F.abs(F.col("_mp") - F.col("_ml"))).alias("ece"))


def fixture_accuracy(pred: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Share of two-row matches whose higher-p row (ties: first team alphabetically) has label 1; null without such a match."""
    per_match = pred.groupBy(*by, "match_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.struct((-F.col("p")).alias("np"), F.col("team_a").alias("t"), F.col("label").alias("l"))).alias("_pick"),
    )
    pair = F.col("_rows") == 2
    agg = per_match.groupBy(*by).agg(
        F.count_if(pair).alias("pairs"),
        F.count_if(pair & (F.col("_pick.l") == 1)).alias("_correct"),
    )
    return agg.select(*by, F.try_divide("_correct", "pairs").alias("fixture_accuracy"),
                      F.col("pairs").cast("bigint"))


def season_metrics(pred: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """All metrics of one prediction table, one row per group."""
    keys = list(by)
    return (classification_metrics(pred, by)
            .join(probability_metrics(pred, by), keys)
            .join(calibration_error(pred, by), keys)
            .join(fixture_accuracy(pred, by), keys, "left"))


def candidate_leaderboard(metrics: DataFrame, candidate: str = "baseline", first_season: int = 2016,
                          group: Sequence[str] = ("league_id",)) -> DataFrame:
    """Rank candidates by row-weighted accuracy over holdout seasons, then mean AUC."""
    m = metrics.where(F.col("season") >= first_season)
    agg = m.groupBy(*group, candidate).agg(
        (F.sum(F.col("accuracy") * F.col("rows")) / F.sum("rows")).alias("weighted_accuracy"),
        F.avg("accuracy").alias("mean_accuracy"),
        (F.sum(F.when(F.col("pairs") > 0, F.col("fixture_accuracy") * F.col("pairs")))
         / F.sum(F.when(F.col("pairs") > 0, F.col("pairs")))).alias("weighted_fixture_accuracy"),
        F.avg("auc").alias("mean_auc"),
        F.avg("log_loss").alias("mean_log_loss"),
        F.avg("brier").alias("mean_brier"),
        F.count(F.lit(1)).cast("bigint").alias("seasons"),
    )
    w = Window.partitionBy(*group).orderBy(F.col("weighted_accuracy").desc(), F.col("mean_auc").desc_nulls_last(),
                                           F.col(candidate).asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


HIGH_CONFIDENCE = 0.65
MEDIUM_CONFIDENCE = 0.55


def confidence_tier(confidence: Column) -> Column:
    return (F.when(confidence >= HIGH_CONFIDENCE, F.lit("high"))
            .when(confidence >= MEDIUM_CONFIDENCE, F.lit("medium")).otherwise(F.lit("low")))


def confidence_tiers(pred: DataFrame, key: Sequence[str] = ("league_id", "match_id", "team_a", "baseline")) -> DataFrame:
    conf = F.greatest(F.col("p"), 1 - F.col("p"))
    return pred.select(*key, conf.alias("confidence"), confidence_tier(conf).alias("tier"))

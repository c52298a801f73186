"""Walk-forward backtests and grid searches over time-ordered folds.

A fold is a holdout season.  Its training rows are the seasons just before
it, so rows are replicated once per fold they train (``explode`` of the fold
range, no join).  Logistic candidates are fitted for every (league, fold)
block in one block-diagonal fit (see :mod:`scorebook.operators.models`);
trees are grown for every block in a task of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators import evaluation, models, trees
from scorebook.operators.modeling import RECENCY_SLOPE
from scorebook.session import cut_lineage

FIRST_HOLDOUT = 2016


@dataclass(frozen=True)
class Candidate:
    name: str
    model: str  # "logistic", "forest" or "boosted"
    window: int
    features: tuple[str, ...]
    penalty: str = "l1"
    c: float = 0.1
    params: dict = field(default_factory=dict, hash=False, compare=False)
    categorical: tuple[str, ...] = ()


def fold_rows(features: DataFrame, window: int, first_holdout: int = FIRST_HOLDOUT,
              last_holdout: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Training rows tagged with each fold they train, and holdout rows tagged with their fold."""
    if last_holdout is not None:
        f = features.withColumn("_last", F.lit(last_holdout))
    else:
        # The latest season per league: a small aggregate joined back, not a window over a whole league.
        latest = features.groupBy("league_id").agg(F.max("season").alias("_last"))
        f = features.join(latest, "league_id")
    train = f.withColumn("fold", F.explode(F.sequence(F.col("season") + 1, F.col("season") + window))).where(
        (F.col("fold") >= first_holdout) & (F.col("fold") <= F.col("_last"))).drop("_last")
    train = _weighted(train)
    test = f.where((F.col("season") >= first_holdout) & (F.col("season") <= F.col("_last"))).withColumn(
        "fold", F.col("season")).drop("_last")
    return train, test


def rows_with_history(features: DataFrame, rows: DataFrame, window: int, first_holdout: int = FIRST_HOLDOUT) -> tuple[DataFrame, DataFrame]:
    """``rows`` tagged with their season as fold, and the ``features`` of the seasons just before, which train it."""
    test = rows.where(F.col("season") >= first_holdout).withColumn("fold", F.col("season"))
    train = features.withColumn("fold", F.explode(F.sequence(F.col("season") + 1, F.col("season") + window)))
    return _weighted(train.join(test.select("league_id", "fold").distinct(), ["league_id", "fold"], "left_semi")), test


def _weighted(train: DataFrame) -> DataFrame:
    """Adds ``weight``, which grows with the season within each league and fold."""
    first = train.groupBy("league_id", "fold").agg(F.min("season").alias("_first"))
    return train.join(first, ["league_id", "fold"]).withColumn(
        "weight", 1.0 + RECENCY_SLOPE * (F.col("season") - F.col("_first"))).drop("_first")


def score_candidate(cand: Candidate, train: DataFrame, test: DataFrame,
                    block: Sequence[str] = ("league_id", "fold")) -> DataFrame:
    """Holdout probabilities ``p`` of one candidate for every fold, written once."""
    block = list(block)
    enc = models.fit_encoding(train, list(cand.features), block, cand.categorical)
    tr, te = cut_lineage(models.encode(train, enc)), cut_lineage(models.encode(test, enc))
    if tr.isEmpty():
        scored = te.where(F.lit(False)).withColumn("p", F.lit(0.5))
    elif cand.model == "logistic":
        scored = models.predict(models.fit_block_logistic(tr, block, cand.penalty, cand.c), te, block)
    else:
        scored = trees.predict_trees(trees.fit_trees(tr, cand.model, block, **cand.params), te, cand.model, block)
    # A season without training rows has no forecast.
    scored = scored.join(tr.select(*block).distinct(), block, "left_semi")
    return cut_lineage(scored.select("league_id", "fold", "match_id", "team_a", "season", "label", "p"))


def walk_forward(features: DataFrame, candidates: Sequence[Candidate], baselines: DataFrame | None = None,
                 first_holdout: int = FIRST_HOLDOUT) -> DataFrame:
    """Metrics per (league, candidate, holdout season) for model candidates and one-feature baselines."""
    preds = []
    for cand in candidates:
        p = score_candidate(cand, *fold_rows(features, cand.window, first_holdout))
        preds.append(p.drop("fold").withColumn("candidate", F.lit(cand.name)))
    if baselines is not None:
        preds.append(baselines.where(F.col("season") >= first_holdout).select(
            "league_id", "match_id", "team_a", "season", "label", "p", F.col("baseline").alias("candidate")))
    allp = preds[0]
    for p in preds[1:]:
        allp = allp.unionByName(p)
    allp = allp.where(F.col("p").isNotNull())
    return evaluation.season_metrics(allp, ("league_id", "candidate", "season"))


def quality_gate(by_season: DataFrame, leaderboard: DataFrame, primary: str, valid_season: int,
                 target: float = 0.97, baseline_names: Sequence[str] = evaluation.BASELINES) -> DataFrame:
    """Per league: whether the primary candidate's holdout accuracy reaches ``target``, and the lift
    of the best model over the best baseline (row-weighted accuracy across holdout seasons)."""
    prim = by_season.where((F.col("candidate") == primary) & (F.col("season") == valid_season)).select(
        "league_id", F.col("accuracy").alias("primary_accuracy"))
    is_base = F.col("candidate").isin(*baseline_names)
    best = leaderboard.groupBy("league_id").agg(
        F.max(F.when(~is_base, F.col("weighted_accuracy"))).alias("best_model_accuracy"),
        F.max_by(F.when(~is_base, F.col("candidate")), F.when(~is_base, F.col("weighted_accuracy"))).alias("best_model"),
        F.max(F.when(is_base, F.col("weighted_accuracy"))).alias("best_baseline_accuracy"),
        F.max_by(F.when(is_base, F.col("candidate")), F.when(is_base, F.col("weighted_accuracy"))).alias("best_baseline"),
    )
    j = best.join(prim, "league_id", "left")
    return j.select(
        "league_id", F.lit(primary).alias("primary"), "primary_accuracy", F.lit(target).alias("target"),
        F.coalesce(F.col("primary_accuracy") >= target, F.lit(False)).alias("passed"),
        "best_model", "best_model_accuracy", "best_baseline", "best_baseline_accuracy",
        (F.col("best_model_accuracy") - F.col("best_baseline_accuracy")).alias("lift"),
    )


def grid_search(features: DataFrame, candidates: Sequence[Candidate], holdout: int, windows: Sequence[int]) -> DataFrame:
    """Holdout accuracy, fixture accuracy and AUC per (league, configuration, window), ranked.

    Every result is returned, with its rank.  Configurations are fitted for every window at once: the fold key is the
    window length, all folds share the one holdout season.
    """
    preds = []
    folds = features.withColumn("fold", F.explode(F.array(*map(F.lit, windows))))
    train = cut_lineage(_weighted(folds.where(F.col("season").between(holdout - F.col("fold"), holdout - 1))))
    test = folds.where(F.col("season") == holdout)
    for order, cand in enumerate(candidates):
        preds.append(score_candidate(cand, train, test).withColumnRenamed("fold", "window").withColumns(
            {"config": F.lit(cand.name), "grid_order": F.lit(order)}))
    allp = preds[0]
    for p in preds[1:]:
        allp = allp.unionByName(p)
    by = ("league_id", "config", "grid_order", "window")
    m = (evaluation.classification_metrics(allp, by).join(evaluation.roc_auc(allp, by), list(by))
         .join(evaluation.fixture_accuracy(allp, by), list(by), "left"))
    w = Window.partitionBy("league_id").orderBy(F.col("accuracy").desc(), F.col("grid_order").asc(),
                                                F.col("window").asc())
    ranked = m.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("league_id", "rank", "config", "window", "accuracy", "fixture_accuracy", "auc", "rows",
                         (F.col("rank") == 1).alias("best"))

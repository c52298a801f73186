"""Toxicity of documents from subword vectors and a linear softmax.

A document is the average of the vectors of its distinct informative character
n-grams; vectors and softmax weights are trained together, so a misspelled word
is judged by the n-grams that it shares with words seen in training.  N-grams
whose share of documents hardly differs between the classes carry no vector.
The others weigh by how far they keep to one class, so that one insult, however
rare, is not lost among the common n-grams of a long text.

Defined results: null and empty texts have no n-grams and get the score of the
bias alone; labelled rows with a null label or text are not learned from;
without labelled rows of both classes the score is the share of toxic labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.storage import relieved
from scorebook.llm.subwords import BUCKETS, word_ngrams
from scorebook.sources.tables import read_table

#: Labelled documents of each class that the model is fitted on at most; counts of each class weight them.
MAX_PER_CLASS = 8_000
#: Smallest difference between the classes, in standard errors, at which an n-gram gets a vector.
MIN_CONTRAST = 4.0
DIMENSIONS = 8
#: N-grams without a signal that every average includes, so that one n-gram alone decides nothing.
PADDING = 20.0
SCALE = 10.0
#: N-grams of documents handled at a time while fitting, which bounds the memory for it.
_SLICE = 1 << 20
_CLASSES = np.array([-1.0, 1.0])  # clean, toxic


@dataclass(frozen=True)
class ToxicityModel:
    slots: np.ndarray  # bucket -> row in vectors, -1: none
    telling: np.ndarray  # weight of each vector in an average, 0 to 1
    vectors: np.ndarray
    weights: np.ndarray  # DIMENSIONS x (clean, toxic)
    bias: np.ndarray

    def scores(self, texts: pd.Series) -> pd.Series:
        """Softmax probability of the toxic class."""
        push = self.vectors @ (self.weights[:, 1] - self.weights[:, 0]) * self.telling * SCALE
        margins = np.zeros(len(texts))
        for i, text in enumerate(texts):
            rows = _slots(self.slots, text)
            margins[i] = push[rows].sum() / (self.telling[rows].sum() + PADDING)
        return pd.Series(1 / (1 + np.exp(-np.clip(margins + self.bias[1] - self.bias[0], -50, 50))))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept for testing, from a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_per_class: int = MAX_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``max_per_class`` documents of each class, chosen by a hash of their ids."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("y")).where("y in (0, 1)").distinct()
    totals = {r.y: r["count"] for r in known.groupBy("y").count().collect()}
    chosen = [known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class) for y in (0, 1)]
    texts = docs.select("doc_id", "text").where("text is not null")
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")  # 2 x max_per_class ids
    slots, telling = informative(sample)

    @F.pandas_udf("binary")
    def known_slots(texts: pd.Series) -> pd.Series:
        return pd.Series([_slots(slots, t).tobytes() for t in texts], dtype=object)

    rows = sample.select("doc_id", "y", known_slots("text").alias("slots")).toPandas().sort_values(["doc_id", "y"])
    y = rows.y.to_numpy(float)
    return fit([np.frombuffer(s, np.int32) for s in rows.slots], y, np.where(y == 1, totals.get(1, 0), totals.get(0, 0)), slots, telling)


def _slots(slots: np.ndarray, text: str | None) -> np.ndarray:
    found = slots[word_ngrams(text)]
    return found[found >= 0]


def informative(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Number the buckets whose share of documents differs between the classes, -1 for the others; and the weight of each."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in relieved(batches):
            for y, text in zip(batch.y, batch.text, strict=True):
                counts[y, word_ngrams(text)] += 1
        bucket = np.flatnonzero(counts.any(0))
        yield pd.DataFrame({"bucket": bucket, "clean": counts[0, bucket], "toxic": counts[1, bucket]})

    sizes = {r.y: r["count"] for r in sample.groupBy("y").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    slots, telling = np.full(BUCKETS, -1, np.int32), np.zeros(0)
    if n_clean and n_toxic:
        pooled = (F.col("toxic") + F.col("clean") + 1) / (n_clean + n_toxic + 2)
        toxic, clean = (F.col("toxic") + 0.5) / (n_toxic + 1), (F.col("clean") + 0.5) / (n_clean + 1)
        contrast = F.abs(toxic - clean)
        counts = sample.select("y", "text").mapInPandas(counted, "bucket int, clean long, toxic long")
        counts = counts.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        error = F.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_clean))
        chosen = counts.where(contrast / error > MIN_CONTRAST).select("bucket", (contrast / (toxic + clean)).alias("telling"))
        rows = sorted(chosen.collect())  # BUCKETS at most
        slots[[r.bucket for r in rows]] = np.arange(len(rows))
        telling = np.array([r.telling for r in rows])
    return slots, telling


def fit(
    features: list[np.ndarray], y: np.ndarray, class_total: np.ndarray, slots: np.ndarray, telling: np.ndarray, epochs: int = 150
) -> ToxicityModel:
    """Vectors and softmax weights by full-batch Adam; ``class_total`` is the size of each row's class in the corpus."""
    n_toxic, n_clean, n_slots = y.sum(), (1 - y).sum(), len(telling)
    rng = np.random.default_rng(0)
    if not n_toxic or not n_clean or not n_slots:
        share = (n_toxic + 0.5) / (len(y) + 1) if len(y) else 0.0
        bias = np.array([0.0, np.log(share / (1 - share)) if share else -50.0])
        return ToxicityModel(slots, telling, np.zeros((n_slots, DIMENSIONS)), np.zeros((DIMENSIONS, 2)), bias)

    row, slot = np.repeat(np.arange(len(y), dtype=np.int32), [len(f) for f in features]), np.concatenate(features)
    slices = [slice(i, i + _SLICE) for i in range(0, len(slot), _SLICE)]
    by_row = lambda values: sum((np.bincount(row[s], values[slot[s]], len(y)) for s in slices), np.zeros(len(y)))
    by_slot = lambda values: sum((np.bincount(slot[s], values[row[s]], n_slots) for s in slices), np.zeros(n_slots))
    size = SCALE / (by_row(telling) + PADDING)
    importance = class_total / np.where(y == 1, n_toxic, n_clean)
    importance = importance / importance.sum()
    parameters = [rng.normal(0, 0.1, (n_slots, DIMENSIONS)), rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    for step in range(1, epochs + 1):
        vectors, weights, bias = parameters
        # With two classes only the difference of their weights counts, so each n-gram passes on one number, not a vector.
        towards_toxic = weights[:, 1] - weights[:, 0]
        margins = by_row(vectors @ towards_toxic * telling) * size + bias[1] - bias[0]
        wrong = (1 / (1 + np.exp(-np.clip(margins, -500, 500))) - y) * importance
        pull = by_slot(wrong * size) * telling
        gradients = [
            np.outer(pull, towards_toxic) + 1e-7 * vectors,
            np.outer(pull @ vectors, _CLASSES) + 1e-4 * weights,
            wrong.sum() * _CLASSES,
        ]
        for p, g, m, s in zip(parameters, gradients, means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-9)
    return ToxicityModel(slots, telling, *parameters)


def scorer(spark: SparkSession, model: ToxicityModel):
    """A function from a text column to a column of scores between 0 and 1."""
    shared = spark.sparkContext.broadcast(model)  # one int for each bucket, and BUCKETS vectors at most

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in relieved(batches):
            yield shared.value.scores(texts)

    return score


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model that never saw the held-out fold."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    score = scorer(spark, train(docs, labels.where(~held_out(F.col("doc_id")))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    return docs.where(scorer(docs.sparkSession, model)(F.col(text)) < threshold)

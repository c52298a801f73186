"""Encoding feature rows and fitting MLlib models for many leagues at once.

Encoding is learned per league from training rows: numeric features are
median-filled and z-scored, then ``venue``, ``team_a`` and ``team_b`` are
one-hot over the league's training vocabulary (all zeros when unseen).  Each
league's vector has the same width ``D``; the last slot is a constant that
acts as the league's intercept.

**One fit for every league.**  A per-league L1/L2 logistic regression with
inverse strength ``C`` minimises ``pen(b_l) + C * sum_i w_i loss_i`` for
each league ``l``.  Crossing the league one-hot with the league vector
(MLlib ``Interaction``) gives a block-diagonal design; one
``LogisticRegression`` over all leagues with ``regParam = 1 / (C * W)``
(``W`` the total weight) then separates exactly into the per-league
problems, so one distributed fit replaces a loop of small fits.  The
intercept slot holds a large constant, which makes its penalty negligible.
The same trick keys blocks by ``(league, fold)`` for backtests and grid
searches.  Tree ensembles are fitted block by block in :mod:`scorebook.operators.trees`.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.operators.modeling import CATEGORICAL_COLUMNS, scaling_stats

INTERCEPT_SCALE = 1000.0


@dataclass
class Encoding:
    """Per-block encoding tables and the common vector layout."""

    numeric: list[str]
    stats: DataFrame  # block keys, column, median, mean, scale
    vocab: DataFrame  # block keys, column, value, idx
    widths: dict[str, int]  # one-hot width per categorical column
    block: list[str]

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(self.widths.values()) + 1

    def offsets(self) -> dict[str, int]:
        out, pos = {}, len(self.numeric)
        for c in self.widths:
            out[c] = pos
            pos += self.widths[c]
        return out


def fit_encoding(train: DataFrame, numeric: Sequence[str], block: Sequence[str] = ("league_id",),
                 categorical: Sequence[str] = CATEGORICAL_COLUMNS) -> Encoding:
    """Learn medians, means, deviations and vocabularies from training rows, per block."""
    block = list(block)
    stats = scaling_stats(train, list(numeric), block)
    vals = train.select(*block, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in categorical or CATEGORICAL_COLUMNS
    ])).alias("kv")).select(*block, "kv.column", "kv.value").where(F.col("value").isNotNull() & F.lit(bool(categorical))).distinct()
    w = Window.partitionBy(*block, "column").orderBy("value")
    vocab = vals.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    sizes = vocab.groupBy("column").agg(F.max("idx").alias("m")).collect()
    widths = {c: 0 for c in categorical}
    for r in sizes:
        widths[r["column"]] = int(r["m"]) + 1
    return Encoding(list(numeric), stats, vocab, widths, block)


def encode(rows: DataFrame, enc: Encoding) -> DataFrame:
    """Adds ``x``: the encoded array of width ``enc.width`` (intercept slot last).

    The block's statistics and vocabularies travel as maps in one small row
    per block, so encoding is a single join whatever the number of columns.
    """
    stats = enc.stats.groupBy(*enc.block).agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("column"), F.struct("median", "mean", "scale")))).alias("_stats"))
    vocab = enc.vocab.groupBy(*enc.block).agg(*[
        F.map_from_entries(F.collect_list(F.when(F.col("column") == c, F.struct("value", "idx")))).alias(f"_voc_{c}")
        for c in enc.widths]) if enc.widths else None
    out = rows.join(stats, enc.block, "left")
    out = out.join(vocab, enc.block, "left") if enc.widths else out
    num = []
    for c in enc.numeric:
        st = F.col("_stats")[c]
        num.append(F.coalesce((F.coalesce(F.col(c).cast("double"), st["median"]) - st["mean"]) / st["scale"],
                              F.lit(0.0)))
    parts = [F.array(*num)]
    for c in enc.widths:
        n = enc.widths[c]
        if n:
            parts.append(_one_hot(F.col(f"_voc_{c}")[F.col(c)], n))
    parts.append(F.array(F.lit(INTERCEPT_SCALE)))
    return out.withColumn("x", F.concat(*parts)).drop("_stats", *[f"_voc_{c}" for c in enc.widths])


def _one_hot(idx, n: int):
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda i: F.when(i == idx, F.lit(1.0)).otherwise(F.lit(0.0)))


def position_names(enc: Encoding, blocks: DataFrame | None = None) -> DataFrame:
    """Name of every vector position per block: numeric column, 'column=value', or 'intercept'.

    ``blocks`` may name further blocks, which have no values to name.
    """
    blocks = enc.stats.select(*enc.block).distinct() if blocks is None else blocks
    offs = enc.offsets()
    cats = enc.vocab.select(
        *enc.block,
        (F.col("idx") + F.element_at(F.create_map(*[x for c in enc.widths for x in (F.lit(c), F.lit(offs[c]))]),
                                     F.col("column"))).cast("int").alias("position"),
        F.concat(F.col("column"), F.lit("="), F.col("value")).alias("name"),
    )
    fixed = [(i, c) for i, c in enumerate(enc.numeric)] + [(enc.width - 1, "intercept")]
    arr = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(n).alias("name")) for i, n in fixed])
    fixed_per_block = blocks.select("*", F.explode(arr).alias("n")).select(*blocks.columns, "n.position", "n.name")
    return fixed_per_block.unionByName(cats)


def _block_pipeline(block: Sequence[str], penalty: str, c: float, total_weight: float, max_iter: int,
                    fit_intercept: bool = False) -> Pipeline:
    indexer = StringIndexer(inputCol="_block", outputCol="_block_idx", stringOrderType="alphabetAsc",
                            handleInvalid="skip")
    onehot = OneHotEncoder(inputCols=["_block_idx"], outputCols=["_block_vec"], dropLast=False)
    cross = Interaction(inputCols=["_block_vec", "_xv"], outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", fitIntercept=fit_intercept,
        standardization=False,
        regParam=1.0 / (c * total_weight), elasticNetParam=1.0 if penalty == "l1" else 0.0, maxIter=max_iter,
        tol=1e-9, probabilityCol="probability", rawPredictionCol="raw", predictionCol="prediction",
    )
    return Pipeline(stages=[indexer, onehot, cross, lr])


def with_block(df: DataFrame, block: Sequence[str], width: int) -> DataFrame:
    """Adds the block label and ``x`` as an ML vector carrying its width in column metadata."""
    return df.withColumn("_block", F.concat_ws("|", *[F.col(k).cast("string") for k in block])).withColumn(
        "_xv", array_to_vector(F.col("x")).alias("_xv", metadata=_vector_attrs(width)))


def _vector_attrs(width: int) -> dict:
    return {"ml_attr": {"attrs": {"numeric": [{"idx": i, "name": f"x{i}"} for i in range(width)]},
                        "num_attrs": width}}


def fit_block_logistic(train: DataFrame, block: Sequence[str] = ("league_id",), penalty: str = "l1",
                       c: float = 0.1, max_iter: int = 200) -> PipelineModel:
    """One weighted logistic regression per block, fitted as a single block-diagonal problem.

    ``train`` carries ``x`` (from :func:`encode`), ``label`` and ``weight``.
    """
    width = len(train.select("x").first()["x"])
    t = with_block(train, block, width).select("_block", "_xv", F.col("label").cast("double").alias("label"),
                                        F.col("weight").cast("double").alias("weight"))
    agg = t.agg(F.sum("weight").alias("w"), F.count_distinct("_block").alias("blocks")).first()
    total = agg["w"] or 1.0
    # MLlib zeroes the coefficient of a constant non-zero column when it fits no intercept.  With
    # several blocks each intercept slot varies across rows; with one block it is constant, so
    # the model fits its own (unpenalised) intercept instead.
    return _block_pipeline(block, penalty, c, float(total), max_iter, fit_intercept=agg["blocks"] == 1).fit(t)


def predict(model: PipelineModel, rows: DataFrame, block: Sequence[str] = ("league_id",)) -> DataFrame:
    """Adds ``p``: the model's probability that label = 1.

    A block without training rows has no coefficients, so its rows get 0.5.
    """
    named = with_block(rows, block, _model_width(model)).withColumn("_label", F.col("label")).drop("label")
    known = F.col("_block").isin(list(model.stages[0].labels))
    scored = model.transform(named.where(known)).withColumn("p", vector_to_array(F.col("probability"))[1])
    columns = [F.col("_label").alias("label") if c == "label" else F.col(c) for c in rows.columns]
    return scored.select(*columns, "p").unionByName(named.where(~known).select(*columns, F.lit(0.5).alias("p")))


def _model_width(model: PipelineModel) -> int:
    blocks = len(model.stages[0].labels)
    return model.stages[-1].numFeatures // blocks


def block_coefficients(model: PipelineModel, width: int) -> DataFrame:
    """Non-zero coefficients as (block, position, coefficient)."""
    indexer = model.stages[0]
    lr = model.stages[-1]
    labels = indexer.labels
    coef = lr.coefficients.toArray()
    spark = SparkSession.getActiveSession()
    rows = [(labels[i // width], i % width, float(v)) for i, v in enumerate(coef) if v != 0.0]
    return spark.createDataFrame(rows, "_block string, position int, coefficient double")


def save_models(path: str, models: dict[str, PipelineModel], manifest: dict) -> None:
    """Save fitted pipelines and a one-row JSON manifest next to them in a new folder."""
    spark = SparkSession.getActiveSession()
    for name, m in models.items():
        m.save(f"{path.rstrip('/')}/{name}")
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "manifest string").coalesce(1).write.text(
        f"{path.rstrip('/')}/manifest")


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def load_manifest(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path.rstrip('/')}/manifest").first()[0])


def save_scorer(path: str, model: PipelineModel, enc: Encoding, seasons: DataFrame, manifest: dict | None = None) -> None:
    """Save all that scoring needs to a new folder: the model, its encoding, and a manifest.

    ``seasons`` holds each league's ``first_season`` and ``last_season`` of training.
    """
    path = path.rstrip("/")
    enc.stats.write.parquet(f"{path}/encoding_stats")
    enc.vocab.write.parquet(f"{path}/encoding_vocabulary")
    seasons.write.parquet(f"{path}/training_seasons")
    layout = {"numeric_features": enc.numeric, "one_hot_widths": list(enc.widths.items()), "block": enc.block}
    save_models(path, {"model": model}, layout | (manifest or {}))


@dataclass
class Scorer:
    """A saved model with its encoding; it scores feature rows and trains nothing."""

    model: PipelineModel
    encoding: Encoding
    seasons: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        path = path.rstrip("/")
        m = load_manifest(spark, path)
        stats, vocab, seasons = (spark.read.parquet(f"{path}/{t}") for t in ("encoding_stats", "encoding_vocabulary", "training_seasons"))
        enc = Encoding(m["numeric_features"], stats, vocab, dict(m["one_hot_widths"]), m["block"])
        return cls(load_model(f"{path}/model"), enc, seasons)

    def score(self, rows: DataFrame) -> DataFrame:
        """Adds ``p``, and the league's ``first_season`` and ``last_season`` of training, null without a model."""
        return predict(self.model, encode(rows, self.encoding)).drop("x").join(self.seasons, "league_id", "left")

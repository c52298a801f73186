"""Held-out accuracy on the labelled tables, misspellings, and odd rows."""

from __future__ import annotations

import os
import random

import pandas as pd
from pyspark.sql import functions as F

from scorebook.llm import toxicity
from tests.llm.conftest import ODD_TEXTS


def test_held_out_accuracy(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    scored = toxicity.score_documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").select("predicted", "toxic").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) / len(toxic) > 0.8
    assert sum(clean) / len(clean) < 0.02


def test_misspellings_and_odd_rows(spark, documents):
    # Invented insults and fillers, made up for this test.
    fill = "river stone garden window music letter paper morning".split()
    texts = [" ".join(fill[i % 5 : i % 5 + 3]) + (" grobbelkopf" if i % 4 == 0 else "") for i in range(200)]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(999, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    new = documents(["stone grobelkopff music", "stone garden music", *ODD_TEXTS]).withColumn("score", F.lit("own"))
    score = toxicity.scorer(spark, model)
    scores = [r.s for r in new.orderBy("doc_id").select(score("text").alias("s")).collect()]
    assert scores[0] > 0.5 > scores[1]
    assert all(0 <= s < 0.5 for s in scores[1:])
    kept = toxicity.without_toxic(new, model)
    assert kept.columns == new.columns and kept.count() == new.count() - 1
    untrained = toxicity.train(docs, labels.limit(0))
    assert toxicity.without_toxic(new, untrained).count() == new.count()


def test_wide_vocabulary_of_insults(spark, documents):
    # Invented insults and fillers, made up for this test; the last thirty insults are rarer than the others.
    rng = random.Random(5)
    insults = ["".join(rng.choices("bcdfghjklmnpqrstvwxzaeiou", k=9)) for _ in range(90)]
    fill = "river stone garden window music letter paper morning".split()
    toxic = [f"{' '.join(rng.sample(fill, 3))} {word}" for i, word in enumerate(insults) for _ in range(16 if i < 60 else 8)]
    clean = [" ".join(rng.sample(fill, 3)) for _ in range(4 * len(toxic))]
    labels = spark.createDataFrame([(i, int(i < len(toxic))) for i in range(len(toxic + clean))], "doc_id long, toxic int")
    model = toxicity.train(documents(toxic + clean), labels)
    scores = model.scores(pd.Series([f"stone music {word}" for word in insults] + ["stone garden music"]))
    assert (scores[:-1] > 0.5).all() and scores.iloc[-1] < 0.5

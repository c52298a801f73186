"""Held-out accuracy on the documents table, and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from scorebook.llm import language_id as li
from tests.llm.conftest import ODD_TEXTS


def test_held_out_accuracy_and_calibration(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    langs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = li.identify_documents(spark, root).join(langs, "doc_id").where("held_out").collect()
    right = [r.lang == r.lang_pred for r in rows]
    assert sum(right) / len(right) > 0.95
    assert abs(sum(r.score for r in rows) / len(rows) - sum(right) / len(right)) < 0.05


def test_odd_rows(spark, documents):
    docs = documents([*ODD_TEXTS, "hello there friend", "123 !"]).withColumn("score", F.lit("own"))
    for model in (li.fit(["hello there", "good day", "bonjour madame", "très bien"] * 5, ["en", "en", "fr", "fr"] * 5), li.train(docs.limit(0))):
        rows = [tuple(r.p) for r in docs.orderBy("doc_id").select(li.identify(docs, model)("text").alias("p")).collect()]
        assert rows[0] == rows[1] == rows[-1] == ("und", 0.0)
        assert rows[-2][0] == ("en" if model.languages else "und") and all(0 <= s <= 1 for _, s in rows)


def test_signs_are_no_letters():
    for text in ("²", "½ 3", "", "12_", "٣", "Ⅷ"):
        assert li.has_letter(text) == any(map(str.isalpha, text))
    assert li.has_letter("½é") and li.has_letter("漢")

"""Every stage of the pipeline takes effect on planted documents and leaves clean ones alone."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from scorebook.llm.pieces import MODEL, Encoder, Vocabulary


def test_planted_documents(spark, documents, tokenizers_dir, tmp_path):
    # Invented words and insults, made up for this test.
    rng = random.Random(9)
    line = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    item, passage, base = line(15), line(70), line(200)
    texts = {i: line(60) + (" grobbelkopf schnarzling" if i % 3 == 0 else "") for i in range(120)}
    texts |= {200: base, 201: base, 202: f"{base} more", 203: f"{line(40)} {passage}", 204: f"{line(50)} {passage} {line(9)}", 205: f"{line(30)} {item}", 206: None, 207: ""}
    root = str(tmp_path)
    docs = documents(list(texts.values()), list(texts))
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    encoder = Encoder(Vocabulary(f"{tokenizers_dir}/{MODEL}"))
    text = lambda ids: encoder.decode(np.array(ids, int), np.array([0, len(ids)]))[0].tobytes().decode()[1:]
    left = {r.doc_id: text(r.ids) for r in corpus_pipeline.run(spark, root).collect()}
    assert set(left) == {i for i in texts if not (i < 120 and i % 3 == 0)} - {201, 202, 205}
    changed = {i for i in left if left[i] != (texts[i] or "")}
    assert changed == {204} and passage[20:-20] not in left[204]


def test_empty_documents(spark, documents, tmp_path):
    none = documents(["x"]).limit(0)
    none.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, none, str(tmp_path)).columns == none.columns
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

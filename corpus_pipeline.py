"""The corpus pipeline: raw documents in, encoded training text out.

Each stage reads what its predecessor kept.  All but the last return documents
with all their columns; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scorebook.llm import decontamination, near_copies, pieces, repeats, toxicity
from scorebook.llm.storage import written
from scorebook.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model trained on ``labels`` finds toxic."""
    return toxicity.without_toxic(docs, toxicity.train(docs, read_table(spark, root, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_copies.one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages out of texts that an earlier document, or the same one, already holds."""
    return repeats.without_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_contaminated(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """SentencePiece ids of each text; the model lies in the folder ``TOKENIZER_DIR``."""
    return pieces.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table, each to the written result of the one before."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, root))
    return docs

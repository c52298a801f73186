"""A local session for the corpus operators and a helper for small tables."""

from __future__ import annotations

import os

import pytest

ODD_TEXTS = [None, "", " ", "\n\t", "a", "é", "ß " * 3, "\u0000x", "one two three", "x" * 30_000, "word " * 9_000]


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts, with all the usual columns."""

    def build(texts, ids=None):
        rows = [(i, t, "en", "src", None) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build

"""Ids against the sentencepiece library, and exact round trips."""

from __future__ import annotations

import os
import random

import sentencepiece

from scorebook.llm import pieces
from tests.llm.conftest import ODD_TEXTS


def test_ids_equal_the_library(spark, documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(8)
    texts = [*ODD_TEXTS, "  two  spaces ", "漢字 😀\tx\n\ny", "don't.stop," * 80, "".join(rng.choices("etaoin shrdlu.,'", k=4000)), "ab" * 5000]
    rows = pieces.encoded(documents(texts), path).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [library.encode(t or "") for t in texts]
    assert all(r.exact and r.n_tokens == len(r.ids) for r in rows)


def test_stream_keeps_a_bounded_window(tokenizers_dir):
    encoder = pieces.Encoder(pieces.Vocabulary(os.path.join(tokenizers_dir, pieces.MODEL)))
    read = 0

    def portions():
        nonlocal read
        for character in pieces.SPACE + "thenation" * 400:
            read += 1
            yield character

    sent = 0
    for piece in encoder.stream(portions()):
        sent += len(piece)
        assert read - sent <= 5 * encoder.vocabulary.longest
    assert sent == read

"""Language of documents: sparse multinomial logistic regression on character n-grams.

The share of each n-gram of one to three characters among all n-grams of a text,
times its inverse document frequency, is a feature.  Weights are trained with
follow-the-regularised-leader and both an absolute and a squared penalty, which
leaves most of them at zero; a temperature fitted on training documents that
were set aside then makes the probabilities honest.

Defined results: ``und`` with score 0 for null texts and texts without a letter,
and for every text if no document with a language was given; rows without a
language teach nothing; ties go to the first language in alphabetical order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.sources.tables import read_table

BUCKETS = 1 << 16
#: Documents of each language that the model is fitted on at most.
MAX_PER_LANGUAGE = 800
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")  # and signs like ½, which are no letters
_SLICE = 1 << 19
_SCALE = 30.0


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _LETTER.finditer(text))


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of one to three characters in lower case, a slice of the text at a time."""
    text = f" {text.lower()} "
    for at in range(0, len(text), _SLICE):
        codes = np.frombuffer(text[at : at + _SLICE + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        parts, hashes = [], codes * np.uint32(0x9E3779B1)
        for n in range(3):
            starts = min(_SLICE, len(codes) - n)
            if starts > 0:
                hashes = hashes[: len(codes) - n] if not n else (hashes[:-1] ^ np.uint32(n)) * np.uint32(0x85EBCA6B) + codes[n:]
                parts.append((hashes[:starts] * np.uint32(0xC2B2AE35)) >> np.uint32(16))
        yield np.concatenate(parts)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages, inverse document frequency included
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        total, size = np.zeros(len(self.languages)), 0
        for found in ngrams(text):
            total += self.weights[found].sum(0, dtype=np.float64)
            size += len(found)
        odds = softmax((total / size * _SCALE + self.bias) / self.temperature)
        return self.languages[int(odds.argmax())], float(odds.max())


def softmax(x: np.ndarray) -> np.ndarray:
    odds = np.exp(x - x.max(-1, keepdims=True))
    return odds / odds.sum(-1, keepdims=True)


def fit(texts: list[str], langs: list[str], epochs: int = 4, rate: float = 0.5, l1: float = 0.02, l2: float = 0.01) -> LanguageModel:
    languages = sorted(set(langs))
    rows = []
    for text in texts:
        count = sum(np.bincount(found, minlength=BUCKETS) for found in ngrams(text))
        bucket = np.flatnonzero(count)
        rows.append((bucket, count[bucket] / count.sum() * _SCALE))
    frequency = np.bincount(np.concatenate([b for b, _ in rows] or [np.zeros(0, int)]), minlength=BUCKETS)
    rarity = np.log((len(rows) + 1) / (frequency + 1)) + 1
    target = np.array([languages.index(x) for x in langs])
    n = len(languages)
    pull, squares = np.zeros((BUCKETS + 1, n)), np.zeros((BUCKETS + 1, n))  # the last row is the bias

    def weights(at: np.ndarray) -> np.ndarray:
        z, s = pull[at], squares[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - np.where(at == BUCKETS, 0, l1)[:, None], 0)
        return -shrunk / ((1 + np.sqrt(s)) / rate + l2)

    aside = np.arange(len(rows)) % 5 == 4
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(np.flatnonzero(~aside)):
            at, x = np.append(rows[i][0], BUCKETS), np.append(rows[i][1] * rarity[rows[i][0]], 1.0)
            w = weights(at)
            wrong = softmax(x @ w)
            wrong[target[i]] -= 1
            step = x[:, None] * wrong
            grown = squares[at] + step**2
            pull[at] += step - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    w = weights(np.arange(BUCKETS + 1))
    bias, w = w[-1], w[:-1] * rarity[:, None]
    logits = np.array([x @ w[b] + bias for (b, x), a in zip(rows, aside, strict=True) if a]).reshape(-1, n)
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(logits)), target[aside]] + 1e-12).sum()
    temperature = min(np.geomspace(0.05, 20, 121), key=loss) if len(logits) else 1.0
    return LanguageModel(languages, w.astype(np.float32), bias, float(temperature))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing, from a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, max_per_language: int = MAX_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``max_per_language`` documents of each language, chosen by a hash of their ids."""
    known = docs.where("lang is not null and text is not null")
    chosen = None
    for row in known.select("lang").distinct().collect():
        ids = known.where(F.col("lang") == row.lang).select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_language)
        chosen = ids if chosen is None else chosen.union(ids)
    if chosen is None:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    sample = known.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")  # max_per_language ids for each language
    rows = sorted((r.doc_id, r.lang, r.text) for r in sample.toLocalIterator() if has_letter(r.text))
    return fit([r[2] for r in rows], [r[1] for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> Column:
    """A function from a text column to structs of ``lang_pred`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS rows of weights

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predicted


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(docs, model)("text").alias("p"))
    return found.select("doc_id", "held_out", "p.*")

"""Window matches against a brute-force search over word lists."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from scorebook.llm import decontamination as dc
from tests.llm.conftest import ODD_TEXTS

ITEMS = [(1, "Alpha beta! gamma delta epsilon zeta eta theta iota kappa, lambda mu"), (2, "short answer"),
         (3, None), (4, "..."), (10, "beta gamma delta epsilon zeta eta theta iota kappa lambda"), (2, "short answer")]


def brute_force(text):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, items = split(text), set(), set()
    for item, other in ITEMS:
        own = split(other)
        n = min(10, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j : j + n] == own[i : i + n]:
                    hit |= set(range(j, j + n))
                    items.add(str(item))
    return len(words), len(hit), sorted(items)


@pytest.mark.parametrize("size", [dc.AUTOMATON_SIZE, 150])  # one automaton, and several
def test_matches_brute_force(spark, documents, size):
    rng = random.Random(3)
    vocabulary = "alpha beta gamma short answer éa".split()
    texts = [*ODD_TEXTS, ITEMS[0][1], f"X {ITEMS[0][1].upper()}... SHORT-answer short answer", "short short answer answer"]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 30))) + " " + ITEMS[rng.choice([0, 1, 4])][1] for _ in range(30)]
    report = dc.contamination(spark.createDataFrame(ITEMS, "item_id int, text string"), size=size)
    rows = documents(texts).select("text", report(F.col("text")).alias("r")).collect()
    for row in rows:
        assert (row.r.n_words, row.r.n_hit, row.r["items"]) == brute_force(row.text)
        assert sum(len(dc.normalised(row.text[s.start : s.end]).split()) for s in row.r.spans) == row.r.n_hit


def test_empty_tables_and_clashing_columns(spark, documents):
    none = spark.createDataFrame([], "item_id int, text string")
    docs = documents(["short answer", None, "clean"]).withColumn("n_hit", F.lit(7)).withColumn("items", F.lit("x"))
    assert dc.without_contaminated(docs, none).count() == 3
    kept = dc.without_contaminated(docs, spark.createDataFrame(ITEMS, "item_id int, text string"))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}
    assert dc.without_contaminated(docs.limit(0), none).count() == 0


def test_large_benchmark_is_searched_whole(spark, documents):
    # A made-up benchmark of 70 MB, nearly all of it marks between words.
    items = spark.range(70).selectExpr("id as item_id", "concat('question number ', id, repeat('.', 1000000)) as text")
    report = dc.contamination(items)
    (row,) = documents(["see question number 69"]).select(report(F.col("text")).alias("r")).collect()
    assert row.r["items"] == ["69"] and row.r.n_hit == 3


def test_parts_hold_all_windows_within_their_size():
    parts = list(dc.windows([(str(i), text) for i, text in ITEMS], size=150))
    (whole,) = dc.windows([(str(i), text) for i, text in ITEMS])
    assert len(parts) > 1 and all(sum(map(len, p)) <= 150 for p in parts)
    assert {(w, i) for p in parts for w, (_, ids) in p.items() for i in ids} == {(w, i) for w, (_, ids) in whole.items() for i in ids}

"""Repeated strings against a dictionary of all 100-byte strings."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from scorebook.llm import repeats
from tests.llm.conftest import ODD_TEXTS


def brute_force(texts):
    seen, out = set(), []
    for text in texts:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone |= set(range(i, i + 100))
            seen.add(data[i : i + 100])
        out.append(bytes(b for i, b in enumerate(data) if i not in gone))
    return out


def test_matches_brute_force(spark, documents):
    rng = random.Random(1)
    noise = lambda n: "".join(rng.choices("abcdé fgh\n", k=n))
    passages = [noise(n) for n in (99, 100, 101, 150, 400)]
    texts = [*ODD_TEXTS[:9], "x" * 1500, "xy" * 400, "x" * 1200, noise(3000)]
    for i in range(60):
        texts.append(noise(rng.randint(0, 200)) + rng.choice(passages) + noise(rng.randint(0, 60)) + rng.choice(passages)[: rng.randint(80, 400)])
    texts += [texts[20], texts[20], texts[21][:-1] + "!", texts[12][500:2500]]
    docs = documents(texts).withColumn("runs", F.lit("own")).repartition(5)
    found = {r.doc_id: r.repeated_runs for r in repeats.with_runs(docs).collect()}
    assert [repeats.cut(t, found.get(i))[0] for i, t in enumerate(texts)] == brute_force(texts)
    left = repeats.without_repeats(docs)
    assert left.columns == docs.columns and left.count() == len(texts)
    twice = repeats.without_repeats(docs.union(docs))
    assert sorted((r.doc_id, r.text or "") for r in twice.distinct().collect()) == sorted((r.doc_id, r.text or "") for r in left.collect())
    assert repeats.without_repeats(docs.limit(0)).count() == 0

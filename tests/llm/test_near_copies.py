"""Groups against all pairs of shingle sets, and components against a union-find."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from scorebook.llm import near_copies
from scorebook.llm.components import components
from tests.llm.conftest import ODD_TEXTS


def find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def brute_force(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = find(parent, i), find(parent, j)
                parent[max(a, b)] = min(a, b)
    return [(i, len(s), find(parent, i)) for i, s in enumerate(sets)]


def test_alike_sets_share_a_key_whatever_is_frequent():
    rng = random.Random(6)
    for n in (5, 7, 20, 90, 240, 260, 300):
        for often in (0, 1, 100):
            table = np.random.default_rng(n).choice([0, 500], near_copies.CELLS, p=[1 - often / 100, often / 100]).astype(np.uint16)
            words = [str(rng.random()) for _ in range(n)]
            for other in (words[: n - n // 7], words[n // 9 :], [*words[: n // 2], "new", *words[n // 2 :]]):
                one, two = " ".join(words), " ".join(other)
                if near_copies.alike(one, two) and len(other) != n:
                    key, owner = near_copies.keys(*near_copies.shingles([one.encode(), two.encode()]), table)
                    assert set(key[owner == 0]) & set(key[owner == 1])


def test_matches_all_pairs(spark, documents):
    rng = random.Random(2)
    word = lambda: rng.choice("ab cd EF gé".split()) + str(rng.randint(0, 300))
    line = lambda n: " ".join(word() for _ in range(n))
    passage, texts = line(60), [*ODD_TEXTS, "ONE two\tthree", line(4000)]
    for n in (8, 40, 90, 400, 900, 1500):
        base = line(n).split()
        for _ in range(25):
            own = list(base)
            for _ in range(rng.randint(0, max(1, n // 20))):
                own[rng.randrange(n)] = word()
            texts.append(" ".join(own[rng.randint(0, 3) :]))
    texts += [f"{line(rng.randint(1, 20))} {passage} {line(rng.randint(1, 10))}" for _ in range(60)]
    texts += texts[20:40]
    docs = documents(texts).withColumn("size", F.lit("own")).repartition(6)
    expected = brute_force(texts)
    assert sorted(map(tuple, near_copies.near_copy_groups(docs).collect())) == expected
    nameless = docs.select(F.lit(None).cast("long").alias("doc_id"), *docs.columns[1:])
    found = near_copies.near_copy_groups(docs.union(nameless)).collect()
    assert sorted(tuple(r) for r in found if r.doc_id is not None) == expected
    assert sorted(r.n_shingles for r in found if r.doc_id is None and r.component_id is None) == sorted(n for _, n, _ in expected)
    kept = near_copies.one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in expected})
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(rng.randint(100, 300), rng.randint(100, 300)) for _ in range(120)] + [(400, 400)]
    parent = list(range(500))
    for a, b in links:
        x, y = find(parent, a), find(parent, b)
        parent[max(x, y)] = min(x, y)
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((x, find(parent, x)) for x in {x for a, b in links if a != b for x in (a, b)})

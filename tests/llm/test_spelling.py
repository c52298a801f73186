"""Forms and roots against all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from scorebook.llm import spelling
from tests.llm.conftest import ODD_TEXTS


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(words):
    out = []
    form = {}
    for word, n in words.items():
        near = [w for w in words if w != word and one_edit(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        form[word] = best if best and words[best] >= 2 * n else None
        out.append([word, form[word], None, n, len(near), words[best] if form[word] else None])
    for row in out:
        row[2] = row[0]
        while form[row[2]]:
            row[2] = form[row[2]]
    return sorted(map(tuple, out), key=lambda r: r[0])


def made_up_words(rng, n):
    """Invented words over few letters, so that many are near each other."""
    return ["".join(rng.choices("abcé", k=rng.randint(4, 9))) for _ in range(n)]


def test_documents_against_all_pairs(spark, documents):
    rng = random.Random(3)
    pool = made_up_words(rng, 700)
    texts = [*ODD_TEXTS, *(" ".join(rng.choices(pool, weights=[1 / (i + 1) for i in range(700)], k=200)).replace("a", "A", 3) for _ in range(80))]
    counts, slipped = Counter(), 0
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % 97 == 0:
                run, slipped = run[: h % len(run)] + run[h % len(run) + 1 :], slipped + 1
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert slipped > 50 and len(words) > 300
    found = spelling.variants(spelling.vocabulary(spelling.occurrences(documents(texts)))).collect()
    assert sorted(map(tuple, found)) == brute_force(words)


def test_crowded_blocks_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CROWD", 40)
    monkeypatch.setattr(spelling, "TILE", 16)
    rng = random.Random(8)
    words = {w: rng.randint(1, 60) for w in made_up_words(rng, 900)} | {"z" * 3000: 5, "z" * 3001: 20}
    found = spelling.variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert sorted(map(tuple, found)) == brute_force(words)


def test_empty_table(spark, documents):
    assert spelling.variants(spelling.vocabulary(spelling.occurrences(documents(["x"]).limit(0)))).count() == 0

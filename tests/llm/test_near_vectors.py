"""Links and groups against the full matrix of cosines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from scorebook.llm import near_vectors as nv


def brute_force(rows):
    ok = {i: np.array(v, float) for i, (_, label, v) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    near = {i: [j for j in ok if j != i and rows[i][1] == rows[j][1] and len(ok[i]) == len(ok[j])
                and ok[i] @ ok[j] / np.linalg.norm(ok[i]) / np.linalg.norm(ok[j]) >= 0.93] for i in ok}
    out = []
    for i, (vec_id, _, _) in enumerate(rows):
        reached, todo = {i}, [i]
        while todo:
            for j in near.get(todo.pop(), ()):
                if j not in reached:
                    reached.add(j)
                    todo.append(j)
        out.append((vec_id, len(near.get(i, ())), min(rows[j][0] for j in reached)))
    return sorted(out)


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nv, "BLOCK", 150)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    vectors = [*rng.normal(size=(300, 16)), *(base[rng.integers(0, 12, 500)] + rng.normal(size=(500, 16)) * 0.28), *base, *base]
    rows = [(int(i), int(rng.integers(0, 2)), v.tolist()) for i, v in zip(rng.permutation(5000), vectors)]
    rows += [(6000, None, base[0].tolist()), (6001, 0, None), (6002, 0, []), (6003, 0, [0.0] * 16), (6004, 0, [None, 1.0]), (6005, 0, [float("nan")] * 16),
             (6006, 0, [float("inf"), 1.0]), (6007, 1, [1e300, 1e300]), (6008, 1, [1e-300, 1e-300]), (6009, 7, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("copies", F.lit("own"))
    safe = [(i, label, [x / max(map(abs, v)) for x in v] if i in (6007, 6008) else v) for i, label, v in rows]
    assert sorted(map(tuple, nv.link_vectors(df).collect())) == brute_force(safe)
    assert nv.link_vectors(df.limit(0)).count() == 0

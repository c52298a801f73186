"""One block-diagonal logistic fit over leagues equals separate per-league fits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebook.operators import models


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    data = []
    for league, (n, coef) in {1: (300, [1.5, -0.5, 0.0]), 2: (120, [-0.7, 0.9, 0.4])}.items():
        for i in range(n):
            x = rng.normal(size=3)
            z = float(np.dot(coef, x)) + (0.8 if league == 1 else -0.6)
            label = int(rng.uniform() < 1 / (1 + np.exp(-z)))
            weight = 1.0 + 0.1 * (i % 4)
            data.append((league, f"m{i}", [float(v) for v in x] + [models.INTERCEPT_SCALE], label, weight))
    return spark.createDataFrame(data, "league_id bigint, match_id string, x array<double>, label int, weight double")


def probabilities(model, df):
    return {(r["league_id"], r["match_id"]): r["p"] for r in models.predict(model, df).collect()}


@pytest.mark.parametrize("penalty,c", [("l2", 0.5), ("l1", 0.2)])
def test_block_fit_separates_into_league_fits(rows, penalty, c):
    joint = probabilities(models.fit_block_logistic(rows, ("league_id",), penalty, c, max_iter=500), rows)
    alone = {}
    for league in (1, 2):
        part = rows.where(F.col("league_id") == league)
        alone.update(probabilities(models.fit_block_logistic(part, ("league_id",), penalty, c, max_iter=500), part))
    assert joint.keys() == alone.keys()
    worst = max(abs(joint[k] - alone[k]) for k in joint)
    assert worst < 2e-3, worst


def test_single_league_keeps_its_intercept(rows):
    part = rows.where(F.col("league_id") == 1)
    p = probabilities(models.fit_block_logistic(part, ("league_id",), "l2", 0.5), part)
    base_rate = part.agg(F.avg("label")).first()[0]
    assert abs(np.mean(list(p.values())) - base_rate) < 0.02

"""Tree ensembles fitted by league: signal, independence of leagues, missing leagues, and explanations."""

from __future__ import annotations

import numpy as np
import pytest

from scorebook.operators import models, trees


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up feature rows with signal in the first two positions.
    rng = np.random.default_rng(2)
    out = []
    for league in (1, 2):
        for i in range(240):
            x = rng.normal(size=5)
            label = int(x[0] * (1 if league == 1 else -1) + 0.3 * rng.normal() > 0)
            out.append((league, f"m{i:03}", "a", [float(v) for v in x], label, 1.0))
    return spark.createDataFrame(out, "league_id long, match_id string, team_a string, x array<double>, label int, weight double")


@pytest.mark.parametrize("kind, params", [("forest", {"trees": 60, "depth": 3, "min_leaf": 5}), ("boosted", {"rounds": 40, "depth": 3, "sample": 0.9})])
def test_leagues_are_independent(rows, kind, params):
    p = lambda train: {(r.league_id, r.match_id): r.p for r in trees.predict_trees(trees.fit_trees(train, kind, **params), rows, kind).collect()}
    both, alone = p(rows), p(rows.where("league_id = 1"))
    labels = {(r.league_id, r.match_id): r.label for r in rows.collect()}
    assert np.mean([(both[k] >= 0.5) == labels[k] for k in labels]) > 0.85
    assert all(alone[k] == (both[k] if k[0] == 1 else 0.5) for k in labels)


def test_logistic_scores_leagues_without_training_rows(rows):
    model = models.fit_block_logistic(rows.where("league_id = 1"), c=10.0)
    scored = models.predict(model, rows).collect()
    assert len(scored) == rows.count()
    assert all(r.p == 0.5 for r in scored if r.league_id == 2)
    assert np.mean([(r.p >= 0.5) == r.label for r in scored if r.league_id == 1]) > 0.85

"""Paired tests against exact binomial sums, and corrected forecasts against a brute-force monotone fit."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from scorebook.operators import backtest


def monotone_fit(p: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct probabilities and the best non-decreasing values there, by the max-min formula."""
    at = np.unique(p)
    wins, n = np.array([label[p == x].sum() for x in at]), np.array([(p == x).sum() for x in at])
    mean = lambda a, b: wins[a : b + 1].sum() / n[a : b + 1].sum()
    return at, np.array([max(min(mean(a, b) for b in range(i, len(at))) for a in range(i + 1)) for i in range(len(at))])


def test_new_rows_are_scored_from_the_seasons_before(spark):
    """Made-up seasons in which the side with the larger ``x`` wins; one league has no history."""
    columns = "league_id long, match_id string, team_a string, team_b string, venue string, season int, label int, x double"
    past = [(1, f"{season}-{i}", "A", "B", "v", season, int(i % 2), float(i % 2)) for season in (2018, 2019) for i in range(40)]
    new = [(1, "high", "A", "B", "v", 2020, None, 1.0), (1, "low", "A", "B", "v", 2020, None, 0.0), (2, "first", "A", "B", "v", 2020, None, 1.0)]
    features, rows = spark.createDataFrame(past, columns), spark.createDataFrame(new, columns)
    model = backtest.Candidate("x", "logistic", 2, ("x",))
    p = {r.match_id: r.p for r in backtest.score_candidate(model, *backtest.rows_with_history(features, rows, 2)).collect()}
    assert set(p) == {"high", "low"} and p["high"] > 0.5 > p["low"]
    assert backtest.score_candidate(model, *backtest.rows_with_history(features, rows.limit(0), 2)).count() == 0

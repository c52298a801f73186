"""Saved models score as before in a process of their own, and no run breaks earlier results."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
from pyspark.sql import functions as F

from scorebook.operators import models
from scorebook.plans import catalog

FRESH = """
import sys
from scorebook.operators.models import Scorer
from scorebook.session import local_session
spark = local_session(2)
Scorer.load(spark, sys.argv[1]).score(spark.read.parquet(sys.argv[2])).write.parquet(sys.argv[3])
"""


def made_up_rows(spark):
    """Made-up feature rows of two leagues with signal in ``x``, and of a third without a model."""
    rng = np.random.default_rng(1)
    data = []
    for i in range(400):
        x, venue, league = float(rng.normal()), str(rng.choice(["u", "v", "w"])), int(i % 2)
        label = int(rng.uniform() < 1 / (1 + np.exp(-2 * x - (venue == "v"))))
        data.append((league, str(i), x if i % 7 else None, venue, "A", "B", 2024 + i % 2, label, 1.0))
    schema = "league_id bigint, match_id string, x double, venue string, team_a string, team_b string, season int, label int, weight double"
    return spark.createDataFrame(data, schema), spark.createDataFrame([(9, "n", 1.0, "u", "A", "B", 2026, None, 1.0)], schema)


def test_saved_models_score_as_before(spark, tmp_path):
    rows, other = made_up_rows(spark)
    enc = models.fit_encoding(rows, ["x"])
    model = models.fit_block_logistic(models.encode(rows, enc), penalty="l1", c=1.0)
    seasons = rows.groupBy("league_id").agg(F.min("season").alias("first_season"), F.max("season").alias("last_season"))
    models.save_scorer(f"{tmp_path}/m", model, enc, seasons)
    fixtures = rows.union(other)
    fixtures.write.parquet(f"{tmp_path}/rows")
    subprocess.run([sys.executable, "-c", FRESH, f"{tmp_path}/m", f"{tmp_path}/rows", f"{tmp_path}/out"], check=True)
    before = {r.match_id: r.p for r in models.predict(model, models.encode(fixtures, enc)).collect()}
    after = spark.read.parquet(f"{tmp_path}/out").collect()
    assert len(after) == len(before) == 401 and np.std(list(before.values())) > 0.1
    assert max(abs(r.p - before[r.match_id]) for r in after) <= 1e-9
    assert {(r.league_id, r.first_season, r.last_season) for r in after} == {(0, 2024, 2024), (1, 2025, 2025), (9, None, None)}


def test_later_runs_leave_results_alone(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    for job in (catalog.title_odds, catalog.score_fixtures, catalog.score_saved_models):
        first = job(spark, root)
        expected = sorted(map(tuple, first.collect()), key=str)
        assert sorted(map(tuple, job(spark, root).collect()), key=str) == expected
        assert sorted(map(tuple, first.collect()), key=str) == expected
    live, saved = catalog.score_fixtures(spark, root), catalog.score_saved_models(spark, root)
    pairs = live.select("match_id", "league_id", "p_a").join(saved.select("match_id", "league_id", F.col("p_a").alias("q")), ["league_id", "match_id"])
    assert pairs.count() == live.count() and pairs.where("abs(p_a - q) > 1e-9").count() == 0


def test_leagues_without_training_rows_keep_their_rows(spark, data_root):
    root = os.path.join(data_root, "odd")
    rows = catalog.training_set(spark, root)
    trained = catalog.temporal_split(spark, root).where("role = 'train'").select("league_id").distinct()
    lost = rows.join(trained, "league_id", "left_anti")
    assert lost.count() > 0
    for job in (catalog.impute_standardize, catalog.encode_features):
        found = job(spark, root)
        assert found.select("league_id", "match_id", "team_a").distinct().count() == rows.count()
        assert found.join(trained, "league_id", "left_anti").where("value is not null").count() == 0
        assert found.join(trained, "league_id", "left_semi").where("value is null").count() == 0

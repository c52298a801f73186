"""Season roles and recency weights against a pandas recomputation from the training rows."""

from __future__ import annotations

from scorebook.plans import catalog

WINDOW, TRAIN_END, VALID, CURRENT = 2, 2024, 2025, 2026


def expected_roles(rows):
    out = set()
    for league, part in rows.groupby("league_id"):
        e, last = part["season"].min(), part["season"].max()
        m = min(last, CURRENT)
        for r in part.itertuples(index=False):
            key = (r.league_id, r.match_id, r.team_a, r.season)
            if max(e, TRAIN_END - WINDOW + 1) <= r.season <= TRAIN_END:
                out.add((*key, "train"))
            if r.season == VALID:
                out.add((*key, "validation"))
            if max(e, m - WINDOW + 1) <= r.season <= m:
                out.add((*key, "live"))
    return out


def test_temporal_split_and_weights(spark, sf001):
    rows = catalog.training_set(spark, sf001).select("league_id", "match_id", "team_a", "season").toPandas()
    split = catalog.temporal_split(spark, sf001).toPandas()
    got = {(r.league_id, r.match_id, r.team_a, r.season, r.role) for r in split.itertuples(index=False)}
    assert len(got) == len(split)
    assert got == expected_roles(rows)

    weights = catalog.recency_weights(spark, sf001).toPandas()
    train = split[split["role"] == "train"]
    first = train.groupby("league_id")["season"].min()
    assert len(weights) == len(train)
    for r in weights.itertuples(index=False):
        assert abs(r.weight - (1 + 0.2 * (r.season - first[r.league_id]))) < 1e-12

"""Tree ensembles fitted separately for every league, fold or configuration.

A league's labelled rows are two per match, a few thousand at most, while there
are many leagues and folds.  So the fits are spread, not split: Spark groups the
encoded rows by block, and each block's trees are grown in one task from
histograms of binned features.  The result is a table of nodes, which scoring
and explanations read by block again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
SEED = 42
NODES = "tree int, node int, feature int, threshold double, left int, right int, value double, cover double, weight double"
NODE_COLUMNS = [part.split()[0] for part in NODES.split(", ")]


def grow(codes: np.ndarray, target: np.ndarray, weight: np.ndarray, size: np.ndarray, depth: int, min_leaf: int,
         tried: int, rng: np.random.Generator) -> tuple[list[list], np.ndarray]:
    """One tree whose leaves hold ``sum(target) / sum(weight)``, and the leaf of each row.

    ``codes`` are bin numbers, ``size`` counts how often a row was drawn, and
    ``tried`` features are drawn as candidates for each split.  A node is
    [feature, bin, left, right, value, cover].
    """
    n_features = codes.shape[1]
    at, nodes = np.zeros(len(codes), np.int64), [[-1, 0, -1, -1, 0.0, 0.0]]
    place = np.arange(n_features) * BINS + codes
    level = [0]
    for step in range(depth + 1):
        slot = np.full(len(nodes), -1)
        slot[level] = np.arange(len(level))
        rows = np.flatnonzero((slot[at] >= 0) & (size > 0))
        own = slot[at[rows]]
        for i, totals in enumerate(zip(*(np.bincount(own, v[rows], len(level)) for v in (target, weight, size)))):
            nodes[level[i]][4:] = [totals[0] / max(totals[1], 1e-12), totals[2]]
        if step == depth:
            break
        cell = (own[:, None] * n_features * BINS + place[rows]).ravel()
        sums = [np.bincount(cell, np.repeat(v[rows], n_features), len(level) * n_features * BINS).reshape(len(level), n_features, BINS).cumsum(2)
                for v in (target, weight, size)]
        (g, h, n), (g_all, h_all, n_all) = sums, (s[:, :, -1:] for s in sums)
        score = lambda a, b: a * a / np.maximum(b, 1e-12)
        gain = score(g, h) + score(g_all - g, h_all - h) - score(g_all, h_all)
        gain[(n < min_leaf) | (n_all - n < min_leaf)] = 0
        if tried < n_features:
            gain[np.argsort(rng.random(gain.shape[:2]), 1) >= tried] = 0
        best = gain.reshape(len(level), -1).argmax(1)
        split, grown = np.flatnonzero(gain.reshape(len(level), -1)[np.arange(len(level)), best] > 1e-9), []
        for i in split:
            nodes[level[i]][:4] = [best[i] // BINS, best[i] % BINS, len(nodes), len(nodes) + 1]
            grown += [len(nodes), len(nodes) + 1]
            nodes += [[-1, 0, -1, -1, 0.0, 0.0], [-1, 0, -1, -1, 0.0, 0.0]]
        if not grown:
            break
        feature, cut, left = (np.array([nodes[k][c] for k in range(len(nodes))]) for c in (0, 1, 2))
        moving = np.flatnonzero((slot[at] >= 0) & (feature[at] >= 0) & (left[at] >= 0))
        at[moving] = left[at[moving]] + (codes[moving, feature[at[moving]]] > cut[at[moving]])
        level = grown
    return nodes, at


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, kind: str, trees: int = 300, rounds: int = 180, depth: int = 4,
        rate: float = 0.05, sample: float = 1.0, min_leaf: int = 1, bootstrap: bool = True) -> pd.DataFrame:
    """Nodes of a random forest, which averages leaf probabilities, or of boosted trees, which add up log-odds."""
    rng = np.random.default_rng(SEED)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for c in x.T]
    codes = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], 1)
    share = float(np.average(y, weights=weight))
    out = []

    def keep(tree: int, nodes: list[list], scale: float) -> None:
        for i, (f, b, left, right, value, cover) in enumerate(nodes):
            out.append((tree, i, f, cuts[f][b] if f >= 0 else 0.0, left, right, value, cover, scale))

    if kind == "forest":
        for tree in range(trees):
            drawn = np.bincount(rng.integers(0, len(y), len(y)), minlength=len(y)) if bootstrap else np.ones(len(y), np.int64)
            nodes, _ = grow(codes, y * weight * drawn, weight * drawn, drawn, depth, min_leaf, max(1, int(x.shape[1] ** 0.5)), rng)
            keep(tree, nodes, 1 / trees)
    else:
        start = float(np.log(np.clip(share, 1e-6, 1 - 1e-6) / np.clip(1 - share, 1e-6, 1)))
        keep(0, [[-1, 0, -1, -1, start, len(y)]], 1.0)
        margin = np.full(len(y), start)
        for tree in range(1, rounds + 1):
            p = 1 / (1 + np.exp(-margin))
            drawn = (rng.random(len(y)) < sample).astype(np.int64) if sample < 1 else np.ones(len(y), np.int64)
            nodes, leaf = grow(codes, weight * (y - p) * drawn, (weight * p * (1 - p) + 1e-3) * drawn, drawn, depth, min_leaf, x.shape[1], rng)
            margin += rate * np.array([n[4] for n in nodes])[leaf]
            keep(tree, nodes, rate)
    return pd.DataFrame(out, columns=NODE_COLUMNS)


def score(nodes: pd.DataFrame, x: np.ndarray) -> np.ndarray:
    """Weighted sum of the leaf values of every tree, for each row."""
    nodes = nodes.sort_values(["tree", "node"])
    first = np.flatnonzero(nodes.node.to_numpy() == 0)
    base = np.repeat(first, np.diff([*first, len(nodes)]))
    left, right = (np.where(nodes[c] >= 0, nodes[c] + base, -1) for c in ("left", "right"))
    feature, threshold = nodes.feature.to_numpy(), nodes.threshold.to_numpy()
    gain, total = (nodes.value * nodes.weight).to_numpy(), np.zeros(len(x))
    for at in range(0, len(x), 1000):
        part = x[at : at + 1000]
        place = np.repeat(first[None], len(part), 0)
        while (inner := left[place] >= 0).any():
            row, tree = np.nonzero(inner)
            here = place[row, tree]
            place[row, tree] = np.where(part[row, feature[here]] <= threshold[here], left[here], right[here])
        total[at : at + 1000] = gain[place].sum(1)
    return total


def _schema(df: DataFrame, columns: Sequence[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*columns).schema.fields)


def fit_trees(train: DataFrame, kind: str, block: Sequence[str] = ("league_id",), **params) -> DataFrame:
    """The node table of one ensemble for each block of ``train``, which carries ``x``, ``label`` and ``weight``."""
    block = list(block)

    def fitted(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["match_id", "team_a"])
        nodes = fit(np.stack(rows.x), rows.label.to_numpy(float), rows.weight.to_numpy(float), kind, **params)
        for i, name in enumerate(block):
            nodes.insert(i, name, key[i])
        return nodes

    rows = train.where("label is not null").select(*block, "match_id", "team_a", "x", "label", "weight")
    return rows.groupBy(*block).applyInPandas(fitted, f"{_schema(train, block)}, {NODES}")


def predict_trees(nodes: DataFrame, rows: DataFrame, kind: str, block: Sequence[str] = ("league_id",)) -> DataFrame:
    """Adds ``p`` to every row; blocks without a model get 0.5."""
    block = list(block)

    def scored(own: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if not len(own):
            return own.assign(p=0.5)
        if not len(model):
            return own.assign(p=0.5)
        total = score(model, np.stack(own.x))
        return own.assign(p=np.clip(total, 0, 1) if kind == "forest" else 1 / (1 + np.exp(-total)))

    key = [*dict.fromkeys([*block, "league_id", "match_id", "team_a"])]
    narrow = rows.select(*key, "x")
    found = narrow.groupBy(*block).cogroup(nodes.groupBy(*block)).applyInPandas(lambda a, b: scored(a, b).drop(columns="x"), f"{_schema(rows, key)}, p double")
    return rows.join(found, key)

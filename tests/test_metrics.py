"""Evaluation metrics against brute-force computations on small made-up predictions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from scorebook.operators import evaluation

BY = ("g",)


@pytest.fixture(scope="module")
def preds(spark):
    rng = np.random.default_rng(11)
    rows = []
    for g in range(4):
        n = [40, 7, 2, 30][g]
        for m in range(n):
            p = float(rng.choice([0.5, 0.25, 0.75, 1.0, 0.0, 0.3, 0.1 * (m % 11)]) if g == 3 else rng.uniform())
            label = int(rng.uniform() < p) if g != 2 else 1  # group 2 has one class only
            rows.append((g, f"m{m // 2}", f"t{m % 2}{m}", p, label))
    pdf = pd.DataFrame(rows, columns=["g", "match_id", "team_a", "p", "label"])
    return pdf, spark.createDataFrame(pdf)


def brute_auc(p, y):
    pos, neg = p[y == 1], p[y == 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    s = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def test_roc_auc_matches_all_pairs(preds):
    pdf, df = preds
    got = {r["g"]: r["auc"] for r in evaluation.roc_auc(df, BY).collect()}
    for g, part in pdf.groupby("g"):
        want = brute_auc(part["p"].to_numpy(), part["label"].to_numpy())
        assert (got[g] is None and want is None) or abs(got[g] - want) < 1e-12


def test_classification_metrics(preds):
    pdf, df = preds
    got = {r["g"]: r for r in evaluation.classification_metrics(df, BY).collect()}
    for g, part in pdf.groupby("g"):
        hit = (part["p"] >= 0.5).astype(int).to_numpy()
        y = part["label"].to_numpy()
        tp, fp = int(((hit == 1) & (y == 1)).sum()), int(((hit == 1) & (y == 0)).sum())
        fn, tn = int(((hit == 0) & (y == 1)).sum()), int(((hit == 0) & (y == 0)).sum())
        acc = (tp + tn) / len(y)
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        spec = tn / (tn + fp) if tn + fp else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        r = got[g]
        assert r["rows"] == len(y) and r["matches"] == part["match_id"].nunique()
        for k, v in {"accuracy": acc, "precision": prec, "recall": rec, "f1": f1,
                     "balanced_accuracy": (rec + spec) / 2}.items():
            assert abs(r[k] - v) < 1e-12, (g, k)
        assert r["interval_low"] <= acc <= r["interval_high"]


def test_calibration_error(preds):
    pdf, df = preds
    got = {r["g"]: r["ece"] for r in evaluation.calibration_error(df, BY).collect()}
    edges = [i * 0.1 for i in range(11)]
    for g, part in pdf.groupby("g"):
        b = np.clip(np.searchsorted(edges, part["p"].to_numpy(), side="right") - 1, 0, 9)
        ece = 0.0
        for k in np.unique(b):
            sel = part[b == k]
            ece += len(sel) / len(part) * abs(sel["p"].mean() - sel["label"].mean())
        assert abs(got[g] - ece) < 1e-12


def test_fixture_accuracy(preds):
    pdf, df = preds
    got = {r["g"]: (r["fixture_accuracy"], r["pairs"]) for r in evaluation.fixture_accuracy(df, BY).collect()}
    for g, part in pdf.groupby("g"):
        correct = pairs = 0
        for _, m in part.groupby("match_id"):
            if len(m) != 2:
                continue
            pairs += 1
            pick = m.sort_values(["p", "team_a"], ascending=[False, True]).iloc[0]
            correct += int(pick["label"] == 1)
        assert got[g] == (correct / pairs if pairs else None, pairs)

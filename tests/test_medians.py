"""Exact medians without gathering groups, against pandas medians, with nulls, ties and odd sizes."""

from __future__ import annotations

import numpy as np
import pandas as pd

from scorebook.operators.modeling import exact_medians


def test_exact_medians_match_pandas(spark):
    rng = np.random.default_rng(3)
    frames = []
    for g, n in enumerate([1, 2, 3, 4, 7, 10, 501, 2000]):
        vals = rng.normal(size=n).round(1)  # rounding makes many ties
        if n > 3:
            vals[: n // 5] = np.nan
        frames.append(pd.DataFrame({"g": g, "x": vals}))
    frames.append(pd.DataFrame({"g": 99, "x": [np.nan, np.nan]}))  # no values at all
    pdf = pd.concat(frames, ignore_index=True)
    df = spark.createDataFrame(pdf.astype({"g": "int64"})).selectExpr("g", "IF(isnan(x), NULL, x) AS x")
    got = {r["g"]: r["median"] for r in exact_medians(df, ["g"], accuracy=100).collect()}
    want = pdf.dropna().groupby("g")["x"].median().to_dict()
    assert set(got) == set(want)
    for g, m in want.items():
        assert abs(got[g] - m) < 1e-12, (g, got[g], m)

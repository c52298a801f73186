"""Shared fixtures: one local session, the test-data folder, and result comparison."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("match_docs", "schedule_feed", "info_csv", "team_aliases", "home_grounds", "venue_profiles",
          "feature_registry")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("scorebook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scorebook-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duckdb_frame(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def normalise(df, columns):
    import pandas as pd

    out = df[list(columns)].copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_float_dtype(s):
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else round(v, 6))
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        else:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else
                           (str(v)[:10] if hasattr(v, "isoformat") and not isinstance(v, str) else v))
    rows = [tuple(r) for r in out.astype(object).where(out.notna(), None).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, duck_df):
    cols = spark_df.columns
    left = normalise(spark_df.toPandas(), cols)
    right = normalise(duck_df, cols)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_same_value(x, y) for x, y in zip(a, b)), f"{a} != {b}"


def _same_value(x, y) -> bool:
    """Equal, or floats rounded to six places that differ by one unit in the last place only
    (a value on a rounding boundary can round either way in two engines)."""
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= 1.5e-6
    return x == y

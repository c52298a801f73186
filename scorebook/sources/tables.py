"""Loading the landed tables and the small reference tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_TABLES = ("match_docs", "schedule_feed", "info_csv")
REFERENCE_TABLES = ("team_aliases", "home_grounds", "venue_profiles", "feature_registry")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def bounded_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark a small table for broadcast only after checking its size.

    Reference tables are fixed in size, but the bound is checked rather than
    assumed; above it the table is joined with an ordinary shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df

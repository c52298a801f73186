"""Session helpers: a local session for tools and tests, and the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "scorebook") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh private folder; a cluster session without one
    is an error, because a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="scorebook-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def cut_lineage(df):
    """Write ``df`` once under the checkpoint folder and return the table read back.

    Like a checkpoint it survives lost executors.  As Parquet it takes a small part of the
    room of checkpointed rows, and later jobs read only the columns they need.
    """
    return publish(df, new_output_dir(df.sparkSession, "tables"))


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for what one run publishes, under the checkpoint folder, so that no run
    replaces files that an earlier result still reads.  Jobs take ``out_dir`` for tables that are to last."""
    return f"{checkpoint_dir(spark).rstrip('/')}/outputs/{name}/{uuid.uuid4().hex}"


def publish(df, path: str, partition_by: list[str] | None = None):
    """Write ``df`` as Parquet to the new folder ``path`` and return the table read back."""
    w = df.write.partitionBy(*partition_by) if partition_by else df.write
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)

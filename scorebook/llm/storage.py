"""Intermediate tables of the corpus jobs, written to the shared folder, and the memory of their workers."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorebook.session import checkpoint_dir

#: Bytes of rows that a Python worker gets at once; one longer row still comes whole.
BATCH_BYTES = 8 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Spark jobs started inside send Python workers at most ``BATCH_BYTES`` at a time.

    A batch lies in the executor's JVM and in the worker, so long texts in
    batches of the usual size would take a large part of an executor's memory.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as compressed Parquet under the checkpoint folder and read back.

    Like a checkpoint it survives lost executors, and it takes less room.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    with small_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their tasks and share an executor's memory, and the C
    library keeps what they free unless it is asked.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def relieved(batches: Iterable) -> Iterator:
    """The batches of a task; memory that the work on one of them freed goes back before the next one comes."""
    for batch in batches:
        yield batch
        del batch
        release_memory()

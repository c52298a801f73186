"""Keeping the match store current as documents land.

The landing folder is read as a file stream; each micro-batch is merged into
the persisted store with :func:`scorebook.sources.match_store.upsert_store`
under the micro-batch id.  Spark's offset log fixes the files of every batch
id, and a replayed batch carries the same id, so its landings are already in
the store and the merge changes nothing: a restart from the saved progress
counts no row twice.  Late documents are merged like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scorebook.sources import match_store


def start_store_stream(spark: SparkSession, landing_dir: str, store_path: str, progress_dir: str,
                       files_per_batch: int = 4, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``landing_dir`` into the store at ``store_path``.

    ``progress_dir`` holds the offsets and commits that let a restarted query
    resume.  With ``available_now`` the query consumes what has landed and
    stops; otherwise it keeps polling the folder.
    """
    schema = spark.read.parquet(landing_dir).schema
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        match_store.upsert_store(batch.sparkSession, store_path, batch, f"stream-{batch_id}")

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", progress_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_store_stream(spark: SparkSession, landing_dir: str, store_path: str, progress_dir: str,
                     files_per_batch: int = 4) -> DataFrame:
    """Consume everything landed so far and return the store state per match."""
    start_store_stream(spark, landing_dir, store_path, progress_dir, files_per_batch).awaitTermination()
    return match_store.store_state(spark.read.parquet(store_path)).select(
        "league_id", "match_id", "landed_at", "copies")

"""The match store: one current document per match, kept nested.

Landed documents arrive with exact copies and re-landed versions.  The store
keeps, for each ``(league_id, match_id)``, the version with the latest
``landed_at``.  Only keys and row positions are grouped to find it; documents,
which are thousands of times larger, are read where they landed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.columns import match_id_from_file, parse_loose_date
from scorebook.session import cut_lineage, publish
from scorebook.sources.tables import path_exists

STORE_COLUMNS = ("league_id", "match_id", "file_name", "landed_at", "info", "innings", "copies")


#: Landed rows whose kept positions share one broadcast row.
CHUNK = 1024


def kept_rows(match_docs: DataFrame) -> DataFrame:
    """Where the latest version of each match lies in the landed files.

    One row per file and chunk of ``CHUNK`` rows: ``kept`` maps the position of each
    current document to its match's number of landed rows.
    """
    landed = match_docs.select(
        "league_id", match_id_from_file("file_name").alias("match_id"), "landed_at",
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    latest = landed.groupBy("league_id", "match_id").agg(
        F.max_by(F.struct("file", "row"), F.struct("landed_at", "file", "row")).alias("at"),
        F.count(F.lit(1)).alias("copies"))
    return latest.groupBy("at.file", F.floor(F.col("at.row") / CHUNK).alias("chunk")).agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.pmod("at.row", F.lit(CHUNK)).cast("int").alias("row"), F.col("copies").cast("int")))).alias("kept"))


def in_files(df: DataFrame) -> bool:
    """Whether each row of ``df`` has a position in a file."""
    try:
        return bool(df.select("_metadata.file_path", "_metadata.row_index").columns)
    except AnalysisException:
        return False


def current_documents(match_docs: DataFrame) -> DataFrame:
    """Reduce landed rows to the latest version per match, counting every landed row.

    Documents in files are filtered by position, without a shuffle or sort of their nested
    columns.  Rows that are in no file have no position and are grouped whole.
    """
    docs = match_docs.withColumn("match_id", match_id_from_file("file_name"))
    if in_files(match_docs):
        kept = F.broadcast(cut_lineage(kept_rows(match_docs)))
        row = F.col("_metadata.row_index")
        placed = docs.select(
            *STORE_COLUMNS[:-1], F.col("_metadata.file_path").alias("file"), F.floor(row / CHUNK).alias("chunk"),
            F.pmod(row, F.lit(CHUNK)).cast("int").alias("row"))
        copies = F.col("kept")[F.col("row")].cast("bigint")
        return placed.join(kept, ["file", "chunk"]).where(copies.isNotNull()).select(
            *STORE_COLUMNS[:-1], copies.alias("copies"))
    return (
        docs.groupBy("league_id", "match_id")
        .agg(
            F.max_by(F.struct("landed_at", "file_name", "info", "innings"), "landed_at").alias("doc"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select("league_id", "match_id", "doc.file_name", "doc.landed_at", "doc.info", "doc.innings", "copies")
    )


def document_summary(store: DataFrame) -> DataFrame:
    """One row per stored match: landing time, match date and document size."""
    n_deliveries = F.aggregate(
        F.coalesce(F.col("innings"), F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, inn: acc
        + F.aggregate(
            F.coalesce(inn["overs"], F.array()),
            F.lit(0).cast("bigint"),
            lambda a2, o: a2 + F.coalesce(F.size(o["deliveries"]), F.lit(0)).cast("bigint"),
        ),
    )
    return store.select(
        "league_id",
        "match_id",
        "landed_at",
        parse_loose_date(F.get(F.col("info.dates"), 0)).alias("match_date"),
        F.coalesce(F.size("innings"), F.lit(0)).cast("int").alias("n_innings"),
        n_deliveries.alias("n_deliveries"),
        F.col("copies").cast("bigint").alias("copies"),
    )


#: Leagues for which one task keeps a file open; it sorts what comes for any further ones.
OPEN_FILES = 512


@contextmanager
def open_files(spark: SparkSession, n: int) -> Iterator[None]:
    """Let tasks write up to ``n`` partitions of a table side by side, instead of sorting their rows first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(n))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def write_store(store: DataFrame, path: str) -> DataFrame:
    """Persist the nested store as Parquet partitioned by league and read it back, so that later jobs
    read only the columns they need.

    Each task writes the documents that it reads, a file for each league: as rows, documents take
    many times their room in Parquet, so they are neither shuffled nor sorted.
    """
    with open_files(store.sparkSession, OPEN_FILES):
        return publish(store, path, ["league_id"])


def store_report(match_docs: DataFrame, store: DataFrame) -> DataFrame:
    """Rows dropped while building the store, split into exact copies and superseded versions."""
    landed = match_docs.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("file_name", "landed_at").alias("distinct_versions"),
    )
    kept = store.groupBy("league_id").agg(F.count(F.lit(1)).alias("kept_rows"))
    return landed.join(kept, "league_id", "left").select(
        "league_id",
        "landed_rows",
        "kept_rows",
        (F.col("landed_rows") - F.col("distinct_versions")).alias("dropped_copies"),
        (F.col("distinct_versions") - F.col("kept_rows")).alias("dropped_superseded"),
    )


# ---------------------------------------------------------------- updatable store
#
# The persisted store keeps, per match, the latest document and a small set of
# landings: one ``(batch, landed_at, rows)`` entry per batch that brought the
# match.  Merging takes the latest document by ``landed_at`` and the set union
# of landings, so merging a batch twice changes nothing and batches merge in
# any order.  The table is partitioned by league and match year (0 when the
# document has no readable date).  A match keeps the partition it was first
# stored in, so it never moves; a merge finds the stored partitions of its
# keys by scanning only the key columns, and rewrites just those partitions
# and the ones its new matches go to.  Daily batches touch recent years only.

LANDING = "struct<batch:string,landed_at:timestamp_ntz,rows:bigint>"
PARTITIONS = ("league_id", "match_year")


def match_year(info) -> "F.Column":
    """Year of the document's first date, 0 when missing or unreadable."""
    return F.coalesce(F.year(parse_loose_date(F.get(info["dates"], 0))), F.lit(0)).cast("int")


def batch_versions(batch: DataFrame, batch_id: str) -> DataFrame:
    """Reduce one batch of landed rows to store rows tagged with ``batch_id``."""
    landings = (
        batch.withColumn("match_id", match_id_from_file("file_name"))
        .groupBy("league_id", "match_id", "landed_at")
        .agg(
            F.any_value(F.struct("file_name", "landed_at", "info", "innings")).alias("doc"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return (
        landings.groupBy("league_id", "match_id")
        .agg(
            F.max_by("doc", "landed_at").alias("doc"),
            F.collect_list(F.struct(F.lit(batch_id).alias("batch"), "landed_at", "rows")).alias("landings"),
        )
        .select(
            "league_id", "match_id", "doc.file_name", "doc.landed_at", "doc.info", "doc.innings",
            match_year(F.col("doc.info")).alias("match_year"),
            F.array_sort(F.col("landings").cast(f"array<{LANDING}>")).alias("landings"),
        )
    )


def merge_versions(rows: DataFrame) -> DataFrame:
    """Collapse store rows of the same match: latest document, union of landings.

    Rows may carry ``_stored`` (1 for rows read from the store); the match
    then keeps the stored row's partition.
    """
    stored = F.col("_stored") if "_stored" in rows.columns else F.lit(0)
    return (
        rows.withColumn("_stored", stored).groupBy("league_id", "match_id")
        .agg(
            F.max_by(F.struct("file_name", "landed_at", "info", "innings"), "landed_at").alias("doc"),
            F.max_by("match_year", F.struct("_stored", "match_year")).alias("match_year"),
            F.array_distinct(F.flatten(F.collect_list("landings"))).alias("landings"),
        )
        .select("league_id", "match_id", "doc.file_name", "doc.landed_at", "doc.info", "doc.innings",
                "match_year", F.array_sort("landings").alias("landings"))
    )


def _for_write(rows: DataFrame) -> DataFrame:
    """Group rows by store partition before writing; adaptive execution merges small
    partitions and splits a hot league's, so files stay few and tasks even."""
    return rows.hint("rebalance", *PARTITIONS)


def upsert_store(spark, path: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of landed rows into the store at ``path`` and return the store.

    The first batch creates the store.  Later batches read only the store
    partitions they touch, merge, cut lineage with a checkpoint (the output
    replaces its own input) and overwrite just those partitions.
    """
    incoming = batch_versions(batch, batch_id)
    if not path_exists(spark, path):
        _for_write(incoming).write.partitionBy(*PARTITIONS).parquet(path)
        return spark.read.parquet(path)
    store = spark.read.parquet(path)
    keys = batch.select("league_id", match_id_from_file("file_name").alias("match_id"))
    # Where the batch's matches already live (a scan of the key columns only),
    # and where its new matches would go.
    homes = store.select("league_id", "match_id", "match_year").join(
        keys.distinct(), ["league_id", "match_id"], "left_semi").select(*PARTITIONS)
    arriving = batch.select("league_id", match_year(F.col("info")).alias("match_year"))
    touched = cut_lineage(homes.unionByName(arriving).distinct())
    if touched.count() <= 100_000:
        touched = F.broadcast(touched)
    current = store.join(touched, list(PARTITIONS), "left_semi").withColumn("_stored", F.lit(1))
    merged = cut_lineage(merge_versions(current.unionByName(incoming.withColumn("_stored", F.lit(0)))))
    (_for_write(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(path))
    return spark.read.parquet(path)


def store_state(store: DataFrame) -> DataFrame:
    """Per stored match: latest landing time, distinct landing times and landed rows."""
    return store.select(
        F.col("league_id").cast("bigint").alias("league_id"), "match_id", "landed_at",
        F.size(F.array_distinct(F.transform("landings", lambda x: x["landed_at"]))).cast("bigint").alias(
            "version_count"),
        F.aggregate("landings", F.lit(0).cast("bigint"), lambda acc, x: acc + x["rows"]).alias("copies"),
    )

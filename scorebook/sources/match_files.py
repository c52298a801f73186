"""Reading match documents as they are published: one JSON file per match, or zip archives of them.

Both readers return the landed-table layout (``file_name``, ``league_id``,
``landed_at``, ``info``, ``innings``) that the match store reduces, so a
folder of files and the landed Parquet table feed the same jobs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The nested layout of a match document.
INFO_TYPE = (
    "struct<dates:array<string>,season:string,teams:array<string>,venue:string,city:string,"
    "event:struct<match_number:int,stage:string>,toss:struct<winner:string,decision:string>,"
    "outcome:struct<winner:string,result:string>,player_of_match:array<string>,"
    "players:array<struct<team:string,names:array<string>>>,registry:struct<people:array<struct<name:string,id:string>>>>"
)
INNINGS_TYPE = (
    "array<struct<team:string,overs:array<struct<over:int,deliveries:array<struct<batter:string,bowler:string,"
    "non_striker:string,runs:struct<batter:int,total:int>,extras:struct<wides:int,noballs:int,byes:int,legbyes:int>,"
    "wickets:array<struct<player_out:string,kind:string>>>>>>>>"
)
DOCUMENT_SCHEMA = f"info {INFO_TYPE}, innings {INNINGS_TYPE}"


def read_match_files(spark: SparkSession, path: str, league_id: int, mode: str = "FAILFAST") -> DataFrame:
    """Every ``*.json`` document under ``path`` as one landed row.

    The file name is the match id plus ``.json``; the landing time is the
    file's modification time.  A malformed file fails the read by default
    (``mode="PERMISSIVE"`` keeps it with null fields instead).
    """
    docs = (spark.read.schema(DOCUMENT_SCHEMA).option("multiLine", True).option("mode", mode)
            .option("pathGlobFilter", "*.json").option("recursiveFileLookup", True).json(path))
    return docs.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(league_id).cast("bigint").alias("league_id"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        "info", "innings",
    )


def _archive_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import io
    import posixpath
    import zipfile

    for pdf in batches:
        out = []
        for rec in pdf.itertuples(index=False):
            with zipfile.ZipFile(io.BytesIO(rec.content)) as z:
                for info in z.infolist():
                    if info.is_dir() or not info.filename.endswith(".json"):
                        continue
                    out.append((posixpath.basename(info.filename), rec.modificationTime,
                                z.read(info).decode("utf-8")))
        yield pd.DataFrame(out, columns=["file_name", "landed_at", "text"])


def read_match_archives(spark: SparkSession, path: str, league_id: int) -> DataFrame:
    """Every ``*.json`` member of the zip archives under ``path`` as one landed row.

    Archives are spread over tasks (one binary file row each) and unpacked in
    memory; members are parsed with the document schema.  The landing time is
    the archive's modification time.
    """
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
                .option("recursiveFileLookup", True).load(path).select("content", "modificationTime"))
    members = archives.mapInPandas(_archive_members, "file_name string, landed_at timestamp, text string")
    doc = F.from_json("text", DOCUMENT_SCHEMA, {"mode": "FAILFAST"})
    return members.select(
        "file_name", F.lit(league_id).cast("bigint").alias("league_id"),
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"), doc["info"].alias("info"),
        doc["innings"].alias("innings"))

"""Round trip: landed documents written as JSON files and zip archives read back unchanged."""

from __future__ import annotations

import json
import os
import zipfile

from pyspark.sql import functions as F

from scorebook.sources.match_files import read_match_archives, read_match_files


def _documents(spark, data_root, n=12):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "match_docs.parquet"))
    picked = docs.dropDuplicates(["file_name"]).orderBy("file_name").limit(n)
    return picked.select("file_name", F.to_json(F.struct("info", "innings")).alias("text"),
                         F.to_json(F.struct("info", "innings")).alias("expected")).collect()


def _compare(read, rows):
    got = {r["file_name"]: r["text"] for r in read.select(
        "file_name", F.to_json(F.struct("info", "innings")).alias("text")).collect()}
    assert got == {r["file_name"]: r["expected"] for r in rows}


def test_json_files_round_trip(spark, data_root, tmp_path):
    rows = _documents(spark, data_root)
    folder = tmp_path / "docs"
    folder.mkdir()
    for r in rows:
        (folder / r["file_name"]).write_text(json.dumps(json.loads(r["text"]), indent=1))
    (folder / "README.txt").write_text("not a document")
    read = read_match_files(spark, str(folder), league_id=7)
    assert read.columns == ["file_name", "league_id", "landed_at", "info", "innings"]
    assert read.where("league_id != 7 OR landed_at IS NULL").count() == 0
    _compare(read, rows)


def test_zip_archives_round_trip(spark, data_root, tmp_path):
    rows = _documents(spark, data_root)
    folder = tmp_path / "zips"
    folder.mkdir()
    for k in range(3):
        with zipfile.ZipFile(folder / f"part{k}.zip", "w") as z:
            for r in rows[k::3]:
                z.writestr(f"season/{r['file_name']}", r["text"])
            z.writestr("season/readme.txt", "not a document")
    read = read_match_archives(spark, str(folder), league_id=7)
    _compare(read, rows)

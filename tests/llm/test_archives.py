"""Archives read back byte by byte, with each repeated payload stored once."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter
from glob import glob

from scorebook.llm import archives

# Made-up payloads; one imitates the records around it.
TRAP = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [(1, "http://a.b/1", "same"), (2, None, "same"), (3, "http://a.b/3", "é€\x00"), (4, "http://a.b/\r\nX: y", TRAP), (5, "u", None), (6, "u", ""), (7, "u", "same"), (8, "u", "z" * 300_000), (8, "u", "z" * 300_000), (9, "u", TRAP)]


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_come_back(spark, tmp_path):
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = archives.archive_pages(spark, str(tmp_path)).collect()
    last = {h or "": i for i, _, h in PAGES}
    expected = [(i, len((h or "").encode()), sha1(h), "response" if last[h or ""] == i else "revisit", None if last[h or ""] == i else last[h or ""]) for i, _, h in PAGES]
    assert Counter(map(tuple, found)) == Counter(expected)


def records(spark, path):
    return {(r.record_id, r.record_type, r.refers_to, bytes(r.payload) if r.payload is not None else None) for r in archives.read(spark, path).collect()}


def test_payloads_of_any_bytes_and_small_ones(spark, tmp_path):
    payload = bytes(range(256)) * 3
    table = spark.createDataFrame([(1, "u", payload), (2, "u", payload), (3, "u", b"ab"), (4, "u", b"ab")], "record_id long, url string, payload binary")
    archives.write(table, f"{tmp_path}/a", min_bytes=3)
    expected = {("1", "revisit", "2", None), ("2", "response", None, payload), ("3", "response", None, b"ab"), ("4", "response", None, b"ab")}
    assert records(spark, f"{tmp_path}/a") == expected

    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "1.warc.gz").write_bytes(b"".join(gzip.compress(open(f, "rb").read()) for f in sorted(glob(f"{tmp_path}/a/part*"))))
    assert records(spark, f"{tmp_path}/b") == expected


def test_archives_are_deduplicated_again(spark, tmp_path):
    make = lambda rows: spark.createDataFrame(rows, "record_id string, url string, payload binary")
    lone = spark.createDataFrame([("0", "u", "ELSEWHERE", 9, "gone")], "record_id string, url string, digest string, n_bytes long, refers_to string")
    archives.write(make([("1", "u", b"one"), ("2", "u", b"one")]), f"{tmp_path}/a/x", carried=lone)
    archives.write(make([("5", "u", b"one"), ("6", "u", b"six")]), f"{tmp_path}/a/y")
    archives.deduplicate(spark, f"{tmp_path}/a/*", f"{tmp_path}/b")
    expected = {("0", "revisit", "gone", None), ("1", "revisit", "5", None), ("2", "revisit", "5", None), ("5", "response", None, b"one"), ("6", "response", None, b"six")}
    assert records(spark, f"{tmp_path}/b") == expected


def test_empty_table(spark, tmp_path):
    archives.write(spark.createDataFrame([], "record_id long, url string, payload binary"), f"{tmp_path}/a")
    assert archives.read(spark, f"{tmp_path}/a").count() == 0

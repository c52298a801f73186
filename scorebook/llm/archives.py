"""Web archives (WARC 1.1) without repeated payloads, written and read by Spark.

Records with equal payloads keep it once: headers are grouped by payload digest,
the record with the largest id stays a response, and the others become revisit
records that refer to it.  Archives that already hold revisits are resolved
first, by a join with the originals, and written again with fresh headers.

Files are uncompressed, so every record can be read at its offset; their size is
bounded by the number of records that goes into each.

Defined results: a null payload is an empty one; records without an address have
no target in their headers; records with one id and equal payloads are all
responses or all revisits; an empty table gives a folder without records.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.storage import written
from scorebook.session import checkpoint_dir
from scorebook.sources.tables import read_table

#: Payloads under this size are stored each time.
MIN_BYTES = 0
#: Bytes of payload in a file, on average.
FILE_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:record:"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a binary in base 32: five bytes at a time become eight digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(headers: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Headers (``record_id``, ``digest``, ``n_bytes``) of repeated payloads, with the record they refer to.

    Sums by digest come before the join, which meets one row for each repeated
    payload; adaptive execution splits a digest that many records share.
    """
    originals = headers.where(F.col("n_bytes") >= min_bytes).groupBy("digest").agg(F.max("record_id").alias("refers_to"), F.count("*").alias("n"))
    repeated = headers.join(originals.where("n > 1").drop("n"), "digest")
    return repeated.where((F.col("record_id") < F.col("refers_to")) & (F.col("n_bytes") >= min_bytes))


def _record(kind: str, date: str, block: Column, *fields: tuple[str, Column]) -> Column:
    """A record but for its last character, which the text writer adds."""
    header = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
    given = [header(name, value) for name, value in fields]
    length = header("Content-Length", F.octet_length(block))
    return F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: {date}\r\n"), *given, length, F.lit("\r\n"), block, F.lit("\r\n\r"))


def _urn(record_id: str) -> Column:
    return F.concat(F.lit(f"<{_ID}"), F.col(record_id), F.lit(">"))


def write(records: DataFrame, path: str, min_bytes: int = MIN_BYTES, carried: DataFrame | None = None) -> None:
    """Write records (``record_id``, ``url``, ``payload`` binary) to a new folder ``path``, equal payloads once.

    ``carried`` holds headers of revisits whose originals lie in other archives;
    they are written as they are.
    """
    digested = records.select("record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    digested = digested.withColumn("digest", payload_digest(F.col("payload")))
    headers = written(digested.select("record_id", "url", "digest", F.octet_length("payload").cast("long").alias("n_bytes")))
    again = written(revisits(headers, min_bytes).select("record_id", "url", "digest", "n_bytes", "refers_to"))
    kept = digested.join(again.select("record_id", "digest"), ["record_id", "digest"], "left_anti")
    mean = headers.agg(F.mean("n_bytes")).first()[0] or 0
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    http = lambda size: F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: "), size.cast("string"), F.lit("\r\n\r\n"))
    fields = [
        ("WARC-Record-ID", _urn("record_id")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),  # a line end would start another header
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
    ]
    refers = [("WARC-Refers-To", _urn("refers_to")), ("WARC-Profile", F.lit(PROFILE))]
    response = _record("response", date, F.concat(http(F.octet_length("payload")), F.col("payload").cast("string")), *fields)
    revisit = _record("revisit", date, http(F.col("n_bytes")), *fields, *refers)
    again = again if carried is None else again.union(carried.select(again.columns))
    out = kept.select(response.alias("value")).union(again.select(revisit.alias("value")))
    out.write.option("maxRecordsPerFile", max(1, int(FILE_BYTES // (mean + 500)))).text(path)


def parsed(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and block of each record of a file, which may be compressed."""
    data, at = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data, 0
    while at < len(data):
        start = data.index(b"\r\n\r\n", at) + 4
        lines = data[at : start - 4].decode(errors="replace").split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = start + int(fields["content-length"])
        yield fields, data[start:at]
        at += 4


RECORDS = "record_id string, record_type string, url string, digest string, refers_to string, n_bytes long, payload binary"


def read(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits of all archives in a folder.

    ``payload`` is null for revisits; their ``n_bytes`` comes from the stored
    response headers.
    """

    def row(fields: dict[str, str], block: bytes) -> tuple:
        own = lambda name: re.sub(f"^<(?:{_ID})?(.*)>$", r"\1", fields[name], flags=re.S) if name in fields else None
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["warc-type"] == "revisit"
        size = re.search(rb"(?i)^content-length: *(\d+)", http, re.M) if revisit else None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        n_bytes = (int(size[1]) if size else None) if revisit else len(payload)
        return own("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"), digest, own("warc-refers-to"), n_bytes, None if revisit else payload

    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORDS.split(", "))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in (d.as_py() for batch in batches for d in batch.column("content")):
            wanted = (row(*r) for r in parsed(data) if r[0].get("warc-type") in ("response", "revisit"))
            while some := list(islice(wanted, 500)):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(rows, RECORDS)


def deduplicate(spark: SparkSession, source: str, target: str, min_bytes: int = MIN_BYTES) -> None:
    """Write the archives in ``source`` again to ``target``: revisits are resolved by digest and originals chosen anew."""
    records = written(read(spark, source))
    responses, again = (records.where(F.col("record_type") == t) for t in ("response", "revisit"))
    originals = responses.join(again.select("digest").distinct(), "digest", "left_semi").dropDuplicates(["digest"]).select("digest", F.col("payload").alias("original"))
    joined = written(again.drop("payload").join(originals, "digest", "left"))
    resolved = joined.where("original is not null").select("record_id", "url", F.col("original").alias("payload"))
    write(responses.select(resolved.columns).union(resolved), target, min_bytes, joined.where("original is null"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and return what each record holds.

    The digest of a response is taken anew from the payload that was read.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    pages = read_table(spark, root, "pages")
    write(pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload")), path)
    digest = F.when(F.col("record_type") == "response", payload_digest(F.col("payload"))).otherwise(F.col("digest"))
    whole = lambda name: F.col(name).cast("long")
    return read(spark, path).select(whole("record_id").alias("page_id"), F.col("n_bytes").alias("payload_bytes"), digest.alias("payload_digest"), "record_type", whole("refers_to").alias("refers_to"))

"""Remove long byte strings that already occur earlier in the corpus.

Equal strings are found by their fingerprints at sampled positions.  Ranking all
suffixes by prefix doubling would find the same strings, but sort every byte
position several times over.  Among the 32-byte strings inside every 100-byte
string the one with the smallest fingerprint is its anchor, so equal 100-byte
strings have equal anchors at equal places, and about one position in thirty is
an anchor.  Anchors are first sorted together with a fingerprint of the bytes
around them; unique ones drop out, and all but the first of equal neighbourhoods
are repeats as a whole.  What still shares an anchor is sorted again by the
fingerprint of each full 100-byte string.  An anchor and a ``rank``, 64 bits
each, make up the fingerprint that is compared.

Equal strings within one batch of documents are settled before the shuffle, so
that a string held by a third of all documents sends one row per batch.

Defined results: null and empty texts have no bytes; documents without an id
are neither searched nor cut; rows with the same id and text are one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.storage import relieved, written
from scorebook.sources.tables import read_table

LENGTH = 100
_ANCHOR = 32
_SLICE = 1 << 18
_PLACES = np.uint64(_SLICE * 2 - 1)
_RANDOM = np.random.default_rng(20)
_BYTES = _RANDOM.integers(0, 2**64, 256, np.uint64)
_FACTORS = _RANDOM.integers(0, 2**63, LENGTH, np.uint64) * np.uint64(2) + np.uint64(1)

#: Window starts ``first`` to ``first + more`` of a document; ``anchor`` and ``rank`` order them.
ROWS = "anchor long, rank long, doc_id long, first int, more int, repeated boolean"
COLUMNS = ["anchor", "rank", "doc_id", "first", "more", "repeated"]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)


def anchored(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of 100-byte strings with one anchor: anchor and rank, document number, first start and further starts.

    ``data`` holds the documents one after another, from ``starts`` to ``ends``.
    """
    found = []
    for at in range(0, max(0, len(data) - LENGTH + 1), _SLICE):
        part = data[at : at + _SLICE + LENGTH - 1]
        by_size, size = {1: _BYTES[part]}, 1
        while size < _ANCHOR:
            last = by_size[size]
            by_size[size * 2] = last[:-size] * _FACTORS[size] + last[size:]
            size *= 2
        strings = _mix(by_size[_ANCHOR])
        least = strings & ~_PLACES | np.arange(len(strings), dtype=np.uint64)  # equal strings: the first
        reach, size = LENGTH - _ANCHOR + 1, 1
        while size * 2 <= reach:
            least, size = np.minimum(least[:-size], least[size:]), size * 2
        if reach > size:
            least = np.minimum(least[: size - reach], least[reach - size :])
        anchor = (least & _PLACES).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1))
        last = np.concatenate((first[1:], [len(anchor)])) - 1
        anchor = anchor[first]
        doc = np.searchsorted(ends, anchor + at, "right")
        first, last = np.maximum(first, starts[doc] - at), np.minimum(last, ends[doc] - at - LENGTH)
        ok = first <= last
        first, last, anchor, doc = first[ok], last[ok], anchor[ok], doc[ok]
        whole = [
            (by_size[32][p] * _FACTORS[1] + by_size[32][p + 32]) * _FACTORS[2] + by_size[32][p + 64] * _FACTORS[3] + by_size[4][p + 96]
            for p in (first, last)
        ]
        place = (anchor - first).astype(np.uint64) * np.uint64(LENGTH) + (last - first).astype(np.uint64)
        rank = _mix(whole[0] * _FACTORS[5] + whole[1] * _FACTORS[7] + place)
        found.append((strings[anchor], rank, doc, first + at - starts[doc], last - first))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.zeros((5, 0), np.uint64))


def _settled(anchor, rank, doc_id, first, more) -> pa.RecordBatch:
    """Rows for the shuffle; equal strings of one batch are marked but for the first, and spread by their place."""
    frame = pd.DataFrame({"anchor": anchor, "rank": rank, "doc_id": doc_id, "first": first, "more": more})
    frame = frame.sort_values(["doc_id", "first"], kind="stable").drop_duplicates()
    again = frame.duplicated(["anchor", "rank"]).to_numpy()
    spread = _mix(frame.doc_id.to_numpy().astype(np.uint64) * _FACTORS[9] + frame["first"].to_numpy().astype(np.uint64))
    keys = np.where(again, spread, frame.anchor.to_numpy().astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(frame["rank"].to_numpy().astype(np.uint64).view(np.int64)), pa.array(frame.doc_id.astype("int64")),
         pa.array(frame["first"].astype("int32")), pa.array(frame.more.astype("int32")), pa.array(again)],
        names=COLUMNS,
    )


def _buffers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, all text bytes, and where each document starts and ends in them."""
    texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return batch.column("doc_id").to_numpy(zero_copy_only=False), data[offsets[0] : offsets[-1]], offsets[:-1] - offsets[0], offsets[1:] - offsets[0]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in relieved(batches):
        if batch.num_rows:
            ids, data, starts, ends = _buffers(batch)
            anchor, rank, doc, first, more = anchored(data, starts, ends)
            yield _settled(anchor, rank, ids[doc.astype(np.int64)], first, more)


SEGMENTS = "anchor long, doc_id long, first int, bytes binary"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs listed for each document."""
    for batch in relieved(batches):
        ids, data, starts, _ = _buffers(batch)
        rows = [
            (run["anchor"], ids[doc], run["first"], data[starts[doc] + run["first"] :][: run["more"] + LENGTH].tobytes())
            for doc, runs in enumerate(batch.column("open_runs").to_pylist())
            for run in runs or ()
        ]
        columns = zip(*rows) if rows else [[]] * 4
        types = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["anchor", "doc_id", "first", "bytes"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every 100-byte string of the segments, each with its own rank."""
    for batch in relieved(batches):
        frame = batch.to_pandas()
        for at in range(0, len(frame), 2000):
            part = frame.iloc[at : at + 2000]
            size = part.bytes.str.len().to_numpy()
            more = size - LENGTH + 1
            step = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
            data = _BYTES[np.frombuffer(b"".join(part.bytes), np.uint8)]
            place, rank = np.repeat(np.cumsum(size) - size, more) + step, np.zeros(more.sum(), np.uint64)
            for i in range(LENGTH):
                rank += data[place + i] * _FACTORS[i]
            out = pd.DataFrame({c: np.repeat(part[c].to_numpy(), more) for c in ("anchor", "doc_id", "first")})
            out["first"] += step.astype(np.int32)
            yield pa.RecordBatch.from_pandas(out.assign(rank=_mix(rank).view(np.int64), more=np.int32(0), repeated=False)[COLUMNS], preserve_index=False)


def _ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read rows in order; keep repeats, and first occurrences whose anchor has other neighbourhoods too."""
    held: pd.DataFrame | None = None  # the last first occurrence, kept until its anchor is known to be shared
    sent = False
    for batch in relieved(batches):
        rows = batch.to_pandas()
        done = rows[rows.repeated]
        rows = pd.concat([held, rows[~rows.repeated]]) if held is not None else rows[~rows.repeated]
        if len(rows):
            anchor, rank, doc, first = (rows[c].to_numpy() for c in ("anchor", "rank", "doc_id", "first"))
            new_anchor = np.concatenate(([True], anchor[1:] != anchor[:-1]))
            new_rank = new_anchor | np.concatenate(([True], rank[1:] != rank[:-1]))
            group = np.cumsum(new_anchor) - 1
            shared = np.bincount(group, new_rank) > 1
            shared[0] |= sent
            unsent = new_rank & shared[group]
            unsent[0] &= not sent
            original = np.maximum.accumulate(np.where(new_rank, np.arange(len(rows)), 0))
            again = ~new_rank & ((doc != doc[original]) | (first != first[original]))
            done = pd.concat([done, rows[again].assign(repeated=True), rows[unsent]])
            held, sent = rows.iloc[[original[-1]]], bool(shared[-1])
        yield pa.RecordBatch.from_pandas(done[COLUMNS], batch.schema, preserve_index=False)


def _rank(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions("anchor", "rank", "doc_id", "first").mapInArrow(_ranked, ROWS)


def with_runs(docs: DataFrame) -> DataFrame:
    """All rows and columns, and ``repeated_runs`` of (first, more): bytes first to first + more + 100 go.

    The documents are shuffled by id once; the search for single strings and
    the result read the same shuffle.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    around = written(_rank(texts.mapInArrow(_anchors, ROWS).repartition("anchor")))
    runs = lambda rows, *columns: rows.groupBy(F.col("doc_id").alias("run_doc")).agg(F.collect_list(F.struct(*columns)).alias("r"))
    own = docs.toDF(*(c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)))
    beside = lambda found, name: own.join(found, own["doc_id"] == found["run_doc"], "left").withColumnRenamed("r", name).drop("run_doc")

    segments = beside(runs(around.where("not repeated"), "anchor", "first", "more"), "open_runs").mapInArrow(_segments, SEGMENTS)
    strings = _rank(segments.repartition("anchor").mapInArrow(_strings, ROWS))
    repeats = around.where("repeated").union(strings.where("repeated"))
    found = beside(runs(repeats, "first", "more"), "repeated_runs")
    return found.toDF(*docs.columns, "repeated_runs")


def cut(text: str | None, runs: list | None) -> tuple[bytes, int, int]:
    """The bytes outside all runs, the number of bytes removed, and of maximal removed runs."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if runs is None or not len(runs):
        return data.tobytes(), 0, 0
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, [r["first"] for r in runs], 1)
    np.add.at(edges, [r["first"] + r["more"] + LENGTH for r in runs], -1)
    gone = np.cumsum(edges[:-1]) > 0
    return data[~gone].tobytes(), int(gone.sum()), int(np.count_nonzero(np.diff(np.concatenate(([0], gone))) == 1))


def cut_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a checksum of what is left."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def report(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        parts = [cut(t, r) for t, r in zip(texts, runs, strict=True)]
        rows = [(len(kept) + gone, gone, spans, hashlib.sha256(kept).hexdigest()) for kept, gone, spans in parts]
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_runs(docs).select("doc_id", report("text", "repeated_runs").alias("r")).select("doc_id", "r.*")


def without_repeats(docs: DataFrame) -> DataFrame:
    """All documents and columns, with repeated strings cut out of ``text``; a character cut in part goes whole."""

    @F.pandas_udf("string")
    def kept(texts: pd.Series, runs: pd.Series) -> pd.Series:
        parts = [None if t is None else t if r is None else cut(t, r)[0].decode(errors="ignore") for t, r in zip(texts, runs, strict=True)]
        return pd.Series(parts, dtype=object)

    found = with_runs(docs).toDF(*docs.columns, "_repeated_runs")
    return found.withColumn("text", kept("text", "_repeated_runs")).select(docs.columns)

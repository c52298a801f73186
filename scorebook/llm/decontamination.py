"""Find passages of benchmark questions and answers inside documents.

All items are cut into windows of consecutive words, and an Aho-Corasick
automaton over every window scans the documents.  The windows of a large
benchmark fill several automata, of which a task holds one at a time; what they
find in a document is united.  A word is a run of ASCII letters and digits or
non-ASCII characters; ASCII capitals are lowered.

Defined results: a null or empty text has no words and is never contaminated;
items that are null or without words are ignored; an item without an id still
marks words, but is not listed; repeated items count once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.sources.tables import read_table

WINDOW = 10
#: Characters of the windows in one automaton, which takes about 50 bytes for each.
AUTOMATON_SIZE = 4_000_000
#: Characters of documents that a task holds while it builds one automaton after another.
HELD_TEXT = 32_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")  # before capitals are lowered
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

REPORT = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"


def normalised(text: str | None) -> str:
    """The words of a text, each with one space before and after it."""
    words = (text or "").encode().translate(_WORD_BYTES).split(b" ")
    return " " + " ".join(w.decode() for w in words if w) + " " if any(words) else " "


Windows = dict[str, tuple[int, set[str]]]


def windows(items: Iterable[tuple[str | None, str | None]], width: int = WINDOW, size: int = AUTOMATON_SIZE) -> Iterator[Windows]:
    """Every window of the items, with its number of words and the ids of the items that hold it.

    They come in parts of about ``size`` characters; a window of several items can be in several parts.
    """
    found, held = {}, 0
    for item_id, text in items:
        words = normalised(text).split()
        for i in range(max(1, len(words) - width + 1) if words else 0):
            part = words[i : i + width]
            pattern = f" {' '.join(part)} "
            if pattern not in found:
                if held and held + len(pattern) > size:
                    yield found
                    found, held = {}, 0
                found[pattern] = len(part), set()
                held += len(pattern)
            if item_id is not None:
                found[pattern][1].add(item_id)
    if found:
        yield found


def automaton(patterns: Windows) -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for pattern, value in patterns.items():
        out.add_word(pattern, value)
    out.make_automaton()
    return out


def scan(text: str | None, finders: Iterable[ahocorasick.Automaton]) -> tuple[int, int, list[str], list[dict[str, int]]]:
    """Number of words, of words inside a window, the items found, and the hit passages of the original text."""
    joined = normalised(text)
    return summary(text, joined, [hit for finder in finders for hit in finder.iter(joined)])


def scan_in_turn(batches: list[pd.Series], finders: Iterable[ahocorasick.Automaton]) -> Iterator[list[tuple]]:
    """As ``scan`` for every text of the batches, with one automaton in memory at a time."""
    hits: list[list[list]] = [[[] for _ in texts] for texts in batches]
    for finder in finders:
        for texts, found in zip(batches, hits, strict=True):
            for text, own in zip(texts, found, strict=True):
                own.extend(finder.iter(normalised(text)))
        del finder  # before the next one is built
    for texts, found in zip(batches, hits, strict=True):
        yield [summary(text, normalised(text), own) for text, own in zip(texts, found, strict=True)]


def summary(text: str | None, joined: str, hits: list[tuple[int, tuple[int, set[str]]]]) -> tuple[int, int, list[str], list[dict[str, int]]]:
    """What ``scan`` returns, from the end and the value of each window found in the joined words."""
    n_words = joined.count(" ") - 1
    if not hits:
        return n_words, 0, [], []
    spaces = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == 32)
    ends = np.searchsorted(spaces, [end for end, _ in hits])  # a window ends on the space behind its last word
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, ends, -1)
    np.add.at(edges, ends - [n for _, (n, _) in hits], 1)
    hit = np.cumsum(edges[:-1]) > 0
    bounds = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False]))))
    places = [m.span() for m in _WORD.finditer(text)]
    spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(bounds[::2], bounds[1::2], strict=True)]
    return n_words, int(hit.sum()), sorted(set().union(*(ids for _, (_, ids) in hits))), spans


def _groups(batches: Iterator[pd.Series], size: int = HELD_TEXT) -> Iterator[list[pd.Series]]:
    group, held = [], 0
    for texts in batches:
        group.append(texts)
        held += int(texts.str.len().sum()) if texts.notna().any() else 0
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def contamination(
    benchmark: DataFrame, item_id: str = "item_id", text: str = "text", width: int = WINDOW, size: int = AUTOMATON_SIZE
):
    """A function from a text column to a column of structs ``REPORT``, for the given benchmark.

    ``spans`` are character offsets into the unchanged text.
    """
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text)).distinct().collect()
    items = benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])  # the texts only, not their windows

    @F.pandas_udf(REPORT)
    def report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        columns = ["n_words", "n_hit", "items", "spans"]
        parts = list(islice(windows(items.value, width, size), 2))
        if len(parts) < 2:
            finders = [automaton(p) for p in parts]
            for texts in batches:
                yield pd.DataFrame([scan(t, finders) for t in texts], columns=columns)
            return
        del parts
        for group in _groups(batches):
            for found in scan_in_turn(group, map(automaton, windows(items.value, width, size))):
                yield pd.DataFrame(found, columns=columns)

    return report


def digest(ids: Column) -> Column:
    """SHA-256 of the ids joined by commas."""
    return F.sha2(F.concat_ws(",", ids), 256)


def flag_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items they come from."""
    report = contamination(read_table(spark, root, "benchmark"))
    found = read_table(spark, root, "documents").select("doc_id", report(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        digest(F.col("found.items")).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        F.col("found.spans").alias("spans"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    report = contamination(benchmark)
    return docs.where(report(F.col(text))["n_hit"] == 0)

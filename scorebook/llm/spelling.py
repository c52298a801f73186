"""Group spelling variants: words that one edit turns into a much commoner word.

Two words one edit apart have letter counts at a squared distance of at most two
and lengths that differ by one at most.  Words lie in blocks by length and by one
half, since an edit leaves either the first or the second half as it was.  The
product of two blocks of letter counts, a Gram matrix, gives all their squared
distances at once; pairs within two are then verified on their characters.

A crowded block is split by a hash, and its parts meet in pairs.  A meeting
returns one row for each word with the number of its near words and the best of
them, never the pairs.

Defined results: null and empty texts have no words; an empty table gives no rows;
texts without an id count under an empty one; rows that repeat count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.chunks import buffers
from scorebook.llm.storage import written
from scorebook.sources.tables import read_table

MIN_LENGTH, MIN_COUNT = 5, 3
#: How many times as common a word's standard form is at least.
MUCH_COMMONER = 2
#: One in so many words of a text loses a character.
SLIPS = 97
#: Words of a block that meet in one task, and the rows of a Gram matrix.
CROWD, TILE = 1 << 14, 1024

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def occurrences(docs: DataFrame, slips: int = SLIPS) -> DataFrame:
    """Every ``word`` of every text; a checksum of text and word decides where a character is left out."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), F.explode(runs).alias("run"))
    rows = rows.withColumn("h", F.crc32(F.concat("doc", F.lit(":"), "run")))
    at = (F.col("h") % F.length("run")).cast("int")
    slipped = F.concat(F.col("run").substr(F.lit(1), at), F.col("run").substr(at + 2, F.length("run")))
    return rows.select(F.when(F.col("h") % slips == 0, slipped).otherwise(F.col("run")).alias("word"))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number ``n``, of those long and common enough."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def blocks(words: DataFrame) -> DataFrame:
    """Each word in its blocks: ``size`` is the shorter length that a pair of the block has, ``second`` the half it shares."""
    length, half = F.length("word"), (F.col("size") / 2).cast("int")
    sizes = words.withColumn("size", F.explode(F.array(length, length - 1)))
    shared = F.when(F.col("second"), F.col("word").substr(length - F.col("size") + half + 1, F.length("word"))).otherwise(F.col("word").substr(F.lit(1), half))
    rows = sizes.withColumn("second", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("shared", shared)
    key = ["size", "second", "shared"]
    crowded = rows.groupBy(key).agg(F.count("*").alias("crowd")).where(F.col("crowd") > CROWD)
    parts = F.coalesce(F.ceil(F.col("crowd") / CROWD), F.lit(1)).cast("int")
    rows = rows.join(crowded, key, "left").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return rows.select(*key, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "word", "n")


class Words:
    """Rows of whole blocks, in order of block and word."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks()
        self.word, self.n = rows["word"].combine_chunks(), rows["n"].to_numpy()
        self.size, self.second, self.part = (rows[c].to_numpy() for c in ("size", "second", "part"))
        self.split = rows["low"].to_numpy() != rows["high"].to_numpy()
        fresh = np.append(True, _changes(rows))
        self.block = np.cumsum(fresh)
        self.length = pc.utf8_length(self.word).to_numpy().astype(np.int64)
        letters = np.frombuffer(buffers(self.word)[0].tobytes().decode().encode("latin-1"), np.uint8)
        row, self.starts = np.repeat(np.arange(len(self.n)), self.length), np.cumsum(self.length) - self.length
        self.letters = letters
        self.counts = np.bincount(row * 32 + (letters & 31), minlength=32 * len(self.n)).reshape(-1, 32).astype(np.float32)
        self.norms = (self.counts**2).sum(1)

    def near(self) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of all pairs one edit apart, each once."""
        found = [np.zeros((2, 0), np.int64)]
        last = np.searchsorted(self.block, self.block, "right")
        for a in range(0, len(self.n), TILE):
            rows = slice(a, a + TILE)
            for b in range(a, int(last[rows][-1]), TILE):
                others = slice(b, b + TILE)
                distance = self.norms[rows, None] + self.norms[None, others] - 2 * (self.counts[rows] @ self.counts[others].T)
                i, j = np.nonzero(distance <= 2)
                i, j = i + a, j + b
                may = (self.block[i] == self.block[j]) & (i < j) & (np.minimum(self.length[i], self.length[j]) == self.size[i])
                may &= ~self.split[i] | (self.part[i] != self.part[j])
                i, j = i[may], j[may]
                found.append(np.stack([i, j])[:, self._one_edit(i, j)])
        return tuple(np.concatenate(found, 1))

    def _one_edit(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Count equal characters from both ends; a pair that shares both halves belongs to the block of the first."""
        i, j = np.where(self.length[i] <= self.length[j], i, j), np.where(self.length[i] <= self.length[j], j, i)
        size, longer = self.length[i], self.length[j]
        front, back = np.zeros(len(i), np.int64), np.zeros(len(i), np.int64)
        for count, at in ((front, lambda k, rows, length: self.starts[rows] + k), (back, lambda k, rows, length: self.starts[rows] + length - 1 - k)):
            going, k = np.arange(len(i)), 0
            while len(going := going[size[going] > k]):
                same = self.letters[at(k, i[going], size[going])] == self.letters[at(k, j[going], longer[going])]
                going, k = going[same], k + 1
                count[going] = k
        edited = np.where(size == longer, front + back == size - 1, front + back >= size)
        return edited & (~self.second[i] | (front < size // 2))


def _changes(rows: pa.Table) -> np.ndarray:
    """For each row but the first whether its block differs from that of the row before."""
    differ = np.zeros(max(0, len(rows) - 1), bool)
    for column in ("size", "second", "shared", "low", "high"):
        differ |= pc.not_equal(rows[column].slice(1), rows[column].slice(0, len(rows) - 1)).to_numpy()
    return differ


NEAR = "word string, n_near long, best_n long, best string"


def _neighbours(rows: pa.Table) -> pa.RecordBatch:
    """The number of near words and the best one, for each word that has any."""
    words = Words(rows)
    i, j = words.near()
    word, other = np.concatenate([i, j]), np.concatenate([j, i])
    order = np.lexsort((other, -words.n[other], word))  # rows of a block stand in order of words
    word, other = word[order], other[order]
    each, first, count = np.unique(word, return_index=True, return_counts=True)
    best = other[first]
    columns = [words.word.take(pa.array(each)), pa.array(count, pa.int64()), pa.array(words.n[best]), words.word.take(pa.array(best))]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "best_n", "best"])


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare whole blocks; the last block of a batch waits for the next one."""
    held = None
    for batch in (b for b in batches if b.num_rows):
        rows = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
        ends = np.flatnonzero(_changes(rows.combine_chunks())) + 1
        end = int(ends[-1]) if len(ends) else 0
        held = rows.slice(end)
        if end:
            yield _neighbours(rows.slice(0, end))
    if held is not None:
        yield _neighbours(held)


def near_words(words: DataFrame) -> DataFrame:
    """``n_near`` and the best near word ``best`` with its number, for every word with near ones."""
    key = ["size", "second", "shared", "low", "high"]
    met = blocks(words).repartition(*key).sortWithinPartitions(*key, "word").mapInArrow(_met, NEAR)
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("best"))).alias("first")
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("first.less")).alias("best_n"), "first.best")


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one; each step doubles the reach."""
    ahead = written(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ahead = step.select("word", "root")
        if not step.where("moved").head(1):
            return ahead


def variants(words: DataFrame) -> DataFrame:
    """The standard form of every word of a vocabulary with numbers ``n``, and the root that the forms lead to."""
    words = written(words)
    found = words.join(near_words(words), "word", "left")
    form = F.when(F.col("best_n") >= MUCH_COMMONER * F.col("n"), F.col("best"))
    found = written(found.select("word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form.isNotNull(), F.col("best_n")).alias("form_n")))
    last = roots(found.where("form is not null"))
    return found.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spellings(spark: SparkSession, root: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return variants(vocabulary(occurrences(read_table(spark, root, "documents"))))

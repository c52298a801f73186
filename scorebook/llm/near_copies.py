"""Group documents whose sets of five-word shingles are at least 80 % alike.

Two sets that are alike enough share tokens among their rarest ones.  Every
document therefore publishes a prefix of its shingles, rarest first, one longer
than a single common token needs: rare shingles one by one, frequent ones in
pairs, since two alike sets share either a rare token or two frequent ones.
Documents that meet under a key are verified on their whole sets.

Equal sets count once.  Where many documents meet under a key, they are first
compared with the smallest one; only documents that are not connected afterwards
are compared with each other, so a large group of near copies costs one
comparison for each document and not one for each pair.

Before texts are read for a comparison, parity bits of both sets must differ
little enough: the bits that differ never outnumber the shingles that differ.
Every set has 512 such bits, and a long one has more, in step with its size.

Rarity comes from a table of counts of fixed size over the shingles of all
documents.  It only sets the order, so its collisions change no result.

Defined results: ASCII capitals are lowered; a text of one to four words is a
single shingle; null and empty texts have none and stay alone; documents without
an id have no component; rows with one id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from scorebook.llm.components import components
from scorebook.llm.storage import release_memory, small_batches, written
from scorebook.sources.tables import read_table

WORDS = 5
PERCENT = 80
#: Cells of the count table; two bytes each are broadcast.
CELLS = 1 << 20
_BLOCK = 1 << 16
#: Bits that tell which documents a comparison may need.
ID_BITS = 1 << 24
#: Documents under one key that are compared in all pairs.
CROWD = 16
#: A shingle is frequent if its cell holds this much more than the average cell.
FREQUENT = 64
#: Sets up to this size publish pairs of frequent shingles; longer ones, and those they could match, single ones.
LONGEST_FOR_PAIRS = 250
#: Sets over this size have two to four parity bits for each shingle besides the 512 that all have.
LONG = 600

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_RANDOM = np.random.default_rng(5)
_CODES = _RANDOM.integers(0, 2**64, 256, np.uint64)
_CODES[65:91] = _CODES[97:123]
_FACTORS = _RANDOM.integers(0, 2**63, 2 * WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93 + 2 * salt)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of each text and the number of its text, sorted by text and fingerprint."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    word = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], word, [False]))))
    first, last = edges[::2], edges[1::2]
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    length = last - first
    powers = np.cumprod(np.full(length.max(), _STEP))
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    words = _mix(np.add.reduceat(_CODES[data[word]] * powers[within], np.cumsum(length) - length))
    text = np.searchsorted(ends, first, "right")

    count = np.bincount(text, minlength=len(texts))
    padded = np.concatenate((words, np.zeros(WORDS, np.uint64)))
    size = np.minimum(count[text], WORDS)
    rank = np.arange(len(words)) - (np.cumsum(count) - count)[text]
    total = size.astype(np.uint64)
    for i in range(WORDS):
        total = total + np.where(i < size, padded[i : i + len(words)] * _FACTORS[i], 0).astype(np.uint64)
    starts = rank <= count[text] - size
    found, text = _mix(total[starts]), text[starts]
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    fresh = np.concatenate(([True], (found[1:] != found[:-1]) | (text[1:] != text[:-1])))
    return found[fresh], text[fresh]


def _portions(batch: pa.RecordBatch, size: int = 1 << 20) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and texts of a batch, about ``size`` bytes at a time."""
    release_memory()
    ids, texts, held, at = batch.column("doc_id"), [], 0, 0
    for i, text in enumerate(batch.column("text")):
        texts.append((text.as_py() or "").encode())
        held += len(texts[-1])
        if held >= size or i + 1 == len(ids):
            yield ids[at : i + 1], texts
            texts, held, at = [], 0, i + 1
    release_memory()


def _parity(found: np.ndarray, text: np.ndarray, n_texts: int) -> list[np.ndarray]:
    """For each text 512 bits in eight columns; a bit tells whether an odd number of shingles falls on it."""
    count = np.bincount(text * 512 + (_mix(found, 5) >> np.uint64(55)).astype(np.int64), minlength=n_texts * 512)
    return list(np.packbits((count & 1).astype(np.uint8)).view(np.int64).reshape(n_texts, 8).T)


def _long_parity(found: np.ndarray, size: np.ndarray) -> list[bytes | None]:
    """For each text with a long set its parity bits, whose number is a power of two."""
    out: list[bytes | None] = [None] * len(size)
    ends = np.cumsum(size)
    for i in np.flatnonzero(size > LONG):
        n_bits = 1 << (2 * int(size[i])).bit_length()
        bits = _mix(found[ends[i] - size[i] : ends[i]], 6) & np.uint64(n_bits - 1)
        out[i] = np.packbits(np.bincount(bits.astype(np.int64), minlength=n_bits).astype(np.uint8) & 1).tobytes()
    return out


@F.arrow_udf(BooleanType())
def _long_sets_fit(one: pa.Array, other: pa.Array, total: pa.Array) -> pa.Array:
    """Whether the bits of two long sets differ little enough; ``total`` is the sum of their sizes."""

    def fit(a: bytes | None, b: bytes | None, size: int) -> bool:
        if a is None or b is None:
            return True
        one, other = (np.frombuffer(x, np.uint8) for x in sorted((a, b), key=len))
        while len(other) > len(one):  # a bit of half as many is the parity of two
            other = other[: len(other) // 2] ^ other[len(other) // 2 :]
        return int(np.bitwise_count(one ^ other).sum()) * (100 + PERCENT) <= size * (100 - PERCENT)

    return pa.array([fit(a.as_py(), b.as_py(), n.as_py()) for a, b, n in zip(one, other, total)], pa.bool_())


def _set_keys(found: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size and 128-bit fingerprint of the set of each text."""
    size, sums = np.bincount(text, minlength=n_texts), []
    for salt in (1, 2):
        running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mix(found, salt))))
        ends = np.cumsum(size)
        sums.append((running[ends] - running[ends - size]).view(np.int64))
    return size, *sums


PARITY = [f"parity_{i}" for i in range(8)]
SUMMARY = f"doc_id long, n_shingles long, set_a long, set_b long, {' long, '.join(PARITY)} long, long_parity binary, block int, counts binary"


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, then this task's counts in blocks."""
    counts = np.zeros(CELLS, np.uint32)
    names = ["doc_id", "n_shingles", "set_a", "set_b", *PARITY, "long_parity", "block", "counts"]
    types = [pa.int64()] * 12 + [pa.binary(), pa.int32(), pa.binary()]
    rows = lambda *columns: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
    for batch in batches:
        for ids, texts in _portions(batch):
            found, text = shingles(texts)
            np.add.at(counts, (found % np.uint64(CELLS)).astype(np.int64), 1)
            none = [None] * len(ids)
            size, *sums = _set_keys(found, text, len(texts))
            yield rows(ids, size, *sums, *_parity(found, text, len(texts)), _long_parity(found, size), none, none)
    blocks = [(i, counts[i * _BLOCK : (i + 1) * _BLOCK]) for i in range(CELLS // _BLOCK)]
    blocks = [(i, np.minimum(b, 65535).astype(np.uint16).tobytes()) for i, b in blocks if b.any()]
    none = [None] * len(blocks)
    yield rows(*[none] * 13, [i for i, _ in blocks], [b for _, b in blocks])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each block."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
            total = sums.setdefault(block, np.zeros(_BLOCK, np.uint64))
            total += np.frombuffer(counts.as_buffer(), np.uint16)
    yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["block", "counts"])


def frequencies(summaries: DataFrame) -> np.ndarray:
    """The table of counts, less the average and at most 65535, for all documents."""
    sums = summaries.where("block is not null").select("block", "counts").repartition("block").mapInArrow(_totals, "block int, counts binary")
    table = np.zeros(CELLS, np.int64)
    with small_batches(summaries.sparkSession):
        for row in sums.toLocalIterator():
            table[row.block * _BLOCK : (row.block + 1) * _BLOCK] = np.frombuffer(row["counts"], np.uint64)
    return np.clip(table - int(table.mean()), 0, 65535).astype(np.uint16)


def keys(found: np.ndarray, text: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys that each text publishes, and the text's number."""
    often = table[(found % np.uint64(CELLS)).astype(np.int64)]
    order = np.lexsort((found, np.where(often < FREQUENT, 0, often), text))
    found, text, often = found[order], text[order], often[order]
    size = np.bincount(text)
    place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
    size = size[text]
    chosen = place < size - -(-size * PERCENT // 100) + 2
    found, text, often, size = found[chosen], text[chosen], often[chosen] >= FREQUENT, size[chosen]
    single = ~often | (size * 100 >= LONGEST_FOR_PAIRS * PERCENT)
    out, owner = [found[single]], [text[single]]
    paired = often & (size <= LONGEST_FOR_PAIRS)
    found, text = found[paired], text[paired]
    cuts = np.flatnonzero(np.diff(text)) + 1
    for part, at in zip(np.split(found, cuts), np.concatenate((text[:1], text[cuts]))):
        one, other = np.triu_indices(len(part), 1)
        out.append(_mix(np.minimum(part[one], part[other]) * _FACTORS[7] + np.maximum(part[one], part[other]), 3))
        owner.append(np.full(len(one), at))
    return np.concatenate(out), np.concatenate(owner)


MEETINGS = "key long, doc_id long, size int, leader long, leader_size int, crowded boolean"


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read rows in order of key and document and tell who meets whom.

    A key of up to ``CROWD`` documents gives every pair of them.  A crowded one
    gives each document with the first, which keeps its rows as many as it has.
    """

    def told(rows: pd.DataFrame, leader: tuple[int, int, int] | None) -> pd.DataFrame:
        key, doc, size = (rows[c].to_numpy() for c in ("key", "doc_id", "size"))
        group = np.cumsum(np.concatenate(([True], key[1:] != key[:-1]))) - 1
        crowded = (np.bincount(group) > CROWD)[group] | (key == leader[0] if leader else False)
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))[group]
        to, to_size = doc[first], size[first]
        if leader:
            own = key == leader[0]
            to, to_size = np.where(own, leader[1], to), np.where(own, leader[2], to_size)
        out = [pd.DataFrame({"key": key, "doc_id": doc, "size": size, "leader": to, "leader_size": to_size, "crowded": True})[crowded]]
        for step in range(1, CROWD):
            one, two = np.arange(len(key) - step), np.arange(step, len(key))
            fits = (key[one] == key[two]) & ~crowded[two] & (np.minimum(size[one], size[two]) * 100 >= np.maximum(size[one], size[two]) * PERCENT)
            one, two = one[fits], two[fits]
            out.append(pd.DataFrame({"key": key[two], "doc_id": doc[two], "size": size[two], "leader": doc[one], "leader_size": size[one], "crowded": False}))
        return pd.concat(out).drop_duplicates(["key", "doc_id", "leader"])

    held, leader = None, None  # the last key's rows while they may be few, or its first document
    for batch in batches:
        rows = batch.to_pandas()
        rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
        if not len(rows):
            continue
        last = rows.key.to_numpy() == rows.key.iloc[-1]
        going_on = leader is not None and leader[0] == rows.key.iloc[-1]
        ready = rows if going_on or last.sum() > CROWD else rows[~last]
        if len(ready):
            yield pa.RecordBatch.from_pandas(told(ready, leader), preserve_index=False)
        if len(ready) == len(rows):
            first = rows[last].iloc[0]
            leader, held = leader if going_on else (int(first.key), int(first.doc_id), int(first["size"])), None
        else:
            leader, held = None, rows[last]
    if held is not None:
        yield pa.RecordBatch.from_pandas(told(held, None), preserve_index=False)


def meetings(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """Documents that publish the same key, in pairs of ``doc_id`` and ``leader``; see ``_met``."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def published(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, sets = [], []
            for ids, texts in _portions(batch):
                found, text = shingles(texts)
                size, a, b = _set_keys(found, text, len(texts))
                ids = ids.to_numpy()
                sets.append(pd.DataFrame({"doc_id": ids, "size": size, "a": a, "b": b}))
                key, owner = keys(found, text, shared.value)
                parts.append(pd.DataFrame({"key": key.view(np.int64), "doc_id": ids[owner], "size": size[owner].astype(np.int32)}))
            if parts:  # of equal sets in this batch, the smallest document speaks for all
                first = pd.concat(sets).sort_values("doc_id").drop_duplicates(["size", "a", "b"]).doc_id
                rows = pd.concat(parts)
                rows = rows[rows.doc_id.isin(first)].drop_duplicates(["key", "doc_id"])
                yield pa.RecordBatch.from_pandas(rows.astype({"doc_id": "int64"}), preserve_index=False)

    rows = docs.mapInArrow(published, "key long, doc_id long, size int")
    ordered = rows.repartition("key").sortWithinPartitions("key", "doc_id")
    return ordered.mapInArrow(_met, MEETINGS)


def alike(one: str, other: str) -> bool:
    found, text = shingles([one.encode(), other.encode()])
    size = np.bincount(text, minlength=2)
    both = len(found) - len(np.unique(found))
    return bool(both * 100 >= (size.sum() - both) * PERCENT and both)


def _may_be_alike(a: str, b: str) -> Column:
    """Whether sizes and parity bits of two sets, in columns with these endings, allow enough common shingles."""
    differing = sum((F.bit_count(F.col(p + a).bitwiseXOR(F.col(p + b))) for p in PARITY), F.lit(0))
    both = F.col(f"size{a}") + F.col(f"size{b}")
    few = (differing * (100 + PERCENT) <= both * (100 - PERCENT)) & _sizes_fit(f"size{a}", f"size{b}")
    return few & _long_sets_fit(f"long_parity{a}", f"long_parity{b}", both)


def _sizes_fit(a: str, b: str) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * PERCENT


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ids fall on the same bits as ``ids``: all of them, and few others while these are few."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(ID_BITS)) + 1
    blocks = ids.select(slot("id").alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("block"))
    bits = np.zeros(ID_BITS // 8, np.uint8)
    for row in blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toLocalIterator():
        bits[(row.block - 1) * 4096 : row.block * 4096] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def listed(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy() - 1
        return pd.Series((shared.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return docs.where(listed(slot("doc_id")))


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are alike."""

    @F.arrow_udf("boolean")
    def are_alike(one: pa.Array, other: pa.Array) -> pa.Array:
        found = pa.array([alike(x.as_py(), y.as_py()) for x, y in zip(one, other, strict=True)], pa.bool_())
        release_memory()
        return found

    pairs = written(pairs)
    texts = _texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return written(pairs.join(side("a"), "a").join(side("b"), "b").where(are_alike("text_a", "text_b")).select("a", "b"))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest document that links reach."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where("doc_id is not null")
    summaries = written(docs.mapInArrow(_summaries, SUMMARY))
    sets = summaries.where("block is null").select("doc_id", "n_shingles", "set_a", "set_b")
    firsts = sets.where("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    bits = summaries.where("doc_id is not null").select("doc_id", *PARITY, "long_parity").dropDuplicates(["doc_id"])
    bits_of = lambda name: bits.select([F.col(c).alias(name if c == "doc_id" else f"{c}_{name}") for c in bits.columns])

    met = written(meetings(known, frequencies(summaries)))
    leaders = met.where((F.col("leader") < F.col("doc_id")) & _sizes_fit("size", "leader_size"))
    leaders = leaders.select(F.col("leader").alias("a"), F.col("doc_id").alias("b"), F.col("leader_size").alias("size_a"), F.col("size").alias("size_b"))
    leaders = leaders.distinct().join(bits_of("a"), "a").join(bits_of("b"), "b").where(_may_be_alike("_a", "_b"))
    links = verified(leaders.select("a", "b"), known)

    joined = met.where("crowded").select("key", "doc_id", "size").join(components(links), F.col("doc_id") == F.col("node"), "left")
    joined = joined.select("key", "doc_id", "size", F.coalesce("component", "doc_id").alias("component"))
    members = [F.count("*").alias("n"), *(F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"members_{i}") for i in (0, 1))]
    apart = joined.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), *members).where("low < high")
    apart = apart.groupBy("n", "members_0", "members_1").agg(F.min("key").alias("key"))  # equal groups need one key only
    apart = written(joined.join(apart, "key", "left_semi").join(bits, "doc_id"))
    one, other = (apart.select("key", *(F.col(c).alias(f"{c}_{n}") for c in apart.columns if c != "key")) for n in "ab")
    new = (F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("component_a") != F.col("component_b")) & _may_be_alike("_a", "_b")
    rest = one.withColumnRenamed("key", "key_a").join(other, (F.col("key_a") == F.col("key")) & new)
    rest = rest.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()
    groups = components(links.union(verified(rest, known)))

    named = sets.join(firsts, ["n_shingles", "set_a", "set_b"], "left").join(groups, F.col("first_id") == F.col("node"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copy_groups(read_table(spark, root, "documents"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The first document of each group of near copies, with all columns; documents without an id stay."""
    groups = near_copy_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)

"""Token ids of a corpus in compact files, and back.

Format: a table of blocks, one for each document in ascending order of ids, and
a table of token ids by rank.  A block holds the ranks of a document's tokens,
commonest first, in one to four bytes each (``data``, lowest byte first); two
bits for each token, four tokens to a byte, give its number of bytes less one
(``control``).  ``start`` counts the tokens of all documents before.

Tokens come from the tokenizers library.  It splits a text into letters, digits,
marks and white space before it looks for tokens; texts are cut at the splits
that ASCII characters settle, and each distinct chunk goes to the library once.
Texts with a special token go there whole.

Defined results: null and empty texts hold the end id alone; rows with equal ids
follow each other; an empty table gives empty files.
"""

from __future__ import annotations

import os
import uuid
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from scorebook.llm.chunks import ChunkCoder, binaries, buffers, in_order, portions
from scorebook.llm.storage import written
from scorebook.session import checkpoint_dir
from scorebook.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
#: Chunks that go to the library in one text.
JOINED = 1000

_LETTER, _DIGIT, _OTHER, _BLANK = 1, 2, 3, 4  # 0: not ASCII, or not the same everywhere
_KINDS = np.zeros(256, np.uint8)
_KINDS[:128] = [_LETTER if chr(i).isalpha() else _DIGIT if chr(i).isdigit() else _OTHER for i in range(128)]
_KINDS[[9, 10, 11, 12, 13, 32]] = _BLANK
_KINDS[28:32] = 0
_SIZES = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1  # control byte -> bytes of its four tokens


#: The character that stands for each byte in the vocabulary; a byte that no text holds stands for a space.
_PRINTED = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
_CHARACTERS = {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))} | {255: " "}
_CHARACTERS = "".join(_CHARACTERS.get(b, chr(b)) for b in range(256))


def kinds(data: np.ndarray) -> np.ndarray:
    """Whether bytes belong to letters, digits, other solid characters or blanks; 0 where ASCII and Latin do not tell."""
    kind = _KINDS[data]
    latin = (data >= 0xC3) & (data <= 0xC8)
    second = np.append(False, latin[:-1])
    kind[latin | second] = _LETTER
    signs = np.flatnonzero(second & ((data == 0x97) | (data == 0xB7)))  # the signs for times and divided by
    signs = signs[data[signs - 1] == 0xC3]
    kind[signs] = kind[signs - 1] = 0
    return kind


def splits(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each byte whether a token starts there in any case; ``texts`` holds the offsets of the texts."""
    kind = kinds(data)
    after = np.append(kind[1:], 0).astype(np.uint8)
    after[texts[1:][texts[1:] > 0] - 1] = 0
    before = np.append(0, kind[:-1]).astype(np.uint8)
    byte_before = np.append(0, data[:-1])
    solid, solid_before = (kind - 1) < 3, (before - 1) < 3  # 0 - 1 wraps around
    short_form = (byte_before == ord("'")) & (kind == _LETTER)  # 's, 've and others are tokens
    return (
        ((kind == _BLANK) & (((after - 1) < 3) | solid_before))  # a token takes along one space in front of it
        | (solid & (before == _BLANK) & (byte_before != ord(" ")))
        | (solid & solid_before & (kind != before) & ~short_form)
    )


class TextEncoder:
    """Ids of whole texts."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        vocabulary = self.library.get_vocab()
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)  # one character stands for each byte
        self.bytes_of[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.coder = ChunkCoder(self._chunks)
        self.plain = Tokenizer.from_file(path)  # for chunks that it need not split
        self.plain.pre_tokenizer = CharDelimiterSplit(" ")
        self.plain.model._resize_cache(0)

    def _joined(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for chunks that hold one word, number or run of marks each."""
        data, offsets = buffers(pc.binary_join_element_wise(chunks, b"", b"\xff"))
        cuts = [*offsets[:-1:JOINED].tolist(), len(data)]
        texts = [charmap_decode(data[a:b].tobytes(), "strict", _CHARACTERS)[0] for a, b in zip(cuts, cuts[1:])]
        ids = [np.array(e.ids, np.int32) for e in self.plain.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.int32), *ids])
        ends = np.searchsorted(np.cumsum(self.bytes_of[ids]), offsets[1:] - np.arange(1, len(offsets))) + 1
        return ids, np.diff(ends, prepend=0)

    def _chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = buffers(chunks)
        kind, first = kinds(data), offsets[:-1]
        spaced = first[(np.diff(offsets) > 1) & (data[first] == 32)]
        kind[spaced] = kind[spaced + 1]
        single = (np.maximum.reduceat(kind, first) == np.minimum.reduceat(kind, first)) & ((kind[first] - 1) < 3)
        rest = chunks.filter(pa.array(~single)).cast(pa.string()).to_pylist()
        rest = [e.ids for e in self.library.encode_batch_fast(rest, add_special_tokens=False)]
        others = np.array([i for ids in rest for i in ids], np.int32), np.array(list(map(len, rest)), np.int64)
        return in_order([self._joined(chunks.filter(pa.array(single))), others], np.argsort(~single, kind="stable"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts without nulls, and the offsets of the texts in them."""
        data, offsets = buffers(texts)
        cut = splits(data, offsets)
        for special in self.special:
            for i in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)):
                cut[offsets[i] : offsets[i + 1]] = False
        return self.coder.ids(data, offsets, cut)


@lru_cache(1)
def _encoder(path: str) -> TextEncoder:
    """One for each worker process, so that tasks go on with what earlier ones remember."""
    return TextEncoder(path)


def pack(ranks: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control and data bytes of the documents between ``offsets``; their ranks are under 2**32."""
    size = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    count = np.diff(offsets)
    controls = np.append(0, np.cumsum(-(-count // 4)))
    codes = np.zeros(4 * controls[-1], np.uint8)
    codes[np.repeat(4 * controls[:-1] - offsets[:-1], count) + np.arange(len(ranks))] = size - 1
    control = (codes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(1, dtype=np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    return binaries(control, controls), binaries(data, np.append(0, np.cumsum(size))[offsets])


def unpack(control: pa.Array, data: pa.Array, count: np.ndarray) -> np.ndarray:
    """The ranks of all documents again, one after another."""
    codes, controls = buffers(control)
    place = np.arange(4 * len(codes)) - np.repeat(4 * controls[:-1], 4 * np.diff(controls))
    size = _SIZES[codes].ravel()[place < np.repeat(count, 4 * np.diff(controls))]
    out = np.zeros((len(size), 4), np.uint8)
    out[np.arange(4) < size[:, None]] = buffers(data)[0]
    return out.view("<u4").ravel()


BLOCKS = "shard long, start long, doc_id long, n_tokens long, control binary, data binary"


def write(docs: DataFrame, vocabulary_path: str, path: str) -> None:
    """Encode every text and write ``path``/blocks and ``path``/ranks."""
    width = np.dtype("<u2" if Tokenizer.from_file(vocabulary_path).get_vocab_size() <= 1 << 16 else "<u4")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary_path)
        for part in (p for batch in batches for p in portions(batch)):
            ids, offsets = encoder.encode(part.column("text"))
            ids = np.insert(ids.astype(width), offsets[1:], END_ID)
            offsets = offsets + np.arange(len(offsets))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), binaries(ids, offsets * width.itemsize)], names=["doc_id", "ids"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(buffers(batch.column("ids"))[0].view(width), minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ids = written(texts.mapInArrow(encoded, "doc_id long, ids binary"))
    counts = ids.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranks = counts.select((F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"), "id")  # as many rows as the vocabulary
    ranks.write.parquet(f"{path}/ranks")
    rank_of = _lookup(docs.sparkSession, path, "id", "rank")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for part in (p for batch in batches for p in portions(batch, "ids")):
            ids, offsets = buffers(part.column("ids"))
            offsets //= width.itemsize
            places = [pa.array(np.full(len(part), shard)), pa.array(start + offsets[:-1]), part.column("doc_id"), pa.array(np.diff(offsets))]
            start += int(offsets[-1])
            yield pa.RecordBatch.from_arrays([*places, *pack(rank_of.value[ids.view(width)], offsets)], names=[c.split()[0] for c in BLOCKS.split(", ")])

    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(packed, BLOCKS).write.parquet(f"{path}/blocks")


def _lookup(spark: SparkSession, path: str, key: str, value: str):
    """A broadcast array from ``key`` to ``value`` of the rank table, which is as long as the vocabulary."""
    rows = spark.read.parquet(f"{path}/ranks").toPandas()
    table = np.zeros(int(rows[key].max()) + 1 if len(rows) else 1, np.uint32)
    table[rows[key]] = rows[value]
    return spark.sparkContext.broadcast(table)


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids``, little-endian unsigned 32-bit integers in one binary."""
    id_of = _lookup(spark, path, "rank", "id")
    blocks = spark.read.parquet(f"{path}/blocks")
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.join(F.broadcast(shards.select("shard", before.alias("before"))), "shard")  # one row for each file

    @F.arrow_udf("binary")
    def ids(control: pa.Array, data: pa.Array, count: pa.Array) -> pa.Array:
        blocks, out = pa.RecordBatch.from_arrays([control, data, count], names=["control", "data", "count"]), []
        for part in portions(blocks, "data"):
            n = part.column("count").to_numpy()
            found = id_of.value[unpack(part.column("control"), part.column("data"), n)]
            out.append(binaries(found.astype("<u4"), 4 * np.append(0, np.cumsum(n))))
        return pa.concat_arrays(out) if out else pa.array([], pa.binary())

    return blocks.select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", ids("control", "data", "n_tokens").alias("ids"))


def store_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token files of all documents, read them back and return each document's place and checksum.

    ``tokenizers`` is the folder of the vocabulary, by default ``TOKENIZER_DIR``.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens/{uuid.uuid4().hex}"
    write(read_table(spark, root, "documents"), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY), path)
    return read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

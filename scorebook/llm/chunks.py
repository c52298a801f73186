"""Token ids of many texts at once, put together from the ids of their chunks.

A chunk runs between two places where every tokenization has a boundary.  Arrow
finds the distinct chunks of a portion, each of them is encoded once and
remembered, and numpy gathers the ids of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebook.llm.storage import release_memory

#: Bytes of text that are handled at once; a longer text makes a portion of its own.
PORTION = 1 << 21
#: Chunks that a worker remembers before it drops the rarer ones, and the longest of them in bytes.
REMEMBERED, LONGEST_REMEMBERED = 500_000, 64


def portions(batch: pa.RecordBatch, column: str = "text", size: int = PORTION) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``size`` bytes in ``column``, where null becomes empty."""
    values = pc.fill_null(batch.column(column), "")
    batch = batch.set_column(batch.schema.get_field_index(column), column, values)
    at, ends = 0, np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False), dtype=np.int64)
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, end - at)
        at = end
    release_memory()


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values without nulls, one after another, and the offsets of the values."""
    wide = pa.types.is_large_binary(values.type) or pa.types.is_large_string(values.type)
    _, offsets, data = values.buffers()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binaries(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow array of the parts of ``data`` between byte ``offsets``, without a copy of it."""
    offsets = np.ascontiguousarray(offsets, np.int32)
    return pa.Array.from_buffers(kind or pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def gathered(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``pool[start : start + size]`` of all pairs, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


def in_order(found: list[tuple[np.ndarray, np.ndarray]], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and counts of several groups of chunks, put in order of the chunks' places."""
    ids, count = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(place)
    return gathered(ids, (np.cumsum(count) - count)[order], count[order]), count[order]


class ChunkCoder:
    """Remembers the ids of chunks that occur again.

    ``encode`` gets an array of distinct chunks; it returns all their ids, one
    after another, and their number for each chunk.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.known = pa.array([], pa.binary())
        self.pool, self.size, self.uses = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def ids(self, data: np.ndarray, texts: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids and their offsets by text.

        ``texts`` holds the offsets of the texts in ``data``; ``cut`` tells for
        each byte whether a chunk starts there.
        """
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        cut[texts[:-1][texts[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        coded = binaries(data, np.append(starts, len(data))).dictionary_encode()
        place = pc.index_in(coded.dictionary, self.known)
        new = coded.dictionary.filter(place.is_null())
        place = place.to_numpy(zero_copy_only=False)
        place = np.where(np.isnan(place), len(self.known) + np.cumsum(np.isnan(place)) - 1, place).astype(np.int64)
        if len(new):
            ids, size = self.encode(new)
            self.known = pa.concat_arrays([self.known, new])
            self.pool, self.size = np.concatenate([self.pool, ids]), np.concatenate([self.size, size])
        which, first = place[coded.indices.to_numpy()], np.cumsum(self.size) - self.size
        ids, ends = gathered(self.pool, first[which], self.size[which]), np.append(0, np.cumsum(self.size[which]))
        self.uses = np.append(self.uses, np.zeros(len(self.size) - len(self.uses), np.int64)) + np.bincount(which, minlength=len(self.size))
        self._forget(first)
        return ids, ends[np.searchsorted(starts, texts)]

    def _forget(self, first: np.ndarray) -> None:
        """Drop long chunks and, where too many are left, those that came least, down to half of them."""
        keep = pc.binary_length(self.known).to_numpy() <= LONGEST_REMEMBERED
        if keep.sum() > REMEMBERED:
            keep[np.argsort(self.uses)[: -REMEMBERED // 2]] = False
            self.uses //= 2
        if not keep.all():
            self.pool = gathered(self.pool, first[keep], self.size[keep])
            self.known, self.size, self.uses = self.known.filter(pa.array(keep)), self.size[keep], self.uses[keep]

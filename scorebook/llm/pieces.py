"""Encode texts into SentencePiece ids and decode them again, in bounded memory.

A Viterbi pass keeps, for every end position, the last piece of the only valid
segmentation up to there, which looks back one longest piece at most.  As soon
as the paths back from all positions inside that window meet in one boundary,
everything before it is final, leaves the window and is sent out.

The models are byte-pair models: a segmentation is valid if merging any two
neighbours from scratch, best pair first, gives these two pieces again.

Texts are cut where no piece of the model joins the characters on both sides, so
all paths meet there; each distinct chunk is encoded once and remembered.  Short
chunks of known characters make the pass abreast, one position of all of them at
a time in numpy; a chunk is then shorter than the window.  All others stream.

Defined results: null and empty texts have no ids; characters that the model
does not know become their UTF-8 bytes; a decoded text equals its original,
except that the character U+2581, which stands for the space, comes back as one.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.chunks import ChunkCoder, buffers, gathered, in_order, portions
from scorebook.sources.tables import read_table

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
#: Characters of the longest chunk that goes abreast with others, and how many chunks do.
SHORT, ABREAST = 24, 1 << 14

_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.append(np.uint64(1), np.full(SHORT, _BASE)), dtype=np.uint64)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Vocabulary:
    """Pieces with their ids and merge scores, and the ids of single bytes."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        self.ids = {model.id_to_piece(i): i for i in ids if not special(i)}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        sizes: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 1:
                sizes.setdefault(piece[-2:], set()).add(len(piece))
        self.sizes = {ending: sorted(lengths, reverse=True) for ending, lengths in sizes.items()}
        texts = [b""] * len(ids)
        for piece, i in self.ids.items():
            texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            texts[i] = bytes([byte])
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.sizes_in_bytes = np.array(list(map(len, texts)))
        self.starts = np.cumsum(self.sizes_in_bytes) - self.sizes_in_bytes
        self.parts = self._parting(texts)
        self._index()

    def _parting(self, texts: list[bytes]) -> np.ndarray:
        """For each two bytes whether no piece joins them, so that a chunk may start between them."""
        parts = np.ones((256, 256), bool)
        for text in texts:
            parts[list(text[:-1]), list(text[1:])] = False
        parts[:, 0x80:0xC0] = False  # inside a character
        parts[SPACE.encode()[-1]] = parts[:, SPACE.encode()[0]] = False  # may be a space in disguise
        return parts

    def _index(self) -> None:
        """Fingerprints of all pieces in order, with the piece and its characters."""
        pieces = [(int((_codes(p) * _POWERS[: len(p)][::-1]).sum(dtype=np.uint64)), i, len(p)) for p, i in self.ids.items() if len(p) <= SHORT]
        prints, self.found_ids, self.found_sizes = (np.array(c, t) for c, t in zip(zip(*sorted(pieces)), (np.uint64, np.int64, np.int64)))
        self.prints = prints
        self.likely = np.zeros(1 << 20, bool)
        self.likely[prints >> np.uint64(44)] = True
        self.length = np.zeros(len(self.sizes_in_bytes), np.int64)
        self.length[self.found_ids] = self.found_sizes
        self.characters = np.zeros(0x110000, bool)
        self.characters[[ord(p) for p in self.ids if len(p) == 1]] = True
        self.text_of = {i: p for p, i in self.ids.items()}


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.coder = ChunkCoder(self._chunks)
        self.follows = lru_cache(1 << 17)(self._follows)
        self.pairs, self.stable = np.zeros(0, np.int64), np.zeros(0, bool)

    def merged(self, text: str) -> list[str]:
        """Join neighbours, best score and then leftmost first, until no join is a piece."""
        parts, score = list(text), self.vocabulary.scores.get
        joins = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while joins and (best := max(joins)) > -np.inf:
            i = joins.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joins[i]
            if i:
                joins[i - 1] = score(parts[i - 1] + parts[i], -np.inf)
            if i < len(joins):
                joins[i] = score(parts[i] + parts[i + 1], -np.inf)
        return parts

    def _follows(self, last: str, piece: str) -> bool:
        return self.merged(last + piece) == ([last, piece] if last else [piece])

    def stream(self, characters: Iterable[str]) -> Iterator[str]:
        """The pieces of a text given in portions of any size, each as soon as it is final."""
        known, sizes, longest, follows = self.vocabulary.ids, self.vocabulary.sizes, self.vocabulary.longest, self.follows
        window, last = "", [""]  # last[i]: the last piece of the segmentation that ends at i
        committed = ""
        for portion in characters:
            for character in portion:
                window += character
                end = len(window)
                for size in sizes.get(window[-2:], ()):
                    piece = window[end - size :] if size <= end else ""
                    if piece in known and follows(last[end - size] or committed, piece):
                        break
                else:
                    piece = character
                last.append(piece)
                if end >= 4 * longest:
                    boundary = self._meeting(last, end - longest + 1)
                    if boundary:
                        pieces = self._path(last, boundary)
                        yield from pieces
                        committed, window, last = pieces[-1], window[boundary:], ["", *last[boundary + 1 :]]
        yield from self._path(last, len(window))

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        pieces = []
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    @staticmethod
    def _meeting(last: list[str], first: int) -> int:
        """The rightmost boundary that the paths from ``first`` and all later positions share."""
        ends = set(range(first, len(last)))
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - len(last[end]))
        return ends.pop()

    def _stable(self, last: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """``follows`` for arrays of ids, with -1 for no last piece; remembers the pairs that it has seen."""
        key = (last + 1) * len(self.vocabulary.length) + piece
        at = np.searchsorted(self.pairs, key)
        new = np.unique(key[self.pairs[np.minimum(at, len(self.pairs) - 1)] != key]) if len(self.pairs) else np.unique(key)
        if len(new):
            text = self.vocabulary.text_of
            before, after = np.divmod(new, len(self.vocabulary.length))
            stable = [self._follows(text[b - 1] if b else "", text[a]) for b, a in zip(before.tolist(), after.tolist())]
            if len(self.pairs) > 1 << 22:
                self.pairs, self.stable = self.pairs[:0], self.stable[:0]
                return self._stable(last, piece)
            where = np.searchsorted(self.pairs, new)
            self.pairs, self.stable = np.insert(self.pairs, where, new), np.insert(self.stable, where, stable)
            at = np.searchsorted(self.pairs, key)
        return self.stable[at]

    def abreast(self, characters: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of chunks of these lengths, one after another, and their number for each; all characters are known."""
        known = self.vocabulary
        codes = np.zeros((len(length), length.max()), np.uint64)
        codes[np.arange(codes.shape[1]) < length[:, None]] = characters
        prints = np.zeros((len(length), codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            prints[:, i + 1] = prints[:, i] * _BASE + codes[:, i]
        found = []
        for size in range(1, min(known.longest, codes.shape[1]) + 1):
            part = prints[:, size:] - prints[:, :-size] * _POWERS[size]
            chunk, start = np.nonzero(known.likely[part >> np.uint64(44)] & (np.arange(size, codes.shape[1] + 1) <= length[:, None]))
            part = part[chunk, start]
            at = np.minimum(np.searchsorted(known.prints, part), len(known.prints) - 1)
            same = (known.prints[at] == part) & (known.found_sizes[at] == size)
            found.append(np.stack([start[same] + size, chunk[same], start[same], known.found_ids[at[same]]]))
        found = np.concatenate(found, 1)
        found = found[:, np.argsort(found[0], kind="stable")]  # longer pieces behind shorter ones
        last = np.full(prints.shape, -1)
        ends = np.searchsorted(found[0], np.arange(1, codes.shape[1] + 2))
        for first, behind in zip(ends, ends[1:]):
            end, chunk, start, piece = found[:, first:behind]
            fits = (end - start == 1) | self._stable(last[chunk, start], piece)
            last[chunk[fits], end[fits]] = piece[fits]
        out, count, place = np.zeros(codes.shape, np.int32), np.zeros(len(length), np.int64), length.copy()
        while (going := np.flatnonzero(place)).size:  # back from the ends
            piece = last[going, place[going]]
            count[going] += 1
            out[going, -count[going]] = piece
            place[going] -= known.length[piece]
        return out[np.arange(-codes.shape[1], 0) >= -count[:, None]], count

    def _chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self.vocabulary.ids
        length = pc.utf8_length(chunks.cast(pa.string())).to_numpy().astype(np.int64)
        characters = _codes(buffers(chunks)[0].tobytes().decode().replace(" ", SPACE))
        starts = np.cumsum(length) - length
        short = (length <= SHORT) & np.logical_and.reduceat(self.vocabulary.characters[characters], starts)
        order, found = np.flatnonzero(short), []
        order = order[np.argsort(length[order], kind="stable")]
        for some in (order[at : at + ABREAST] for at in range(0, len(order), ABREAST)):
            found.append(self.abreast(gathered(characters, starts[some], length[some]), length[some]))
        for text in chunks.filter(pa.array(~short)).cast(pa.string()).to_pylist():
            out: list[int] = []
            for piece in self.stream([text.replace(" ", SPACE)]):
                out += [ids[piece]] if piece in ids else [self.vocabulary.byte_ids[b] for b in piece.encode()]
            found.append((np.array(out, np.int32), np.array([len(out)])))
        return in_order(found, np.concatenate([order, np.flatnonzero(~short)]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that start with the model's own space, and the offsets of the texts in them."""
        data, offsets = buffers(texts)
        return self.coder.ids(data, offsets, self.vocabulary.parts[np.append(0, data[:-1]), data] if len(data) else data)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of texts, with the model's own space, and the offsets of the texts in them."""
        size = self.vocabulary.sizes_in_bytes[ids]
        return gathered(self.vocabulary.bytes, self.vocabulary.starts[ids], size), np.append(0, np.cumsum(size))[offsets]


def with_space(texts: pa.Array) -> pa.Array:
    """The space that the model puts in front of every text but an empty one."""
    return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise("", texts, " "))


_vocabulary = lru_cache(1)(Vocabulary)


@lru_cache(1)
def _encoder(model_path: str) -> Encoder:
    """One for each worker process, so that tasks go on with what earlier ones remember."""
    return Encoder(_vocabulary(model_path))


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids``, and whether the ids decode to the text again."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path)
        for part in (p for batch in batches for p in portions(batch)):
            texts = with_space(part.column("text"))
            ids, offsets = encoder.encode(texts)
            (data, ends), (back, back_ends) = buffers(texts), encoder.decode(ids, offsets)
            exact = np.diff(ends) == np.diff(back_ends)
            if not exact.all() or not np.array_equal(data, back):
                pairs = zip(ends, ends[1:], back_ends, back_ends[1:])
                exact = np.array([np.array_equal(data[a:b], back[c:d]) for a, b, c, d in pairs], bool)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets)), lists, pa.array(exact)], names=["doc_id", "n_tokens", "ids", "exact"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens long, ids array<int>, exact boolean")


def encode_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Ids of every document; ``tokenizers`` is the folder of the model, by default ``TOKENIZER_DIR``."""
    return encoded(read_table(spark, root, "documents"), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL))

"""Hashed character n-grams of words, computed for whole texts with array operations."""

from __future__ import annotations

import numpy as np

BUCKETS = 1 << 18
#: Characters handled at a time, which bounds the memory for a very long text.
_SLICE = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def word_ngrams(text: str | None, shortest: int = 3, longest: int = 6) -> np.ndarray:
    """Distinct bucket numbers of all n-grams inside words.

    A word is a run of ASCII letters and non-ASCII characters in lower case,
    with one boundary mark on each side that counts as a character.
    """
    text = f" {(text or '').lower()} "
    parts = [
        np.unique(_slice_ngrams(text[i : i + _SLICE + longest - 1], shortest, longest)) for i in range(0, len(text), _SLICE)
    ]
    return parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))


def _slice_ngrams(text: str, shortest: int, longest: int) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    letter = (codes >= 97) & (codes <= 122) | (codes >= 128)
    codes[~letter] = 0
    hashes, inside, found = codes, np.ones(len(codes), bool), [np.zeros(0, np.int32)]
    for n in range(2, longest + 1):
        starts = len(codes) - n + 1
        if starts <= 0:
            break
        hashes = hashes[:starts] * _MULTIPLIER + codes[n - 1 :] + np.uint64(n)
        inside = inside[:starts] & letter[n - 2 : n - 2 + starts] if n > 2 else inside[:starts]
        if n >= shortest:
            mixed = hashes[inside]
            mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIXER
            found.append((mixed >> np.uint64(46)).astype(np.int32))  # 18 bits: BUCKETS
    return np.concatenate(found)

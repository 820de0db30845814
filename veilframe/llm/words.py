"""Words and word n-grams of whole Arrow columns as 64-bit fingerprints, without a Python loop over words.

A word is a longest run of bytes other than ASCII white space.  Fingerprints
are multilinear hashes over 64-bit integers, so unequal n-grams share one with
a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20
SMALL_SLICE_BYTES = 1 << 18  # where much else is in memory: hashing takes some 40 bytes for each byte of a slice

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            steps = np.full(size, self.base, dtype=np.uint64), np.full(size, self.inverse, dtype=np.uint64)
            for s in steps:
                s[0] = 1
            self.up, self.down = (np.multiply.accumulate(s) for s in steps)
        return self.up[:n], self.down[:n]

    def sums(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Polynomial hash of values[start:end] for each pair of positions."""
        up, down = self.upto(len(values) + 1)
        total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[:-1], out=total[1:])
        return (total[end] - total[start]) * down[start]


_BYTES, _WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


@dataclass
class Words:
    """Words of consecutive texts: fingerprint, byte range in ``data``, and the first word of each text."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (of the first word) and fingerprints of all n-grams that lie within one text."""
        m = len(self.hashes) - n + 1
        if m <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        at = np.flatnonzero(text[:m] == text[n - 1 :])
        return at, mix(_WORDS.sums(self.hashes, at, at + n))

    def whole(self) -> np.ndarray:
        """Fingerprint of each text's whole word sequence."""
        return mix(_WORDS.sums(self.hashes, self.first[:-1], self.first[1:]))


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; a null text is empty."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def words_of(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words of every text; ``fold_case`` turns A-Z into a-z first."""
    data, offsets = string_buffers(texts)
    return runs(FOLD[data] if fold_case else data, offsets, _IN_WORD)


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Longest runs of bytes that the table ``inside`` marks, within texts that begin at ``offsets``."""
    within = inside[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= ~within[:-1]
    after[:-1] |= ~within[1:]
    start, end = np.flatnonzero(within & before), np.flatnonzero(within & after) + 1
    hashes = mix(_BYTES.sums(data.astype(np.uint64) + np.uint64(1), start, end) + (end - start).astype(np.uint64))
    return Words(hashes, start, end, np.searchsorted(start, offsets), data, offsets)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of texts of about ``most`` bytes (one longer text stays whole), with their first index."""
    _, offsets = string_buffers(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def column(table: pa.Table | pa.RecordBatch, name: str) -> pa.Array:
    """A column as one contiguous array."""
    found = table.column(name)
    return found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found

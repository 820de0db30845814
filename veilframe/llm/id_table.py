"""A compact memory of the token ids of words, by 64-bit fingerprint."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class IdTable:
    """Ids of words seen so far, about 40 bytes a word; it starts anew beyond ``most`` words."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], most: int = 600_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.begin = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32)
        self.size, self.ids = np.zeros(0, dtype=np.int32), np.zeros(0, dtype="<u4")

    def find(self, hashes: np.ndarray, word: Callable[[np.ndarray], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` those of each word begin, and how many there are; ``word`` gives the words at some positions."""
        if len(self.hashes) + len(hashes) > self.most:
            self._clear()
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        new = np.flatnonzero(~known)
        if len(new):
            new = new[np.argsort(hashes[new])]
            found = self.encode(word(new))
            size = np.array([len(x) for x in found], dtype=np.int32)
            begin = (len(self.ids) + np.cumsum(size) - size).astype(np.int32)
            self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], dtype="<u4")])
            self.begin, self.size, self.hashes = (np.insert(old, at[new], fresh) for old, fresh in ((self.begin, begin), (self.size, size), (self.hashes, hashes[new])))
            at = np.searchsorted(self.hashes, hashes)
        return self.begin[at], self.size[at]

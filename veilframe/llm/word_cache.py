"""A bounded memory of what recent words encode to."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable


class WordCache(dict):
    """Results of ``encode`` (a list of words to a list of results) by word.

    ``learn`` encodes the words not yet known, in one call; it is best given
    many texts' words at a time.  When there would be more than ``most`` words,
    those that only one call has asked for go.
    """

    def __init__(self, encode: Callable[[list], Iterable], most: int = 300_000):
        super().__init__()
        self.encode, self.most = encode, most
        self.again: set[Hashable] = set()

    def learn(self, words: Iterable[Hashable]) -> None:
        words = set(words)
        new = [w for w in words if w not in self]
        if len(self) + len(new) > self.most:
            if len(self.again) > self.most // 2:
                self.again = self.again & words
            for w in [w for w in self if w not in self.again and w not in words]:
                del self[w]
        self.again |= words.difference(new)
        self.update(zip(new, self.encode(new), strict=True))

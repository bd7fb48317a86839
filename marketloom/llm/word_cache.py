"""Token ids of whole texts from the ids of their distinct words.

A tokenizer that drops or forces a cut at white space gives the same ids word
by word, so each distinct word is encoded once and a text is put together from
the remembered ids. The memory is bounded: when it is full it starts anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np


class WordIds:
    """Remembers the ids of words; ``encode`` takes new words and returns one id list for each."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 1_000_000):
        self.encode = encode
        self.most = most
        self._reset()

    def _reset(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.int32)
        self.starts = np.zeros(1 << 16, dtype=np.int64)
        self.used = 0

    def _learn(self, words: Iterable[str]) -> None:
        new = [w for w in words if w not in self.places]
        if not new:
            return
        ids, sizes = self.encode(new)
        known = len(self.places)
        self.ids = _room(self.ids, self.used + len(ids))
        self.starts = _room(self.starts, known + len(new) + 1)
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts[known + 1 : known + len(new) + 1] = self.used + np.cumsum(sizes)
        self.used += len(ids)
        self.places.update(zip(new, range(known, known + len(new)), strict=True))

    def of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many ids each word has."""
        if not words:
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        if len(self.places) > self.most:
            self._reset()
        self._learn(set(words))
        at = np.fromiter(map(self.places.__getitem__, words), dtype=np.int64, count=len(words))
        first = self.starts[at]
        sizes = self.starts[at + 1] - first
        ends = np.cumsum(sizes)
        gather = np.arange(ends[-1]) + np.repeat(first - (ends - sizes), sizes)
        return self.ids[gather], sizes


def _room(array: np.ndarray, size: int) -> np.ndarray:
    """``array`` itself or a longer copy with space for ``size`` values."""
    if size <= len(array):
        return array
    out = np.zeros(max(size, 2 * len(array)), dtype=array.dtype)
    out[: len(array)] = array
    return out

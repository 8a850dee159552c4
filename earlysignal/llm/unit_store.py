"""Memory of what has been computed for short text units, by their hashes.

A Python worker meets the same units, mostly words, in slice after slice; it
computes their tokens or lattices once and keeps them in flat arrays.
"""

from __future__ import annotations

import numpy as np


class Growing:
    """An array with cheap appends."""

    def __init__(self, kind: type) -> None:
        self._room, self.size = np.zeros(1024, kind), 0

    def append(self, values: np.ndarray) -> None:
        if self.size + len(values) > len(self._room):
            room = np.zeros(2 * (self.size + len(values)), self._room.dtype)
            room[: self.size] = self._room[: self.size]
            self._room = room
        self._room[self.size : self.size + len(values)] = values
        self.size += len(values)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self._room[at]


class UnitNumbers:
    """Numbers hashes from 0 in the order of their arrival."""

    def __init__(self) -> None:
        self._hashes, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._hashes)

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all hashes, and an index in ``hashes`` for each number that is new, in order."""
        order = np.argsort(hashes)
        ranked = hashes[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        distinct = ranked[new]
        place = np.searchsorted(self._hashes, distinct)
        lacks = place == len(self._hashes)
        lacks[~lacks] = self._hashes[place[~lacks]] != distinct[~lacks]
        numbers = np.empty(len(distinct), np.int64)
        numbers[~lacks] = self._numbers[place[~lacks]]
        numbers[lacks] = len(self._hashes) + np.arange(lacks.sum())
        self._hashes = np.insert(self._hashes, place[lacks], distinct[lacks])
        self._numbers = np.insert(self._numbers, place[lacks], numbers[lacks])
        out = np.empty(len(hashes), np.int64)
        out[order] = numbers[np.cumsum(new) - 1]
        return out, order[new][lacks]

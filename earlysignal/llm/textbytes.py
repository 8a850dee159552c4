"""Vectorised reading of UTF-8 text columns inside Arrow batches.

Operators that look at every word of every document work on the column's raw
bytes with numpy. ``slices`` cuts a batch into runs of whole documents of a few
megabytes, so a task's memory does not grow with the batch or the partition.
A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields ``(first row, end row, bytes, offsets)`` for runs of whole texts; null reads as empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    _, ends, values = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and document numbers of the maximal runs of true bytes; a run ends with its document."""
    now = np.append(inside, False)
    before = np.append(False, inside)
    edge = np.zeros(len(now), bool)
    edge[offsets] = True
    starts = np.flatnonzero(now & (~before | edge))
    ends = np.flatnonzero(before & (~now | edge))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and document numbers of all words."""
    return runs(~SPACE[data], offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of disjoint ascending spans: each byte is weighted by a random number of its place."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    first = int(starts[0])
    steps = np.diff(np.append(starts, ends[-1]))
    place = np.arange(ends[-1] - first) - np.repeat(starts - first, steps)
    weights = mix(np.arange(1, int(steps.max()) + 1, dtype=np.uint64) * _GOLDEN)
    terms = weights[place] * (data[first : ends[-1]].astype(np.uint64) + np.uint64(1))
    terms[place >= np.repeat(ends - starts, steps)] = 0
    return mix(np.add.reduceat(terms, starts - first) + (ends - starts).astype(np.uint64) * _GOLDEN)


def shingle_hashes(hashes: np.ndarray, doc: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and document numbers of all runs of ``width`` words; a shorter document has one run of all its words."""
    n = len(hashes)
    if n == 0:
        return hashes, doc
    total = np.zeros(n, np.uint64)
    weights = mix(np.arange(1, width + 1, dtype=np.uint64) * _GOLDEN) | np.uint64(1)
    for k in range(min(width, n)):
        total[: n - k] += np.where(doc[k:] == doc[: n - k], hashes[k:] * weights[k], np.uint64(0))
    whole = np.zeros(n, bool)
    whole[: max(0, n - width + 1)] = doc[width - 1 :] == doc[: max(0, n - width + 1)]
    first = np.append(True, doc[1:] != doc[:-1])
    counts = np.bincount(doc)
    keep = whole | (first & (counts[doc] < width))
    return mix(total[keep]), doc[keep]


def first_of_each(doc: np.ndarray) -> np.ndarray:
    """Indices at which a new document number begins in an ascending array."""
    return np.flatnonzero(np.append(True, doc[1:] != doc[:-1])) if len(doc) else np.zeros(0, np.int64)

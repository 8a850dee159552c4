"""Periodic runs: stretches of text that repeat the same words over and over.

Words arrive in order. For every power of two, each completed block of that many words is a catcher: when the last words
to arrive equal the block again, between two and four block lengths after it, they may close a square, a stretch followed
by its own copy. Neighbouring catches at one distance are one run, whose ends are then found by comparing stretches by
their hashes. All documents of a slice are read as one row of words, with a word between them that occurs nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.llm.textbytes import mix, slices, span_hashes, words

#: A run holds its period at least so many times, and has at least so many words.
MIN_REPEATS, MIN_WORDS = 4, 6

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_PRIMES = np.array([[2_147_483_647], [2_147_483_629]], np.uint64)
_BASES = (1_103_515_245, 1_664_525_913)


class _Stretches:
    """Compares stretches of a row of words by sums of two hashes; memory is in proportion to the row."""

    def __init__(self, row: np.ndarray) -> None:
        n = len(row)
        self.powers = np.ones((2, n + 1), np.uint64)
        done = 1
        while done <= n:
            part = self.powers[:, : min(done, n + 1 - done)]
            step = np.array([[pow(b, done, int(p))] for b, p in zip(_BASES, _PRIMES[:, 0])], np.uint64)
            self.powers[:, done : done + part.shape[1]] = part * step % _PRIMES
            done *= 2
        self.sums = np.zeros((2, n + 1), np.uint64)
        np.cumsum(np.stack([row >> np.uint64(33), row & np.uint64(0x7FFFFFFE)]) % _PRIMES * self.powers[:, :n] % _PRIMES, axis=1, out=self.sums[:, 1:])
        self.sums %= _PRIMES

    def equal(self, start: np.ndarray, end: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Whether the words from ``start`` to ``end`` recur ``shift`` words later."""
        here = (self.sums[:, end] + _PRIMES - self.sums[:, start]) % _PRIMES
        there = (self.sums[:, end + shift] + _PRIMES - self.sums[:, start + shift]) % _PRIMES
        return (here * self.powers[:, shift] % _PRIMES == there).all(axis=0)


def _catches(row: np.ndarray, longest: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts of blocks and distances at which they and their next neighbours recur, once for each run of them."""
    names, block = row, 1
    while repeats * max(1, 2 * block - (block == 1)) <= longest:
        for low, high in [(1, 2), (2, 4)] if block == 1 else [(2 * block, 4 * block)]:
            # A run of this many repeats holds so many neighbouring blocks that recur one period later.
            chain = max(1, (repeats - 1) * low // block - (block > 1))
            # Places past the end hold a word of their own, so blocks near the end can meet every distance.
            ahead = np.append(names[low:], np.zeros(high, np.uint64))
            same = sliding_window_view(ahead, high - low)[: len(names) : block] == names[::block, None]
            begins = same.copy()
            begins[1:] &= ~same[:-1]
            for k in range(1, chain):
                begins[: len(same) - k] &= same[k:]
                begins[max(0, len(same) - k) :] = False
            at, distance = np.nonzero(begins)
            yield at * block, distance + low
        if len(names) <= block:
            return
        names = mix(names[:-block] * np.uint64(0x9E3779B97F4A7C15) + mix(names[block:]))
        block *= 2


def find_runs(row: np.ndarray, longest: int, repeats: int = MIN_REPEATS, least: int = MIN_WORDS) -> np.ndarray:
    """All runs in a row of word hashes as ``(start, length, period)``, ascending; ``longest`` is the length of the longest document."""
    found, stretches = [np.zeros((0, 3), np.int64)], None
    for start, period in _catches(row, longest, repeats):
        if not len(start):
            continue
        stretches = stretches or _Stretches(row)
        low, high = start.copy(), start.copy()
        step = 1 << max(0, longest.bit_length() - 1)
        while step:
            fits = np.flatnonzero(high + step + period <= len(row))
            fits = fits[stretches.equal(high[fits], high[fits] + step, period[fits])]
            high[fits] += step
            fits = np.flatnonzero(low >= step)
            fits = fits[stretches.equal(low[fits] - step, low[fits], period[fits])]
            low[fits] -= step
            step //= 2
        length = high + period - low
        keep = length >= np.maximum(least, repeats * period)
        found.append(np.stack([low, length, period], axis=1)[keep])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a run's period give the same stretch again.
    first = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    return runs[first]


def _join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, doc: np.ndarray, n: int) -> pa.Array:
    """Texts of the given words with one space between them."""
    sizes = ends - starts + 1
    stops = np.cumsum(sizes)
    at = np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - (stops - sizes), sizes)
    joined = np.append(data, np.uint8(0x20))[at]
    joined[stops - 1] = 0x20
    last = np.append(doc[1:] != doc[:-1], True)[: len(doc)]
    inside = np.ones(len(joined), bool)
    inside[stops[last] - 1] = False
    offsets = np.append(0, np.cumsum(np.bincount(doc, weights=sizes - last, minlength=n).astype(np.int64)))
    return pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(joined[inside]))


def _search(data: np.ndarray, offsets: np.ndarray, repeats: int, least: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text of a slice, and the texts without the repeats."""
    n = len(offsets) - 1
    starts, ends, doc = words(data, offsets)
    counts = np.bincount(doc, minlength=n)
    first = np.append(0, np.cumsum(counts))
    # Word i of the slice stands at place i + its document's number, after the boundary word of the document before.
    row = mix(np.arange(1, len(starts) + n + 1, dtype=np.uint64))
    row[np.arange(len(starts)) + doc] = span_hashes(data, starts, ends)
    found = find_runs(row, int(counts.max(initial=0)), repeats, least)
    own = np.searchsorted(first + np.arange(n + 1), found[:, 0], "right") - 1
    at = found[:, 0] - own
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, at + found[:, 2], 1)
    np.add.at(edges, at + found[:, 1], -1)
    kept = np.cumsum(edges)[:-1] == 0
    parts = pa.StructArray.from_arrays([pa.array(at - first[own]), pa.array(found[:, 1]), pa.array(found[:, 2])], fields=list(_RUN))
    runs = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(own, minlength=n))).astype(np.int32)), parts)
    return runs, _join_words(data, starts[kept], ends[kept], doc[kept], n)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", repeats: int = MIN_REPEATS, least: int = MIN_WORDS) -> DataFrame:
    """Finds all periodic runs of every whole text: ``(key, runs, collapsed)``.

    ``runs`` has ``start`` (number of the first word, from 0), ``length`` and smallest ``period`` in words, ascending. A run
    cannot be extended on either side, holds its period ``repeats`` times (2 or more) and has ``least`` words. ``collapsed`` has
    the words that no run repeats, joined by single spaces: of each run the first period stays, unless another run repeats it.
    Null and blank texts have no runs and an empty ``collapsed``. Rows are read one by one, so repeated rows and null keys stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column("text")):
                runs, collapsed = _search(data, offsets, repeats, least)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(lo, hi - lo), runs, collapsed.cast(pa.string())], ["id", "runs", "collapsed"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"`{key}` {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")

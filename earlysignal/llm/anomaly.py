"""Quality rules with an isolation forest over their statistics.

Rules count words, symbols, repeated lines and repeated word triples of whole
texts. An isolation forest splits these statistics at random; texts that few
splits isolate are anomalous. Labelled rows set the score above which a text is
dropped, so that almost no text labelled good is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from earlysignal.llm.sampling import bounded_sample, held_out, stored
from earlysignal.llm.textbytes import mix, runs, slices, span_hashes, words

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_bare_words", "n_marks"]
TREES, TREE_ROWS = 128, 256
#: Share of the texts labelled good that the threshold may drop.
GOOD_LOSS = 0.01

_SYMBOL, _UPPER, _LETTER, _MARK = (np.zeros(256, bool) for _ in range(4))
_SYMBOL[[*b"#*$%&|<>"]] = True
_UPPER[[*range(ord("A"), ord("Z") + 1)]] = True
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_MARK[[*b"!?#*$%&|<>"]] = True


def _repeats(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the entries whose key occurs twice or more in their document, and those after its first."""
    tagged = mix(keys + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(tagged, kind="stable")
    same = tagged[order][1:] == tagged[order][:-1]
    again, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return shared, again


def _count(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The statistics of a slice, a row for each text, in the order of ``COUNTS``."""
    n = len(offsets) - 1
    out = np.zeros((n, len(COUNTS)), np.int64)
    starts, ends, doc = words(data, offsets)
    if not len(starts):
        return out

    def by_text(flags: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(flags))
        return total[offsets[1:]] - total[offsets[:-1]]

    solid = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    letters = np.append(0, np.cumsum(_LETTER[data]))
    out[:, 0] = np.bincount(doc, minlength=n)
    out[:, 1] = np.bincount(doc, weights=solid[ends] - solid[starts], minlength=n)
    out[:, 2] = by_text(_SYMBOL[data])
    out[:, 5] = by_text(_UPPER[data])
    out[:, 6] = np.bincount(doc, weights=letters[ends] == letters[starts], minlength=n)
    out[:, 7] = by_text(_MARK[data])

    first, last, own = runs(data != 0x0A, offsets)
    filled = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    lines = span_hashes(data, first, last)[filled]
    _, again = _repeats(lines, own[filled])
    out[:, 3] = np.bincount(own[filled], weights=again, minlength=n)

    hashes = span_hashes(data, starts, ends)
    if len(hashes) > 2:
        triples = mix(hashes[:-2]) + mix(hashes[1:-1] * np.uint64(3)) * np.uint64(5) + mix(hashes[2:] * np.uint64(7)) * np.uint64(11)
        at = np.flatnonzero(doc[2:] == doc[:-2])
        shared = np.zeros(len(hashes), bool)
        shared[at] = _repeats(triples[at], doc[at])[0]
        covered = shared.copy()
        covered[1:] |= shared[:-1]
        covered[2:] |= shared[:-2]
        out[:, 4] = np.bincount(doc, weights=covered, minlength=n)
    return out


def rule_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts over whole texts: ``(key, *COUNTS)``; null reads as empty.

    ``word_chars`` are code points in words, ``n_dup_lines`` lines with a word that equal
    an earlier line, ``n_repeat_words`` words in runs of three that occur at least twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column("text")):
                counts = _count(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(lo, hi - lo), *map(pa.array, np.ascontiguousarray(counts.T))], ["id", *COUNTS])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, f"`{key}` long, " + ", ".join(f"{c} long" for c in COUNTS))


def _shares(counts: np.ndarray) -> np.ndarray:
    """What the forest splits on: sizes by their logarithm, the rest by word or letter."""
    n, chars, symbols, lines, repeats, upper, bare, marks = counts.astype(float).T
    per = np.maximum(1, n)
    return np.stack([np.log1p(n), chars / per, symbols / per, np.log1p(lines), repeats / per, upper / np.maximum(1, chars), bare / per, marks / per], axis=1)


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays by tree and node; a leaf points to itself and holds its path length."""

    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    typical: float

    @staticmethod
    def fit(rows: np.ndarray, seed: int = 7) -> IsolationForest:
        rng = np.random.default_rng(seed)
        size = min(TREE_ROWS, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(2, size)))))
        shape = (TREES, 2 << depth)
        feature, left, right = (np.zeros(shape, np.int64) for _ in range(3))
        split, length = np.zeros(shape), np.zeros(shape)
        for t in range(TREES):
            todo, free = [(0, rows[rng.choice(len(rows), size, replace=False)], 0)], 1
            while todo:
                node, part, level = todo.pop()
                left[t, node] = right[t, node] = node
                spread = np.flatnonzero(np.ptp(part, axis=0) > 0) if len(part) > 1 else []
                if level == depth or len(spread) == 0:
                    length[t, node] = level + _typical_path(len(part))
                    continue
                f = rng.choice(spread)
                cut = rng.uniform(part[:, f].min(), part[:, f].max())
                below = part[:, f] <= cut
                feature[t, node], split[t, node], left[t, node], right[t, node] = f, cut, free, free + 1
                todo += [(free, part[below], level + 1), (free + 1, part[~below], level + 1)]
                free += 2
        return IsolationForest(feature, split, left, right, length, max(1.0, _typical_path(size)))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; about 0.5 for ordinary rows, higher for rows that few splits isolate."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, left, right, length in zip(self.feature, self.split, self.left, self.right, self.length):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(feature)))):
                node = np.where(rows[every, feature[node]] <= split[node], left[node], right[node])
            total += length[node]
        return 2.0 ** (-total / len(self.length) / self.typical)


def _typical_path(n: int) -> float:
    """Mean depth of an unsuccessful search in a random tree of ``n`` rows."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """Applies the rules and the forest to all texts: ``(key, *COUNTS, base_failed, anomaly, kept)``.

    A text fails the base rules with fewer than 50 words or more than half of them in
    repeated triples. Among the others, ``kept`` is false above the anomaly score that
    loses ``GOOD_LOSS`` of the texts labelled 1; without such labels nothing more is dropped.
    The forest's trees see 256 rows each, from a bounded sample; scores cover all rows.
    """
    counted = stored(rule_statistics(docs, key, text), "rules").withColumn("base_failed", base_failed())
    passing = counted.filter(~F.col("base_failed"))
    sample = bounded_sample(passing, key, TREES * TREE_ROWS).select(COUNTS).toArrow()
    schema = StructType([*counted.schema.fields, StructField("anomaly", DoubleType())])
    if sample.num_rows:
        forest = IsolationForest.fit(_shares(np.stack([c.to_numpy() for c in sample.columns], axis=1)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = np.stack([batch.column(c).to_numpy() for c in COUNTS], axis=1)
                yield batch.append_column("anomaly", pa.array(forest.score(_shares(rows))))

        scored = stored(counted.mapInArrow(run, schema), "anomalies")
    else:
        scored = counted.withColumn("anomaly", F.lit(0.0))
    good = labels.filter((F.col(label) == 1) & ~held_out(key)).select(key).distinct()
    bins = scored.filter(~F.col("base_failed")).join(good, key).groupBy(F.ceil(F.col("anomaly") * 1000).alias("bin")).count().orderBy(F.desc("bin")).collect()
    allowed, limit = GOOD_LOSS * sum(r["count"] for r in bins), 1.0
    for r in bins:
        allowed -= r["count"]
        if allowed < 0:
            limit = r["bin"] / 1000
            break
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))

"""Near-duplicate documents by b-bit MinHash.

1. One pass over the texts hashes each document's set of word shingles, takes
   the minima of 128 hash functions, keeps their low four bits as a packed
   sketch and joins four full minima at a time into 32 band keys.
2. Documents with equal sets form one class; only its smallest id goes on.
3. Within a band bucket every member meets one central member, never every
   other one. Bit counts of the sketches, corrected for chance agreement of
   four-bit values, drop unlike pairs; full shingle sets decide the rest.
4. Members that this leaves outside the component of their bucket's centre
   then meet all members of other components, so no link between components is
   missed, while a bucket of thousands of near copies costs one pair a copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlysignal.llm.sampling import stored
from earlysignal.llm.textbytes import LOWER, first_of_each, mix, shingle_hashes, slices, span_hashes, words

BANDS, ROWS, BITS = 32, 4, 4
HASHES = BANDS * ROWS
#: Hash functions of the longer sketch that texts get which share a bucket but no component.
FINE_HASHES = 1024
#: Standard deviations of the sketch estimate that a pair may lie below the threshold and still be compared in full.
MARGIN = 4.5

_SEEDS = mix(np.arange(1, 2 * (HASHES + FINE_HASHES) + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_FACTORS = (_SEEDS[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (_SEEDS[1::2] >> np.uint64(32)).astype(np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ascending within it, and their document numbers."""
    lower = LOWER[data]
    starts, ends, doc = words(lower, offsets)
    hashes, doc = shingle_hashes(span_hashes(lower, starts, ends), doc, width)
    firsts = first_of_each(doc)
    for a, b in zip(firsts, np.append(firsts[1:], len(doc))):
        hashes[a:b].sort()
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]))[: len(doc)]
    return hashes[new], doc[new]


def _minima(sets: np.ndarray, firsts: np.ndarray, hashes: range) -> np.ndarray:
    """The least value of each hash function over each document's shingles."""
    low = (sets >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(low * _FACTORS[k] + _SHIFTS[k], firsts) for k in hashes], axis=1)


def _band_keys(minima: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(minima), BANDS), np.uint64)
    for r in range(ROWS):
        keys = mix(keys + minima[:, r::ROWS] + np.uint64(r + 1))
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _packed(minima: np.ndarray) -> np.ndarray:
    """The low bits of the minima, 16 in each 64-bit word."""
    places = np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)
    bits = (minima & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(len(minima), -1, 64 // BITS)
    return np.bitwise_or.reduce(bits << places, axis=2).view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, values.reshape(-1))


def signatures(docs: DataFrame, width: int = 5) -> DataFrame:
    """Set size, digest of the set, band keys and sketch of every document of ``docs(id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column("text")):
                sets, doc = shingle_sets(data, offsets, width)
                firsts = first_of_each(doc)
                sizes = np.zeros(hi - lo, np.int64)
                digests = np.zeros((hi - lo, 2), np.int64)
                keys = np.zeros((hi - lo, BANDS), np.int64)
                sketch = np.zeros((hi - lo, HASHES * BITS // 64), np.int64)
                if len(doc):
                    own = doc[firsts]
                    sizes[own] = np.diff(np.append(firsts, len(doc)))
                    for k in range(2):
                        digests[own, k] = np.add.reduceat(mix(sets ^ _SEEDS[k]), firsts).view(np.int64)
                    minima = _minima(sets, firsts, range(HASHES))
                    keys[own], sketch[own] = _band_keys(minima), _packed(minima)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo), pa.array(sizes), pa.array(digests[:, 0]), pa.array(digests[:, 1]), _lists(keys), _lists(sketch)],
                    ["id", "n_shingles", "digest_a", "digest_b", "bands", "sketch"],
                )

    return docs.select("id", "text").mapInArrow(
        run, "id long, n_shingles long, digest_a long, digest_b long, bands array<long>, sketch array<long>"
    )


def _fine_sketches(texts: DataFrame, width: int) -> DataFrame:
    """The longer sketch of every text that has words: ``(id, fine)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column("text")):
                sets, doc = shingle_sets(data, offsets, width)
                if len(doc):
                    firsts = first_of_each(doc)
                    fine = _packed(_minima(sets, firsts, range(HASHES, HASHES + FINE_HASHES)))
                    yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(lo + doc[firsts])), _lists(fine)], ["id", "fine"])

    return texts.select("id", "text").mapInArrow(run, "id long, fine array<long>")


def _unlike(x: Column, y: Column) -> Column:
    """How many of the 16 values in two words differ."""
    d = x.bitwiseXOR(y)
    for step in (1, 2):
        d = d.bitwiseOR(F.shiftrightunsigned(d, step))
    return F.bit_count(d.bitwiseAND(F.lit(sum(1 << k for k in range(0, 64, BITS)))))


def _corrected(unlike: Column, hashes: int) -> Column:
    """Jaccard similarity from the number of unlike values, less the agreement that chance gives."""
    chance = 1 / (1 << BITS)
    return (1 - unlike / F.lit(float(hashes)) - chance) / (1 - chance)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two documents from their sketches."""
    return _corrected(sum(_unlike(a[k], b[k]) for k in range(HASHES * BITS // 64)), HASHES)


def fine_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two documents from their longer sketches."""
    return _corrected(F.aggregate(F.zip_with(a, b, _unlike), F.lit(0), lambda total, n: total + n), FINE_HASHES)


def _least_estimate(percent: int, hashes: int) -> float:
    """Estimates below this practically never belong to pairs that reach the similarity."""
    least = percent / 100
    return least - MARGIN * (least * (1 - least) / hashes) ** 0.5 / (1 - 1 / (1 << BITS))


def _similar(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the similarity."""
    near = (
        pairs.join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
        .join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
        .filter(estimated_similarity(F.col("sketch_a"), F.col("sketch_b")) >= _least_estimate(percent, HASHES))
        .select("a", "b")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for lo in range(0, batch.num_rows, 256):
                sides = []
                for name in ("text_a", "text_b"):
                    sets: list[np.ndarray] = []
                    for first, end, data, offsets in slices(batch.column(name).slice(lo, 256)):
                        hashes, doc = shingle_sets(data, offsets, width)
                        sets += np.split(hashes, np.searchsorted(doc, np.arange(1, end - first)))
                    sides.append(sets)
                for k, (x, y) in enumerate(zip(*sides)):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep[lo + k] = 100 * common >= percent * (len(x) + len(y) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return (
        near.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(run, "a long, b long")
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``(id, component)``, by alternating star contraction."""
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now


def _likely_members(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most rows whose id is not wanted, so that their texts are not shuffled.

    Ids mark bits of a table of 2**17 words, a size that doesn't depend on the data.
    """
    bit = F.pmod(F.xxhash64("id", F.lit("bit")), F.lit(1 << 23))
    word, mask = F.shiftright(bit, 6).alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)).cast("int"))
    marks = wanted.select(word, mask.alias("mask")).groupBy("_word").agg(F.bit_or("mask").alias("_marks"))
    return docs.select("id", "text", word, mask.alias("_mask")).join(F.broadcast(marks), "_word").filter(F.col("_marks").bitwiseAND(F.col("_mask")) != 0).select("id", "text")


def near_duplicate_components(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns ``(key, n_shingles, component_id, kept)``, a row for each document:
    ``component_id`` is the smallest key reachable over links, and the document
    with that key is kept. ASCII letters are compared in lower case. A text of
    fewer than ``width`` words is one shingle; null, empty and blank texts have
    none and are linked with nothing. Rows that repeat a key get the same component.
    Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(signatures(docs, width), "signatures")
    digest = ["n_shingles", "digest_a", "digest_b"]
    classes = signed.filter("n_shingles > 0").groupBy(*digest).agg(F.min("id").alias("first"))
    firsts = stored(signed.join(classes, [*digest]).select("id", "n_shingles", "first", F.when(F.col("id") == F.col("first"), F.struct("bands", "sketch")).alias("own")), "classes")
    sketches = firsts.filter("own is not null").select("id", "own.sketch")
    rows = firsts.filter("own is not null").select(F.explode("own.bands").alias("bucket"), "id")
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    members = stored(rows.join(sizes, "bucket"), "buckets")
    # Edited copies resemble their source more than each other, and the source has most bucket neighbours.
    central = members.join(members.groupBy("id").agg(F.sum("members").alias("neighbours")), "id")
    pivots = central.groupBy("bucket").agg(F.max(F.struct("neighbours", (-F.col("id")).alias("id"))).alias("most")).select("bucket", (-F.col("most.id")).alias("pivot"))
    members = stored(members.join(pivots, "bucket"), "buckets")
    stars = stored(members.filter("id != pivot").select(F.least("pivot", "id").alias("a"), F.greatest("pivot", "id").alias("b")).distinct(), "stars")
    needed = stars.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # An inner join, as Spark would move a semi join below the reduction.
    texts = stored(_likely_members(docs, needed).join(needed, "id"), "texts")
    links = stored(_similar(stars, sketches, texts, width, percent), "links")
    found = components(links)

    # What the stars leave apart: members of larger buckets outside the component of the bucket's centre. Linked
    # sets differ in size by less than a class on a logarithmic scale, so each meets three classes of its bucket.
    labelled = (
        members.filter("members > 2")
        .join(found.select("id", F.col("component").alias("own")), "id", "left")
        .join(found.select(F.col("id").alias("pivot"), F.col("component").alias("main")), "pivot", "left")
        .join(firsts.filter("own is not null").select("id", "n_shingles", "own.sketch", "own.bands"), "id")
        .withColumn("class", F.floor(F.log("n_shingles") / math.log(100 / percent)))
        .withColumns({"own": F.coalesce("own", "id"), "main": F.coalesce("main", "pivot")})
    )
    labelled = labelled.join(labelled.filter("own != main").select("bucket").distinct(), "bucket", "left_semi")
    fine = _fine_sketches(texts.join(labelled.select("id").distinct(), "id", "left_semi"), width)
    labelled = stored(labelled.join(stored(fine, "fine"), "id"), "apart")
    apart = labelled.filter("own != main").withColumn("class", F.explode(F.sequence(F.col("class") - 1, F.col("class") + 1))).alias("x")
    other = labelled.filter("id != pivot").alias("y")
    crossing = (
        apart.join(
            other,
            (F.col("x.bucket") == F.col("y.bucket"))
            & (F.col("x.class") == F.col("y.class"))
            & (F.col("x.own") != F.col("y.own"))
            & (estimated_similarity(F.col("x.sketch"), F.col("y.sketch")) >= _least_estimate(percent, HASHES))
            & (fine_similarity(F.col("x.fine"), F.col("y.fine")) >= _least_estimate(percent, FINE_HASHES))
            # A pair that shares several buckets comes out of one.
            & (F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.bucket")),
        )
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct()
    )
    more = stored(_similar(crossing, sketches, texts, width, percent), "links")
    if not more.isEmpty():
        found = components(links.union(more))

    named = firsts.select("id", "first").join(found.withColumnRenamed("id", "first"), "first", "left")
    return (
        signed.select("id", "n_shingles")
        .join(named.groupBy("id").agg(F.min(F.coalesce("component", "first")).alias("component")), "id", "left")
        .select(
            F.col("id").alias(key),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )

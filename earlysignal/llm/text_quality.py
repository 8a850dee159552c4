"""A quality score for texts from random-indexing word vectors.

Every word has a sparse random index vector; the vector of a word is the sum of its
neighbours' index vectors over the whole corpus. Rare words share the vector of all words
with the same ending. A text is described by the mean and the spread of its words' vectors.
A network with one hidden layer turns that into a probability, and a temperature fitted on
labelled rows it has not seen calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.llm.sampling import bounded_sample, stored
from earlysignal.llm.textbytes import slices, span_hashes, words

ENDING_BITS, WIDTH = 14, 24
#: A word has a vector of its own if at least this share of all words are that word; so there are at most 500,000 such words.
COMMON_SHARE = 1 / 500_000
#: Fewer neighbours say more about chance than about the word.
LEAST_COUNT = 20
#: Labelled texts that the network is fitted on, at most about so many.
TRAINING_ROWS = 20_000


def _endings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for the last four bytes of each word."""
    code = np.zeros(len(starts), np.uint32)
    for k in range(1, 5):
        at = np.maximum(ends - k, starts)
        code = code * np.uint32(257) + np.where(ends - k >= starts, data[at].astype(np.uint32) + 1, 0).astype(np.uint32)
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - ENDING_BITS)


@dataclass(frozen=True)
class Vocabulary:
    """The common words by ascending hash, each with the number of its ending."""

    hashes: np.ndarray
    endings: np.ndarray

    @property
    def size(self) -> int:
        """Numbers in use: one for each ending, then one for each common word."""
        return (1 << ENDING_BITS) + len(self.hashes)

    def number(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word: its own if it is common, else that of its ending."""
        endings = _endings(data, starts, ends).astype(np.int64)
        if not len(self.hashes):
            return endings
        found = span_hashes(data, starts, ends).view(np.int64)
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        return np.where(self.hashes[at] == found, at + (1 << ENDING_BITS), endings)


def common_words(texts: DataFrame, share: float = COMMON_SHARE) -> Vocabulary:
    """The words that occur ``LEAST_COUNT`` times or more in the column ``text`` and make up at least ``share`` of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in slices(batch.column("text")):
                starts, ends, _ = words(data, offsets)
                found, first, n = np.unique(span_hashes(data, starts, ends).view(np.int64), return_index=True, return_counts=True)
                endings = _endings(data, starts[first], ends[first]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(endings), pa.array(n)], ["word", "ending", "n"])

    counts = texts.select("text").mapInArrow(count, "word long, ending int, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))
    counts = stored(counts, "words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.filter(F.col("n") >= max(LEAST_COUNT, total * share)).select("word", "ending").toArrow().sort_by("word")
    return Vocabulary(common.column("word").to_numpy(), common.column("ending").to_numpy())


def word_vectors(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Unit vectors of all endings and common words, from their neighbours in all texts."""
    size, session = vocabulary.size, texts.sparkSession
    rng = np.random.default_rng(5)
    signs = (rng.integers(0, 6, (size, WIDTH)) == 0) * rng.choice(np.array([-1, 1], np.int8), (size, WIDTH))
    shared = session.sparkContext.broadcast((vocabulary, signs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, index = shared.value
        total = np.zeros((WIDTH, size))
        for batch in batches:
            for _, _, data, offsets in slices(batch.column("text")):
                starts, ends, doc = words(data, offsets)
                numbers = known.number(data, starts, ends)
                near = np.flatnonzero(doc[1:] == doc[:-1])
                pairs, count = np.unique(numbers[near] * size + numbers[near + 1], return_counts=True)
                left, right = np.divmod(pairs, size)
                for k in range(WIDTH):
                    total[k] += np.bincount(left, index[right, k] * count, size) + np.bincount(right, index[left, k] * count, size)
        at = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, total[:, at])], ["number", *(f"v{k}" for k in range(WIDTH))])

    rows = (
        texts.select("text")
        .mapInArrow(run, "number long, " + ", ".join(f"v{k} double" for k in range(WIDTH)))
        .groupBy("number")
        .agg(*[F.sum(f"v{k}").alias(f"v{k}") for k in range(WIDTH)])
        .toArrow()
    )
    vectors = np.zeros((size, WIDTH))
    vectors[rows.column("number").to_numpy()] = np.stack([rows.column(f"v{k}").to_numpy() for k in range(WIDTH)], axis=1)
    # An ending stands for all words that have it, common ones too.
    np.add.at(vectors, vocabulary.endings, vectors[1 << ENDING_BITS :])
    return (vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))).astype(np.float32)


def pooled(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of each text, and its size; zeros for a text without words."""
    n = len(offsets) - 1
    out = np.zeros((n, 2 * WIDTH + 1), np.float32)
    starts, ends, doc = words(data, offsets)
    if len(starts):
        found = vectors[vocabulary.number(data, starts, ends)]
        firsts = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
        own, count = doc[firsts], np.diff(np.append(firsts, len(doc)))[:, None]
        mean = np.add.reduceat(found, firsts) / count
        out[own, :WIDTH] = mean
        out[own, WIDTH:-1] = np.sqrt(np.maximum(0, np.add.reduceat(found**2, firsts) / count - mean**2))
        out[own, -1] = np.log1p(count[:, 0]) / 10
    return out


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of label 1."""
        return 1 / (1 + np.exp(-np.clip(_logits((rows - self.centre) / self.scale, self.hidden, self.output) / self.temperature, -50, 50)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1))], axis=1)


def _logits(x: np.ndarray, hidden: np.ndarray, output: np.ndarray) -> np.ndarray:
    return _with_one(np.tanh(_with_one(x) @ hidden)) @ output


def fit_network(rows: np.ndarray, labels: np.ndarray, units: int = 32, rounds: int = 60, batch: int = 256) -> Network:
    """Fits the network by Adam on four fifths of the rows and its temperature on the rest."""
    rng = np.random.default_rng(3)
    centre, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
    x = (rows - centre) / scale
    order = rng.permutation(len(x))
    train, rest = order[len(x) // 5 :], order[: len(x) // 5]
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1] + 1, units)), rng.normal(0, units**-0.5, units + 1)]
    first, second, step = [0.0, 0.0], [0.0, 0.0], 0
    for _ in range(rounds):
        for at in np.array_split(rng.permutation(train), max(1, len(train) // batch)):
            inner = np.tanh(_with_one(x[at]) @ weights[0])
            error = (1 / (1 + np.exp(-np.clip(_with_one(inner) @ weights[1], -50, 50))) - labels[at]) / len(at)
            slopes = [_with_one(x[at]).T @ (np.outer(error, weights[1][:-1]) * (1 - inner**2)), _with_one(inner).T @ error]
            step += 1
            for k in range(2):
                slope = slopes[k] + weights[k] / len(train)  # a standard normal prior, which matters with few rows
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                weights[k] = weights[k] - 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    logits, truth = _logits(x[rest], *weights), labels[rest]
    choices = np.geomspace(0.25, 8, 60)
    # Platt's targets stay off 0 and 1, so that a few rows without an error don't make the scores too sure.
    wanted = np.where(truth == 1, (truth.sum() + 1) / (truth.sum() + 2), 1 / (len(truth) - truth.sum() + 2))
    loss = [(np.logaddexp(0, logits / t) - wanted * logits / t).mean() for t in choices] if len(rest) else [0.0]
    return Network(centre, scale, *weights, float(choices[int(np.argmin(loss))]) if len(rest) else 1.0)


def score_quality(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = TRAINING_ROWS) -> DataFrame:
    """Scores every text of ``docs``: ``(key, score)``, the probability that its label is 1.

    ``labelled`` has the columns ``key`` and ``label``, 0 or 1, for the documents to learn from;
    rows with another or no label teach nothing. Without any the score is 0.5. Null
    reads as empty; empty texts get the score of a text without words.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    vocabulary = common_words(texts)
    known_words = texts.sparkSession.sparkContext.broadcast((vocabulary, word_vectors(texts, vocabulary)))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column("text")):
                found = pooled(data, offsets, *known_words.value)
                width = found.shape[1]
                lists = pa.ListArray.from_arrays(np.arange(hi - lo + 1, dtype=np.int32) * width, found.reshape(-1))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(lo, hi - lo), lists], ["id", "pooled"])

    known = labelled.filter(F.col(label).isin(0, 1)).select(F.col(key).cast("long").alias("id"), F.col(label).cast("double").alias("label"))
    described = texts.join(bounded_sample(known, "id", rows), "id", "left_semi").mapInArrow(pool, "id long, pooled array<float>")
    table = described.join(known, "id").select("pooled", "label").toArrow()
    network = None
    if table.num_rows:
        column = table.column("pooled").combine_chunks()
        network = fit_network(column.flatten().to_numpy().reshape(len(column), -1).astype(float), table.column("label").to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column("text")):
                scores = network.score(pooled(data, offsets, *known_words.value)) if network else np.full(hi - lo, 0.5)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(lo, hi - lo), pa.array(scores.astype(float))], ["id", "score"])

    return texts.mapInArrow(score, f"`{key}` long, score double")

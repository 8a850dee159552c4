"""Languages of texts and of the spans inside mixed-language texts.

Byte-trigram counts of labelled documents give every word a score for each
language. The scripts of a word's letters narrow the languages it can belong to,
and a Viterbi path with a price for each switch labels all words of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from earlysignal.llm.textbytes import LOWER, first_of_each, slices, words

UNDETERMINED = "und"
BUCKET_BITS = 15
SWITCH_PRICE = 12.0
_SPAN = StructType().add("lang", StringType()).add("first_word", IntegerType()).add("words", IntegerType())
_FOUND = StructType().add("lang_pred", StringType()).add("score", DoubleType()).add("spans", ArrayType(_SPAN))

# Scripts by the first two bytes of a letter's UTF-8 form, as (first, last); 0 is no letter. 10 to 13 are Armenian, Syriac,
# Thaana and N'Ko; 14 are the scripts from Burmese and Georgian to Khmer and Coptic. E2 80 to E2 AF are punctuation and symbols.
SCRIPT_BYTES = {
    1: [(0xC380, 0xC9BF), (0xE1B4, 0xE1BB)],
    2: [(0xCD80, 0xCFBF), (0xE1BC, 0xE1BF)],
    3: [(0xD080, 0xD4AF)],
    4: [(0xD690, 0xD7BF)],
    5: [(0xD880, 0xDBBF), (0xDD90, 0xDDBF)],
    6: [(0xE080, 0xE0BF)],
    7: [(0xE380, 0xE9BF)],
    8: [(0xEA80, 0xEDBF)],
    9: [(0xF080, 0xF4BF)],
    10: [(0xD4B0, 0xD68F)],
    11: [(0xDC80, 0xDD8F)],
    12: [(0xDE80, 0xDEBF)],
    13: [(0xDF80, 0xDFBF)],
    14: [(0xE180, 0xE1B3), (0xE2B0, 0xE2B7)],
}
SCRIPTS = len(SCRIPT_BYTES) + 1
SCRIPT = np.zeros(1 << 16, np.uint8)
for _script, _ranges in SCRIPT_BYTES.items():
    for _first, _last in _ranges:
        SCRIPT[_first : _last + 1] = _script
for _letter in [*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]:
    SCRIPT[_letter << 8 : (_letter + 1) << 8] = 1


@dataclass(frozen=True)
class LanguageModel:
    """``scores``: log probabilities by language and trigram bucket; ``uses``: whether a language uses a script."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


def _scripts(data: np.ndarray) -> np.ndarray:
    """The script of the letter that begins at each byte, 0 where none does."""
    return SCRIPT[(data.astype(np.uint16) << 8) | np.append(data[1:], np.uint8(0))[: len(data)]]


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets around every byte, and the words' starts, ends and documents."""
    low = LOWER[data]
    accented = np.append(False, data[:-1] == 0xC3) & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
    low[accented] += 0x20
    starts, ends, doc = words(data, offsets)
    before, after = np.append(np.uint8(32), low[:-1]), np.append(low[1:], np.uint8(32))
    before[starts] = 32
    after[ends - 1] = 32
    code = (before.astype(np.uint32) << 16) | (low.astype(np.uint32) << 8) | after
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), starts, ends, doc


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Counts trigrams and scripts of all labelled texts, however few of the rows they are; rows without text or language teach nothing."""
    size = (1 << BUCKET_BITS) + SCRIPTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column("lang").to_pylist(), object)
            for lo, hi, data, offsets in slices(batch.column("text")):
                codes, starts, ends, _ = _trigrams(data, offsets)
                inside = np.zeros(len(data) + 1, np.int8)
                np.add.at(inside, starts, 1)
                np.add.at(inside, ends, -1)
                keep = np.cumsum(inside[:-1]) > 0
                own = np.repeat(np.arange(lo, hi), np.diff(offsets))
                names, label = np.unique(labels[lo:hi], return_inverse=True)
                of = label[own[keep] - lo] * size
                found = np.bincount(of + codes[keep], minlength=len(names) * size)
                found += np.bincount(of + (1 << BUCKET_BITS) + _scripts(data)[keep], minlength=len(names) * size)
                for name, row in zip(names, found.reshape(-1, size)):
                    counts.setdefault(name, np.zeros(size, np.int64))[:] += row
        for label, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(at), pa.string()), pa.array(at), pa.array(found[at])], ["lang", "bucket", "n"])

    rows = (
        labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
        .filter("text is not null and lang is not null")
        .mapInArrow(run, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(set(rows.column("lang").to_pylist()))
    counts = np.zeros((len(languages), size))
    counts[np.searchsorted(languages, rows.column("lang").to_pylist()).astype(int), rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    grams, scripts = counts[:, : 1 << BUCKET_BITS] + 0.5, counts[:, 1 << BUCKET_BITS :]
    scripts[:, 0] = 0
    uses = scripts >= 0.01 * np.maximum(1, scripts.sum(axis=1, keepdims=True))
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32), uses)


def best_path(scores: np.ndarray, doc: np.ndarray, price: float) -> np.ndarray:
    """The best label of every word, where each change of label within a text costs ``price``. All texts advance together."""
    firsts = first_of_each(doc)
    lengths = np.diff(np.append(firsts, len(doc)))
    order = np.argsort(-lengths)
    firsts, lengths = firsts[order], lengths[order]
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths.max(initial=0)), "right")
    own = np.arange(scores.shape[1])
    back = np.empty(scores.shape, np.int16)
    total = np.zeros((len(firsts), scores.shape[1]), np.float64)
    for t, m in enumerate(active.tolist()):
        now = total[:m]
        top = now.max(axis=1, keepdims=True)
        stays = now >= top - price
        back[firsts[:m] + t] = np.where(stays, own, now.argmax(axis=1)[:, None])
        np.maximum(now, top - price, out=now)
        now += scores[firsts[:m] + t]
    labels = np.empty(len(doc), np.int16)
    state = total.argmax(axis=1) if scores.shape[1] else np.zeros(0, np.int64)
    for t in range(len(active) - 1, -1, -1):
        at = firsts[: active[t]] + t
        labels[at] = state[: active[t]]
        state[: active[t]] = back[at, state[: active[t]]]
    return labels


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", price: float = SWITCH_PRICE) -> DataFrame:
    """Labels every text: ``(key, lang_pred, score, spans)``.

    ``lang_pred`` has most of the text's letters, ``score`` is its share of them, and
    ``spans`` lists runs of words of one language as ``(lang, first_word, words)``.
    A text that is null or has no letter gets ``und``, score 0 and no spans, as does
    every text if the model knows no language. Ties go to the first language by name.
    ``key`` can be a column of any type, also a whole row as a struct.
    """
    languages = pa.array([*model.languages, UNDETERMINED])
    n = len(model.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_letter = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            for lo, hi, data, offsets in slices(batch.column("text")):
                codes, starts, ends, doc = _trigrams(data, offsets)
                letters = np.zeros((hi - lo, n + 1))
                edges, labels = np.zeros(0, np.int64), np.zeros(0, np.int16)
                if len(starts) and n:
                    scripts = _scripts(data)
                    scores = _word_scores(model, scripts, codes, starts, ends)
                    labels = best_path(scores, doc, price)
                    size = np.add.reduceat(np.append(scripts > 0, False).astype(np.int64), starts)
                    letters[:, :n] = np.bincount(doc * n + labels, weights=size, minlength=(hi - lo) * n).reshape(-1, n)
                    edges = np.flatnonzero(np.append(True, (labels[1:] != labels[:-1]) | (doc[1:] != doc[:-1])) & has_letter[lo:hi][doc])
                known = has_letter[lo:hi] & (n > 0)
                best = np.where(known, letters[:, :n].argmax(axis=1) if n else 0, n)
                share = letters[np.arange(hi - lo), best] / np.maximum(1, letters.sum(axis=1))
                run_ends = np.append(edges[1:], len(doc))
                of = doc[edges]
                run_ends = np.minimum(run_ends, np.searchsorted(doc, of, "right"))
                spans = pa.StructArray.from_arrays(
                    [languages.take(pa.array(labels[edges])), pa.array((edges - np.searchsorted(doc, of)).astype(np.int32)), pa.array((run_ends - edges).astype(np.int32))],
                    ["lang", "first_word", "words"],
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo), languages.take(pa.array(best)), pa.array(share), pa.ListArray.from_arrays(np.searchsorted(of, np.arange(hi - lo + 1)).astype(np.int32), spans)],
                    ["id", "lang_pred", "score", "spans"],
                )

    letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = StructType([StructField(key, docs.schema[key].dataType), *_FOUND])
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text"), letter.alias("has_letter")).mapInArrow(run, found)


def _word_scores(model: LanguageModel, scripts: np.ndarray, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Scores of the words by language, the best at 0; scripts rule out languages that don't use them."""
    steps = np.zeros(len(scripts) + 1, np.int8)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    inside = np.cumsum(steps[:-1]) > 0
    scores = np.empty((len(starts), len(model.languages)), np.float32)
    script = np.maximum.reduceat(np.where(inside, scripts, 0), starts)
    for k, table in enumerate(model.scores):
        scores[:, k] = np.add.reduceat(np.where(inside, table[codes], np.float32(0)), starts)
    ruled_out = ~model.uses.T[script] & model.uses.T[script].any(axis=1, keepdims=True)
    scores[ruled_out] = -np.inf
    scores -= scores.max(axis=1, keepdims=True)
    scores[script == 0] = 0
    return np.maximum(scores, -50)

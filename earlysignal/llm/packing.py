"""Packing of tokenized documents into sequences of fixed length, in table order.

A task concatenates the token ids of its documents and chooses the ends of its
sequences by dynamic programming. Ends may lie after a document, after a
sentence or, at a higher price, at even steps in a long sentence; the cost of a
sequence is its padding plus the price of its end. As a sequence holds at most
``length`` tokens, the best start for each end is the minimum over a sliding
window, which a monotone queue keeps.
No shuffle is needed: partitions pack their own documents, and what remains at
a partition's end goes into sequences whose length is a power of two, which
need no padding.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.llm.textbytes import slices
from earlysignal.llm.tokens import TokenEncoder, token_encoder

END_OF_TEXT = 1
#: Prices of an end inside a document, in tokens of padding: after a sentence, and within one.
SENTENCE_PRICE, INNER_PRICE = 2.0, 24.0
_NO_KEY = np.iinfo(np.int64).min


def choose_ends(ends: np.ndarray, prices: np.ndarray, length: int) -> np.ndarray:
    """Indices into ``ends`` (ascending) at which sequences end, from position 0 on.

    Minimises the padding of all sequences plus the prices of their ends. Neighbouring
    ends, position 0 included, may lie at most ``length`` apart. The last end is always
    chosen and its sequence counts as free of padding, since later tokens may join it.
    """
    at = [0, *ends.tolist()]
    best, back, queue = [0.0], [0], deque([0])
    for j, price in enumerate(prices.tolist(), 1):
        end = at[j]
        while at[queue[0]] < end - length:
            queue.popleft()
        i = queue[0]
        cost = best[i] + at[i] + length - end + price
        best.append(cost)
        back.append(i)
        if j == len(ends):
            back[j] = min((i for i in queue), key=best.__getitem__)
        while queue and best[queue[-1]] + at[queue[-1]] >= cost + end:
            queue.pop()
        queue.append(j)
    chosen = [len(ends)]
    while back[chosen[-1]]:
        chosen.append(back[chosen[-1]])
    return np.array(chosen[::-1]) - 1


def pack_documents(docs: DataFrame, tokenizer_dir: str, key: str = "doc_id", text: str = "text", length: int = 2048, window: int = 1 << 20) -> DataFrame:
    """Packs all documents of ``docs`` into sequences of at most ``length`` tokens.

    A document is the ids of its text and then id 1; null reads as empty. Returns a
    row for each piece of a document in a sequence: ``(key, start, length, ids_crc32,
    doc_tokens, sequence_id, offset, ids)``, where ``start`` counts the document's ids
    before the piece, ``offset`` those before it in its sequence, and ``ids_crc32`` is
    the checksum of its little-endian 32-bit ids. A task packs about ``window`` tokens
    at a time, so memory does not grow with the partition. Sequence ids are unique, not
    dense. Other columns of ``docs`` are ignored; an empty table gives no sequence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(tokenizer_dir)
        closes, opens = _boundary_tokens(encoder)
        sequence = TaskContext.get().partitionId() << 40
        held = np.zeros((4, 0), np.int64)  # rows: id, document, place in it, its size

        def packed(final: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, sequence
            stops, prices = _candidates(held, closes, opens, length)
            cuts = stops[choose_ends(stops, prices, length)]
            cuts = np.concatenate([cuts[:-1], _powers(*np.append(0, cuts)[-2:].tolist())]) if final else cuts[:-1]
            if len(cuts):
                yield _pieces(held[:, : cuts[-1]], cuts, sequence)
                sequence += len(cuts)
                held = held[:, cuts[-1] :]

        for batch in batches:
            keys = pc.fill_null(batch.column("id"), _NO_KEY).to_numpy()
            for lo, hi, data, offsets in slices(batch.column("text"), 1 << 20):
                ids, begins = encoder.encode(data, offsets)
                counts = np.diff(begins) + 1
                place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                new = np.stack([np.insert(ids, begins[1:], END_OF_TEXT), np.repeat(keys[lo:hi], counts), place, np.repeat(counts, counts)])
                held = np.concatenate([held, new], axis=1)
                if held.shape[1] >= window:
                    yield from packed(False)
        if held.shape[1]:
            yield from packed(True)

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"`{key}` long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
    )


def _boundary_tokens(encoder: TokenEncoder) -> tuple[np.ndarray, np.ndarray]:
    """By token: whether it closes a sentence, and whether it opens a word."""
    closes, opens = np.zeros(encoder.size, bool), np.zeros(encoder.size, bool)
    for token, piece in encoder.pieces.items():
        closes[token] = piece.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n")
        opens[token] = piece[:1] in (b" ", b"\n")
    return closes, opens


def _candidates(held: np.ndarray, closes: np.ndarray, opens: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a sequence may end, and their prices."""
    ids, _, place, size = held
    price = np.where(closes[ids] & np.append(opens[ids[1:]], True), SENTENCE_PRICE, np.inf)
    price[place == size - 1] = 0.0
    price[-1] = 0.0
    step = length // 8  # long sentences may be cut at even steps
    edges = np.append(0, np.flatnonzero(price < np.inf) + 1)
    for k in np.flatnonzero(np.diff(edges) > step):
        price[edges[k] + step - 1 : edges[k + 1] - 1 : step] = INNER_PRICE
    stops = np.flatnonzero(price < np.inf) + 1
    return stops, price[stops - 1]


def _powers(start: int, end: int) -> np.ndarray:
    """Ends of sequences between two positions whose lengths are falling powers of two."""
    rest, ends = end - start, []
    while rest:
        step = 1 << (rest.bit_length() - 1)
        start, rest = start + step, rest - step
        ends.append(start)
    return np.array(ends, np.int64)


def _pieces(held: np.ndarray, cuts: np.ndarray, sequence: int) -> pa.RecordBatch:
    """A row for each run of one document's tokens in one sequence."""
    ids, docs, place, size = held
    begins = np.unique(np.concatenate([[0], cuts[:-1], np.flatnonzero(place == 0)]))
    edges = np.append(begins, len(ids))
    number = np.searchsorted(cuts, begins, "right")
    raw = memoryview(ids.astype("<u4")).cast("B")
    sums = np.fromiter((zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())), np.int64, len(begins))
    columns = [place[begins], np.diff(edges), sums, size[begins], sequence + number, begins - np.append(0, cuts)[number]]
    return pa.RecordBatch.from_arrays(
        [pa.array(docs[begins], mask=docs[begins] == _NO_KEY), *map(pa.array, columns), pa.ListArray.from_arrays(edges.astype(np.int32), ids.astype(np.int32))],
        ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"],
    )

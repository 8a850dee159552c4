"""Sampled segmentation of texts into the pieces of a SentencePiece vocabulary.

All ways to spell a word with pieces form a lattice. Forward filtering sums the
weights of all paths to each place of a word; backward sampling then draws one
path in proportion to its weight. The draws are seeded by the row's key, so the
same row is always cut in the same way. Characters without a piece are spelled in
bytes; joining the pieces of any sample gives back the text.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.llm.textbytes import mix, slices, span_hashes
from earlysignal.llm.unit_store import Growing, UnitNumbers

#: The store of word lattices is emptied once its words have so many bytes, each of which takes about 40.
STORED_BYTES = 4_000_000

_STEP = np.uint64(0x100000001B3)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class PieceLattice:
    """Pieces of the model file ``path`` with weights by their rank.

    The file orders pieces by how early they were merged; the piece of rank r weighs
    ``(r + 2) ** -sharpness``. A higher sharpness prefers fewer and commoner pieces.
    """

    def __init__(self, path: str, sharpness: float = 1.0) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes_of: list[bytes] = []
        hashes, ids, weights = [], [], []
        self.byte_ids = np.zeros(256, np.int64)
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.byte_ids[value], piece = i, bytes([value])
            elif model.is_control(i) or model.is_unknown(i):
                piece = b""
            else:
                hashes.append(functools.reduce(lambda h, b: (h * int(_STEP) + b + 1) % 2**64, piece, 0))
                ids.append(i)
                weights.append(-sharpness * math.log(2 - model.get_score(i)))
            self.bytes_of.append(piece)
        order = np.argsort(np.array(hashes, np.uint64))
        self.hashes, self.ids, self.weights = np.array(hashes, np.uint64)[order], np.array(ids)[order], np.array(weights)[order]
        self.longest = max(map(len, self.bytes_of))
        self.byte_weight = -sharpness * math.log(2 + model.get_piece_size())
        self.flat = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.sizes = np.array([len(p) for p in self.bytes_of])
        self.begins = np.cumsum(self.sizes) - self.sizes
        slots = np.zeros(1 << 22, np.int32)  # from the top bits of a hash to its place, 0 if there is none
        spot = (mix(self.hashes) >> np.uint64(42)).astype(np.int64)
        slots[spot] = np.arange(1, len(spot) + 1)
        self.slots, self.crowded = slots, len(np.unique(spot)) < len(spot)
        self._forget()

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes among the pieces, -1 for none."""
        place = self.slots[(mix(hashes) >> np.uint64(42)).astype(np.int64)] - 1
        hit = (place >= 0) & (self.hashes[place] == hashes)
        if self.crowded:  # two pieces share a slot, which then names only one of them
            again = np.flatnonzero((place >= 0) & ~hit)
            near = np.minimum(np.searchsorted(self.hashes, hashes[again]), len(self.hashes) - 1)
            right = self.hashes[near] == hashes[again]
            place[again[right]], hit[again[right]] = near[right], True
        return np.where(hit, place, -1)

    def edges(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces that fit into the units: their starts, ends, ids and log weights."""
        sizes = ends - starts
        room = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        whole = np.zeros(len(data), bool)  # the character that begins here is a piece
        width = np.ones(256, np.int64)
        width[0xC0:0xE0], width[0xE0:0xF0], width[0xF0:] = 2, 3, 4
        found = []
        live = at[(data[at] & 0xC0) != 0x80]
        room, hashes = room[(data[at] & 0xC0) != 0x80], np.zeros(len(live), np.uint64)
        for size in range(1, self.longest + 1):
            fits = room >= size
            live, room, hashes = live[fits], room[fits], hashes[fits]
            if not len(live):
                break
            hashes = hashes * _STEP + data[live + size - 1] + np.uint64(1)
            place = self._find(hashes)
            hit = np.flatnonzero(place >= 0)
            whole[live[hit][width[data[live[hit]]] == size]] = True
            found.append((live[hit], live[hit] + size, self.ids[place[hit]], self.weights[place[hit]]))
        lead = np.flatnonzero((data[at] & 0xC0) != 0x80)
        char = np.repeat(at[lead], np.diff(np.append(lead, len(at))))
        spelled = at[~whole[char]]
        found.append((spelled, spelled + 1, self.byte_ids[data[spelled]], np.full(len(spelled), self.byte_weight)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _forget(self) -> None:
        self._numbers, self._begins, self._spans = UnitNumbers(), Growing(np.int64), Growing(np.int32)
        self._choice = Growing(np.int64)  # for each end inside a unit, the first piece that ends there
        self._size, self._id, self._reach = Growing(np.int32), Growing(np.int32), Growing(np.float32)

    def _filter(self, data: np.ndarray, sizes: np.ndarray) -> None:
        """Forward filtering of new units that stand one after another in ``data``.

        Stores the pieces by their ends, each with the summed share, up to it, of the weight of all paths to that end.
        """
        first = np.cumsum(sizes) - sizes
        tail, head, ids, weights = self.edges(data, first, first + sizes)
        depth = np.arange(1, len(data) + 1) - np.repeat(first, sizes)
        rank = depth[head - 1]
        order = np.argsort((rank << 38) | (head << 6) | (head - tail))  # all keys differ
        tail, head, ids, weights, rank = tail[order], head[order], ids[order], weights[order], rank[order]
        group = np.flatnonzero(np.append(True, head[1:] != head[:-1]))
        members = np.diff(np.append(group, len(head)))
        total = np.zeros(len(data) + 1)  # log weight of all paths to an end
        inner = rank > head - tail
        reach = np.empty(len(head), np.float32)
        levels = np.append(np.flatnonzero(np.append(True, rank[1:] != rank[:-1])), len(rank))
        opens = np.searchsorted(group, levels)
        for a, b, g, h in zip(levels[:-1].tolist(), levels[1:].tolist(), opens[:-1].tolist(), opens[1:].tolist()):
            value = np.where(inner[a:b], total[tail[a:b]], 0.0) + weights[a:b]
            cuts, each = group[g:h] - a, members[g:h]
            most = np.maximum.reduceat(value, cuts)
            # Whole numbers make running sums exact, so that a word's shares don't depend on its neighbours.
            share = np.rint(np.exp(value - np.repeat(most, each)) * 2.0**40).astype(np.int64)
            running = np.append(0, np.cumsum(share))
            summed = running[cuts + each] - running[cuts]
            reach[a:b] = (running[1:] - np.repeat(running[cuts], each)) / np.repeat(summed, each)
            total[head[group[g:h]]] = most + np.log(summed * 2.0**-40)
        reach[group + members - 1] = 2.0
        choice = np.zeros(len(data), np.int64)
        choice[head[group] - 1] = group + self._size.size
        self._begins.append(self._choice.size + first)
        self._spans.append(sizes)
        self._choice.append(choice)
        self._size.append(head - tail)
        self._id.append(ids)
        self._reach.append(reach)

    def sample(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one after another, and where each text's begin. Every text starts with a space."""
        begins = offsets[:-1] + np.arange(len(offsets) - 1)
        data = np.insert(data, offsets[:-1], 0x20)
        starts = np.flatnonzero(data == 0x20)
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        if self._choice.size > STORED_BYTES:
            self._forget()
        unit, new = self._numbers.number(span_hashes(data, starts, ends))
        if len(new):
            sizes = ends[new] - starts[new]
            self._filter(data[np.repeat(starts[new] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes)

        doc = np.searchsorted(begins, starts, "right") - 1
        nth = np.arange(len(starts)) - np.searchsorted(doc, np.arange(len(begins)))[doc]
        state = mix(seeds[doc] ^ mix(nth.astype(np.uint64) * _GOLDEN))
        base = self._begins[unit] - 1
        place, going, steps = base + self._spans[unit], np.arange(len(starts)), []
        while len(going):
            state = mix(state + _GOLDEN)
            draw = (state >> np.uint64(11)) * 2.0**-53
            edge = self._choice[place]
            later = np.flatnonzero(self._reach[edge] <= draw)
            while len(later):
                edge[later] += 1
                later = later[self._reach[edge[later]] <= draw[later]]
            steps.append((going, self._id[edge]))
            place = place - self._size[edge]
            more = np.flatnonzero(place > base)
            going, place, base, state = going[more], place[more], base[more], state[more]
        count = np.zeros(len(starts), np.int64)
        for going, _ in steps:
            count[going] += 1
        stop = np.cumsum(count)
        out = np.empty(stop[-1], np.int32)
        for k, (going, chosen) in enumerate(steps, 1):
            out[stop[going] - k] = chosen
        return out, np.append(0, stop)[np.searchsorted(starts, np.append(begins, len(data)))]

    def join(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that a row of pieces spells."""
        sizes = self.sizes[ids]
        return self.flat[np.repeat(self.begins[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


@functools.lru_cache(maxsize=1)
def piece_lattice(path: str, sharpness: float) -> PieceLattice:
    return PieceLattice(path, sharpness)


def sample_pieces(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text", seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """Cuts every text into sampled pieces: ``(key, pieces, n_pieces)``.

    The same key, text and seed give the same pieces anywhere. A text is spelled with
    one space before it, as the vocabulary expects; so an empty or null text is one piece.
    Pieces do not span the beginning of a word. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model_file, sharpness)
        for batch in batches:
            keys = pc.fill_null(batch.column("id"), -1).to_numpy().view(np.uint64)
            seeds = mix(keys ^ mix(np.full(1, seed, np.uint64) + _GOLDEN))
            for lo, hi, data, offsets in slices(batch.column("text")):
                ids, begins = lattice.sample(data, offsets, seeds[lo:hi])
                lists = pa.ListArray.from_arrays(begins.astype(np.int32), ids.astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(lo, hi - lo), lists, pa.array(np.diff(begins))], ["id", "pieces", "n_pieces"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, f"`{key}` long, pieces array<int>, n_pieces long")


def join_pieces(rows: DataFrame, model_file: str, key: str = "doc_id", pieces: str = "pieces") -> DataFrame:
    """The texts that rows of pieces spell: ``(key, text)``; null stays null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model_file, 1.0)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                texts = [None if x is None else lattice.join(np.array(x, np.int64)).tobytes()[1:].decode() for x in part.column("pieces").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    return rows.select(F.col(key).cast("long").alias("id"), F.col(pieces).alias("pieces")).mapInArrow(run, f"`{key}` long, text string")

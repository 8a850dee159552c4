"""Byte-level BPE token ids of whole texts.

A space between two other characters always begins a new token, so a text may be
cut there without changing its ids. Most of these units repeat; each is encoded
once, stored by its hash, and its ids are copied to every place.
"""

from __future__ import annotations

import base64
import functools
import json
import os

import numpy as np

from earlysignal.llm.textbytes import SPACE, span_hashes
from earlysignal.llm.unit_store import Growing, UnitNumbers

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NAME = "byte_bpe_50k"
#: The store of encoded units is emptied once it has so many, which take about 40 bytes each.
STORED_UNITS = 2_000_000

# First bytes of characters among which Unicode has white space beyond ASCII.
_WIDE = np.zeros(256, bool)
_WIDE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


class TokenEncoder:
    """Encodes slices of texts; ``folder`` holds the vocabulary's ``.json`` and ``.tiktoken`` files."""

    def __init__(self, folder: str) -> None:
        import tiktoken

        with open(os.path.join(folder, f"{NAME}.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        with open(os.path.join(folder, f"{NAME}.json"), encoding="utf-8") as f:
            special = {x["content"]: x["id"] for x in json.load(f)["added_tokens"]}
        self._special = [x.encode() for x in special]
        self._encoding = tiktoken.Encoding(NAME, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.pieces = {v: k for k, v in ranks.items()}
        self._line = ranks[b"\n"]
        self._forget()
        self.size = max([*ranks.values(), *special.values()]) + 1

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice, and for each text where its ids begin (one more entry: their number)."""
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        first = self._cuts(data)
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))
        if len(self._numbers) > STORED_UNITS:
            self._forget()
        unit, new = self._numbers.number(span_hashes(data, starts, ends))
        if len(new):
            ids, sizes = self._encode_units(data, raw, starts[new], ends[new])
            self._begins.append(self._ids.size + np.cumsum(sizes) - sizes)
            self._sizes.append(sizes)
            self._ids.append(ids)
        count = self._sizes[unit]
        total = np.append(0, np.cumsum(count))
        ids = self._ids[np.arange(total[-1]) + np.repeat(self._begins[unit] - total[:-1], count)]
        return ids, total[np.searchsorted(starts, offsets)]

    def _forget(self) -> None:
        self._numbers, self._begins, self._sizes, self._ids = UnitNumbers(), Growing(np.int64), Growing(np.int64), Growing(np.uint32)

    def _encode_units(self, data: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the units one after another, and their numbers. Units without inner white space go into one text of lines."""
        special = any(x in raw for x in self._special)
        odd = np.append(0, np.cumsum(SPACE[data] | _WIDE[data] | (data < 0x20)))
        inner = starts + (data[starts] == 0x20)
        plain = (odd[ends] == odd[inner]) & (inner < ends) & (not special)
        spans = np.stack([starts, ends], axis=1)
        lines = b"\n".join([raw[a:b] for a, b in spans[plain].tolist()]) + b"\n"
        ids = np.array(self._encoding.encode_ordinary(lines.decode()), np.uint32)
        stops = np.flatnonzero(ids == self._line)
        encode = (lambda t: self._encoding.encode(t, allowed_special="all")) if special else self._encoding.encode_ordinary
        others = [encode(raw[a:b].decode()) for a, b in spans[~plain].tolist()]
        sizes = np.empty(len(starts), np.int64)
        sizes[plain] = np.diff(np.append(-1, stops))[: plain.sum()] - 1
        sizes[~plain] = [len(x) for x in others]
        flat = np.empty(sizes.sum(), np.uint32)
        of_plain = np.repeat(plain, sizes)
        flat[of_plain] = ids[ids != self._line]
        flat[~of_plain] = [x for ids in others for x in ids]
        return flat, sizes

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Marks the spaces that have a character other than white space, surely, on either side."""
        solid = ~(SPACE | _WIDE)[data]
        marks = data == 0x20
        marks[:1] = marks[-1:] = False
        marks[1:-1] &= solid[2:] & (data[:-2] > 0x20) & (data[2:] > 0x20)
        marks[2:] &= (data[1:-1] < 0x80) | solid[:-2]  # the character before may be wide and end here
        marks[3:] &= (data[2:-1] < 0x80) | solid[:-3]
        return marks


@functools.lru_cache(maxsize=1)
def token_encoder(folder: str) -> TokenEncoder:
    """The encoder of this Python process; its store of units serves one task after another."""
    return TokenEncoder(folder)

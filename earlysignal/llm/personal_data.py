"""Personal data and credentials in whole texts.

Fixed patterns with checks find e-mail addresses, IP addresses, payment cards and
international phone numbers. A semi-Markov conditional random field adds credentials and
national phone numbers, whose forms vary: every candidate segment is scored as a whole for
each type, by its make-up and by the words before it, and dynamic programming over segment
ends picks the best set of disjoint segments together with their types. Pattern matches are
always part of it.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "secret"]
#: The types that the field tells apart, as numbers in ``KINDS``.
LEARNED = [KINDS.index("phone"), KINDS.index("secret")]

_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGIT = re.compile("[0-9]")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_RUN = re.compile(r"[A-Za-z0-9_+/=-]{8,}+")
_GROUPS = re.compile(r"(?<![\w+.,/-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,5}(?:[ ./-][0-9]{2,5}){0,3}+(?![\w/:-])")
_CUE = re.compile(r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|credential|auth)\W{0,4}$")
_CALL = re.compile(r"(?i)(?:phone|telephone|tel|mobile|cell|fax|call|dial)\W{0,4}$")
_YEAR = re.compile(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])")
_HASHED = re.compile(r"(?i)(?:commit|revision|sha-?[0-9]*|md5|checksum|digest|hash)\W{0,4}$")
#: A text without a match holds no candidate and no pattern match.
_WORTH_READING = "[0-9@]|(?i:pass|pwd|secret|token|key|credential|auth)"
#: Characters before a segment that are searched for cues.
_BEFORE = 20

Span = tuple[int, int, int]  # start, end, kind


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Pattern matches by kind, leftmost first and disjoint within a kind; a match that fails its check is dropped."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (host := _HOST.match(text, at + 1)):
            end = host.end()
            found.append((start, end, 0))
        at = text.find("@", max(at + 1, end))
    found += [(m.start(), m.end(), 1) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), m.end(), 2))
    found += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def segment_features(before: str, segment: str) -> np.ndarray:
    """What a segment looks like as a whole, and whether a word before it announces a credential or a phone number."""
    n = len(segment)
    digits = sum(c.isdigit() for c in segment)
    lower = sum(c.islower() for c in segment)
    upper = sum(c.isupper() for c in segment)
    changes = sum(a.isalpha() != b.isalpha() for a, b in zip(segment, segment[1:]))
    return np.array(
        [
            1.0,
            min(n, 40) / 20,
            digits / n,
            digits == n,
            digits == 0,
            changes / n * 3,
            min(lower, upper) / n * 3,
            set(segment) <= set("0123456789abcdef"),
            lower == 0 and 0 < digits < n,
            bool(_CUE.search(before)),
            len(set(segment)) / min(n, 24),
            "=" in segment.rstrip("=") or bool(re.search("[_/+-]", segment)),
            bool(_CALL.search(before)),
            segment[0] == "(",
            digits in (10, 11),
            bool(_YEAR.search(segment)),
            bool(_HASHED.search(before)),
        ],
        float,
    )


def typed_features(before: str, segment: str) -> np.ndarray:
    """A row for each learned type: the segment's features in the columns of that type."""
    return np.kron(np.eye(len(LEARNED)), segment_features(before, segment))


def candidates(text: str) -> list[tuple[int, int]]:
    """Segments that may be credentials or phone numbers.

    These are runs of key characters with a digit or a cue, whole and cut at each ``=`` inside, and groups of digits. Their
    total length is in proportion to the text, whatever it holds.
    """
    found = [m.span() for m in _GROUPS.finditer(text)]
    for m in _RUN.finditer(text):
        cuts = [m.start() + e.end() for e in re.finditer("=(?=[^=])", m[0])]
        parts = [*zip([m.start(), *cuts], [*(c - 1 for c in cuts), m.end()])] + [m.span()] * bool(cuts)
        for start, end in parts:
            if end - start >= 8 and (_DIGIT.search(text, start, end) or _CUE.search(text[max(0, start - _BEFORE) : start])):
                found.append((start, end))
    return found


def best_segments(scored: list[tuple[int, int, int, float]]) -> list[Span]:
    """The disjoint segments with the highest sum of scores; text outside any segment scores 0."""
    scored = sorted(scored, key=lambda s: (s[1], s[0]))
    best = [0.0]
    before = np.searchsorted([s[1] for s in scored], [s[0] for s in scored], "right").tolist()
    for (_, _, _, score), i in zip(scored, before):
        best.append(max(best[-1], best[i] + score))
    chosen, k = [], len(scored)
    while k:
        if best[k] > best[k - 1]:
            chosen.append(scored[k - 1][:3])
            k = before[k - 1]
        else:
            k -= 1
    return chosen[::-1]


def fit_weights(examples: list[tuple[str, Span | None]], steps: int = 150, rate: float = 0.5, decay: float = 1e-3) -> np.ndarray:
    """Maximum-likelihood weights from texts with at most one learned span each.

    The likelihood is that of the right segmentation and types among all segmentations
    of the text; a forward pass sums over them.
    """
    cases = []
    for text, truth in examples:
        spans = sorted(candidates(text), key=lambda s: (s[1], s[0]))
        if spans:
            features = np.concatenate([typed_features(text[max(0, a - _BEFORE) : a], text[a:b]) for a, b in spans])
            typed = [(a, b, kind) for a, b in spans for kind in LEARNED]
            overlap = np.array([[a[0] < b[1] and b[0] < a[1] for b in typed] for a in typed])
            cases.append((features, overlap, np.array([s == truth for s in typed], float)))
    weights = np.zeros(cases[0][0].shape[1])
    for _ in range(steps):
        slope = -decay * weights
        for features, overlap, truth in cases:
            slope += (truth - _marginals(features @ weights, overlap)) @ features / len(cases)
        weights += rate * 10 * slope
    return weights


def _marginals(scores: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    """The probability of each segment over all sets of disjoint segments, which are ordered by their ends."""
    weight = np.exp(np.clip(scores, -30, 30))
    n = len(weight)
    ahead, behind = np.ones(n + 1), np.ones(n + 1)
    before = [next((j for j in range(k, 0, -1) if not overlap[k, j - 1]), 0) for k in range(n)]
    for k in range(n):
        ahead[k + 1] = ahead[k] + weight[k] * ahead[before[k]]
    inside = np.zeros(n)
    behind = np.zeros(n + 1)
    behind[n] = 1.0
    for k in range(n - 1, -1, -1):
        inside[k] = behind[k + 1] * weight[k] * ahead[before[k]] / ahead[n]
        behind[k] += behind[k + 1]
        behind[before[k]] += behind[k + 1] * weight[k]
    return inside


@functools.lru_cache(maxsize=1)
def default_weights() -> np.ndarray:
    """Weights fitted on made-up credentials and phone numbers of common forms and made-up look-alikes."""
    rng = np.random.default_rng(11)

    def draw(letters: str, n: int) -> str:
        return "".join(rng.choice(list(letters), n))

    low, up, num = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    examples: list[tuple[str, Span | None]] = []
    for k in range(80):
        word = " ".join(draw(low, n) for n in rng.integers(2, 9, 3))
        secrets = [
            (" ", draw(up + "234567", 20)), (' token = "', draw("0123456789abcdef", 40)), (" password=", draw("0123456789abcdef", int(rng.integers(8, 33)))),
            (" ", draw(low + up + num, int(rng.integers(24, 49)))), (" secret: ", draw(low + up + num, int(rng.integers(8, 20)))), (" pwd=", draw(low, 6) + draw(num, 3)),
        ]
        plain = [
            draw(low, int(rng.integers(8, 22))), draw(num, int(rng.integers(8, 20))), draw(low, 6) + "-" + draw(low, 7) + "-" + draw(num, 1), f"{rng.integers(1900, 2100)}-{rng.integers(10, 13)}-{rng.integers(10, 29)}",
            draw(low, 5) + "_" + draw(low, 4) + draw(num, 2), draw(up, 9), draw(low, 9) + draw(num, 1), draw(num, 4) + "/" + draw(num, 4), "id=" + draw(num, 9),
            f"{rng.integers(1900, 2100)}-{rng.integers(1900, 2100)}", f"{rng.integers(10, 31)}.{rng.integers(10, 13)}.{rng.integers(1900, 2100)}", "commit " + draw("0123456789abcdef", 40),
            f"{draw(num, 2)}.{draw(num, 2)}-{draw(num, 2)}.{draw(num, 2)}", f"{draw(num, 2)}-{draw(num, 2)} {draw(num, 2)}", f"{rng.integers(1900, 2100)}-{rng.integers(10, 13)}-{rng.integers(10, 29)} {draw(num, 2)}",
            "sha256: " + draw("0123456789abcdef", 64), draw(num, 3) + " " + draw(num, 3), draw(num, 4) + " " + draw(num, 4) + " " + draw(num, 4) + " " + draw(num, 4),
        ]
        phones = [
            (" ", f"({draw(num, 3)}) {draw(num, 3)}-{draw(num, 4)}"), (" call ", f"{draw(num, 3)}-{draw(num, 3)}-{draw(num, 4)}"), (" ", f"{draw(num, 3)}.{draw(num, 3)}.{draw(num, 4)}"),
            (" tel. ", f"0{draw(num, 2)} {draw(num, 4)} {draw(num, 4)}"), (" phone: ", f"0{draw(num, 3)}/{draw(num, 3)} {draw(num, 3)}"), (" ", f"{draw(num, 3)}-{draw(num, 3)}-{draw(num, 4)}"),
        ]
        lead, secret = secrets[k % len(secrets)]
        start = len(word + lead)
        examples.append((word + lead + secret + '" ' + word, (start, start + len(secret), LEARNED[1])))
        lead, phone = phones[k % len(phones)]
        start = len(word + lead)
        examples.append((word + lead + phone + " " + word, (start, start + len(phone), LEARNED[0])))
        examples += [(f"{word} {plain[(5 * k + j) % len(plain)]} {word}", None) for j in range(5)]
    return fit_weights(examples)


def find_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Pattern matches, and those together with those that the field adds; both by kind, then start."""
    base = base_spans(text)
    fixed = 1e6  # no sum of learned scores outweighs a pattern match
    scored = []
    for start, end in candidates(text):
        scores = typed_features(text[max(0, start - _BEFORE) : start], text[start:end]) @ weights
        scored += [(start, end, kind, float(score)) for kind, score in zip(LEARNED, scores) if score > 0]
    added: list[Span] = []
    if scored:
        taken = set(base)
        added = [s for s in best_segments(scored + [(*s, fixed) for s in base]) if s not in taken]
        added = [s for s in added if not any(s[0] < b[1] and b[0] < s[1] for b in base)]
    return base, sorted(base + added, key=lambda s: (s[2], s[0]))


def spell(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


_SPAN_FIELDS = "array<struct<kind:string,start:int,end:int>>"


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Finds personal data in every text: ``(key, base, spans)``.

    Both are arrays of ``(kind, start, end)`` in code points, end exclusive, by kind
    in the order of ``KINDS`` and then start. ``base`` holds the pattern matches;
    ``spans`` has the field's too. Null and empty texts have none. Other columns
    of ``docs`` are ignored.
    """
    weights = default_weights()
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            at = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _WORTH_READING), False).to_numpy(zero_copy_only=False))
            base: list[list[dict]] = [[]] * batch.num_rows
            spans: list[list[dict]] = [[]] * batch.num_rows
            for row in at.tolist():
                for out, found in zip((base, spans), find_spans(texts[row].as_py(), weights)):
                    out[row] = [{"kind": KINDS[k], "start": a, "end": b} for a, b, k in found]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(base, pa.list_(kind)), pa.array(spans, pa.list_(kind))], ["id", "base", "spans"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, f"`{key}` long, base {_SPAN_FIELDS}, spans {_SPAN_FIELDS}")


def mask_text(text: str, weights: np.ndarray) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, end = [], 0
    for start, stop, kind in sorted(find_spans(text, weights)[1]):
        if start >= end:
            out += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join(out) + text[end:]


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``[EMAIL]``; all else stays as it is."""
    weights = default_weights()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and mask_text(t, weights) for t in batch.column(text).to_pylist()]
            yield batch.set_column(batch.schema.get_field_index(text), text, pa.array(texts, batch.schema.field(text).type))

    return docs.mapInArrow(run, docs.schema)

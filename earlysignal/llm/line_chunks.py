"""Removal of passages of lines that repeat anywhere in a corpus.

A chunk is a run of whole lines that just exceeds ``MIN_WORDS`` words. One begins at every line and one ends at
every line, so which chunks a passage has depends on the passage alone, and together they cover it from its first line
to its last, whatever stands around it. Chunks are counted by a digest of their bytes over the whole corpus; the first of
each stays, and the lines of the others go. Each line that goes so has an equal one at an earlier place, and no line
vanishes from the corpus. Shorter runs, such as a heading or two imports that many texts share, are no passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlysignal.llm.sampling import stored

#: A passage has more words than this.
MIN_WORDS = 50
#: Similarity in words at which a text counts as a copy of an earlier one.
COPY_PERCENT = 75

# Up to three letters count as a word in scripts that put no spaces between words.
_UNSPACED = r"\u3400-\u9FFF\u3040-\u30FF\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\x{20000}-\x{3FFFF}"
_WORD = rf"[^\s{_UNSPACED}]++|[{_UNSPACED}]{{1,3}}+"
_WORD_CHARACTER = r"[\p{L}\p{N}]"


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for the row."""
    return F.transform(F.array(value), body)[0]


def word_counts(lines: Column) -> Column:
    """Words of each line; lines without a letter or digit have none."""
    return F.transform(lines, lambda line: F.when(line.rlike(_WORD_CHARACTER), F.regexp_count(line, F.lit(_WORD))).otherwise(0))


def line_chunks(lines: Column, counts: Column, min_words: int = MIN_WORDS) -> Column:
    """The chunks of a text, as strings ``first line:last line:digest``; they begin and end with a line that has words."""

    def reach(part: Column) -> Column:
        """How many lines of ``part`` together exceed the limit; null if all of them do not."""
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
        step = F.aggregate(part, start, lambda a, n: F.when(a["words"] > min_words, a).otherwise(F.struct((a["words"] + n).alias("words"), (a["lines"] + 1).alias("lines"))))
        return _with(step, lambda a: F.when(a["words"] > min_words, a["lines"]))

    def build(at: Column) -> Column:
        # Each of these lines has a word, so no more than min_words + 1 of them are needed.
        worded, most = F.transform(at, lambda i: F.get(counts, i)), min_words + 1
        ahead = F.transform(at, lambda i, k: F.struct(i.alias("first"), F.get(at, k + reach(F.slice(worded, k + 1, most)) - 1).alias("last")))
        back = F.transform(at, lambda i, k: F.struct(F.get(at, k - reach(F.reverse(F.slice(worded, F.greatest(k + 2 - most, F.lit(1)), F.least(k + 1, F.lit(most))))) + 1).alias("first"), i.alias("last")))
        spans = F.array_distinct(F.filter(F.concat(ahead, back), lambda c: c["first"].isNotNull() & c["last"].isNotNull()))
        return F.transform(spans, lambda c: F.concat_ws(":", c["first"], c["last"], F.md5(F.array_join(F.slice(lines, c["first"] + 1, c["last"] - c["first"] + 1), "\n").cast("binary"))))

    places = F.filter(F.transform(counts, lambda n, i: F.when(n > 0, i)), lambda i: i.isNotNull())
    return _with(places, build)


def _part(chunk: Column, k: int) -> Column:
    return F.split_part(chunk, F.lit(":"), F.lit(k)).cast("int")


def _lines_of(chunks: Column) -> Column:
    return F.array_distinct(F.flatten(F.transform(chunks, lambda c: F.sequence(_part(c, 1), _part(c, 2)))))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def _without(text: Column, marks: Column, firsts: Column, source_words: Column, min_words: int, keep_copies: bool) -> Column:
    """The text without the lines of its marked chunks, and the number of runs of lines that went."""

    def cut(x: Column) -> Column:
        lines, counts = x["lines"], x["counts"]
        own = _with(line_chunks(lines, counts, min_words), lambda c: F.struct(F.array_intersect(c, marks).alias("gone"), F.array_intersect(c, firsts).alias("kept")))
        # Marks of another text under the same key differ in place or digest.
        gone = _with(own, lambda o: F.array_except(_lines_of(o["gone"]), _lines_of(o["kept"])))

        def rest(gone: Column) -> Column:
            left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
            return F.struct(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n").alias("text"), F.size(F.array_except(gone, F.transform(gone, lambda i: i + 1))).alias("removed"))

        def judged(gone: Column) -> Column:
            shared = _total(F.transform(gone, lambda i: F.get(counts, i)))
            is_copy = 100 * shared >= COPY_PERCENT * (_total(counts) + source_words - shared)
            return F.when(is_copy, F.struct(F.array_join(lines, "\n").alias("text"), F.lit(0).alias("removed"))).otherwise(rest(gone))

        return _with(gone, judged if keep_copies else rest)

    return _with(_with(F.split(text, "\n", -1), lambda lines: F.struct(lines.alias("lines"), word_counts(lines).alias("counts"))), cut)


def remove_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, keep_copies: bool = False) -> DataFrame:
    """Returns ``docs`` without repeated passages in ``text``, and ``removed_chunks``, the number of runs of lines taken out.

    A passage is a run of whole lines with more than ``min_words`` words. Of equal ones, that with the smallest key, and in it
    the earliest, stays whole; the text of an exact copy can so become empty. With ``keep_copies``, a text that shares
    ``COPY_PERCENT`` of its words with one earlier text is left as it is, for a search for near duplicates to judge. Null texts stay
    null, and rows with a null key are left as they are. Rows that repeat a key and text lose the same passages. Other columns
    pass through, but for an older ``removed_chunks``.
    """
    lines = _with(F.split(text, "\n", -1), lambda lines: F.struct(lines.alias("lines"), word_counts(lines).alias("counts")))
    found = docs.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_doc"), _with(lines, lambda x: F.struct(line_chunks(x["lines"], x["counts"], min_words).alias("chunks"), _total(x["counts"]).alias("words"))).alias("_x")
    )
    placed = stored(found.select("_doc", F.col("_x.words").alias("_words"), F.explode("_x.chunks").alias("_chunk")).select(
        "_doc", "_words", _part(F.col("_chunk"), 1).alias("_at"), _part(F.col("_chunk"), 2).alias("_end"), F.unhex(F.split_part("_chunk", F.lit(":"), F.lit(3))).alias("_digest"),
    ), "chunks")
    first = F.min(F.struct("_doc", "_at", "_end", "_words")).alias("_first")
    repeated = placed.groupBy("_digest").agg(F.count("*").alias("_n"), first).filter("_n > 1").select("_digest", "_first")
    place, origin = F.struct("_doc", "_at"), F.struct("_first._doc", "_first._at")

    def spelled(at: str, end: str) -> Column:
        return F.concat_ws(":", at, end, F.lower(F.hex("_digest")))

    # A copy that overlaps its first occurrence, as in a line said three times, must leave that one whole.
    overlaps = (F.col("_doc") == F.col("_first._doc")) & (F.col("_at") <= F.col("_first._end"))
    marks = placed.join(repeated, "_digest").filter(place > origin).groupBy("_doc").agg(
        F.collect_set(spelled("_at", "_end")).alias("_marks"), F.collect_set(F.when(overlaps, spelled("_first._at", "_first._end"))).alias("_firsts"),
        F.mode(F.struct("_first._doc", "_first._words")).alias("_source"),
    )
    rows = docs.select(F.col(key).alias("_doc"), F.struct("*").alias("_row")).join(marks, "_doc", "left")
    rest = _without(F.col("_row")[text], F.col("_marks"), F.col("_firsts"), F.col("_source._words"), min_words, keep_copies)
    rows = rows.select("_row", F.when(F.col("_marks").isNotNull(), rest).alias("_rest"))
    return rows.select(
        *[F.coalesce("_rest.text", F.col("_row")[c]).alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns if c != "removed_chunks"],
        F.coalesce("_rest.removed", F.lit(0)).alias("removed_chunks"),
    )

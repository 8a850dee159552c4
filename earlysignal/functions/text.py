"""Text column builders: sentiment inputs, lengths and word counts.

White space means every Unicode kind (spaces, tabs, line breaks, no-break and
ideographic spaces), the same set Python's ``str.strip`` removes, so text
cleaned here matches text cleaned by the review tooling around it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space: ASCII controls \t \n \v \f \r, the
# separators \x1c-\x1f, space, NEL, no-break space, Ogham space, the
# typographic spaces U+2000-U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WS_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
NON_WS_CLASS = r"[^\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# The same characters one by one, for trimming.
WS_CHARS = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Removes leading and trailing white space of every Unicode kind."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def or_empty(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def last_chars(c: Column | str, n: int) -> Column:
    """The last ``n`` code points of a string, or all of it when shorter."""
    c = _col(c)
    return F.when(F.char_length(c) <= n, c).otherwise(F.substring(c, -n, n))


def first_chars(c: Column | str, n: int) -> Column:
    """The first ``n`` code points of a string."""
    return F.substring(_col(c), 1, n) if n > 0 else F.lit("")


def review_tail(title: Column | str = "title", body: Column | str = "text", n: int = 500) -> Column:
    """The sentiment input: stripped title, ". ", stripped last ``n`` body characters.

    Null parts count as empty, so two null parts give ".".
    """
    t = ustrip(or_empty(title))
    b = ustrip(last_chars(or_empty(body), n))
    return ustrip(F.concat(t, F.lit(". "), b))


def build_text(
    title: Column | str,
    body: Column | str | None,
    head: int | None = None,
    tail: int | None = None,
) -> Column:
    """Title plus a truncated body, for comparing truncations of one review.

    Without ``head`` the whole body is used. With ``head`` only, the first
    ``head`` characters. With both, the first ``head`` and the last ``tail``
    characters joined by ". " (so ``head=0`` gives "title. . tail"). A ``tail``
    without ``head`` is ignored.
    """
    t = ustrip(or_empty(title))
    b = F.lit("") if body is None else or_empty(body)
    if head is not None:
        front = first_chars(b, head)
        if tail is not None:
            back = last_chars(b, tail)
            b = ustrip(F.concat(ustrip(front), F.lit(". "), ustrip(back)))
        else:
            b = ustrip(front)
    return ustrip(F.concat(t, F.lit(". "), ustrip(b)))


def join_text(title: Column | str = "title", body: Column | str = "text") -> Column:
    """Title, one space, body; nulls become empty and nothing is trimmed."""
    return F.concat(or_empty(title), F.lit(" "), or_empty(body))


def char_count(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(_col(c), F.lit(f"{NON_WS_CLASS}+"))


def tokens(c: Column | str) -> Column:
    """White-space separated tokens, without empty strings."""
    return F.filter(F.split(ustrip(or_empty(c)), f"{WS_CLASS}+"), lambda x: x != F.lit(""))

"""VADER-style compound sentiment as Spark column expressions.

The scorer follows the rule set of Hutto and Gilbert (ICWSM 2014): lexicon
valences adjusted for booster and dampener words in the three preceding
tokens, emphasis by capitals, negation in the three preceding tokens, the
contrastive "but", "least", and exclamation and question-mark emphasis, then
normalized with s / sqrt(s^2 + 15) and rounded to four decimals. Idiom
special cases and emoji descriptions are not applied, so scores are
VADER-style rather than identical to any one VADER release.

Spark hands the texts to ``compound`` in Arrow batches. It looks up every token once and
applies the rules only to tokens with a valence, a small part of most texts. The lexicon
travels with the function (small lexicons, size checked) or, at any size, each text gets the
valences of its own tokens from a join; see ``with_sentiment`` and ``score_by_join``.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlysignal.functions.text import tokens as split_tokens

# Rule constants of the VADER method: booster increment and decrement,
# all-caps emphasis, negation scalar, normalization alpha, and emphasis per
# exclamation mark (at most four count) and per question mark.
B_INCR = 0.293
B_DECR = -0.293
C_INCR = 0.733
N_SCALAR = -0.74
ALPHA = 15.0
EXCLAMATION_STEP = 0.292
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18
QUESTION_CAP = 0.96

# Words that negate a following sentiment word (VADER's negation list).
NEGATIONS = (
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt",
    "ain't", "aren't", "can't", "couldn't", "daren't", "didn't", "doesn't",
    "dont", "hadnt", "hasnt", "havent", "isnt", "mightnt", "mustnt", "neither",
    "don't", "hadn't", "hasn't", "haven't", "isn't", "mightn't", "mustn't",
    "neednt", "needn't", "never", "none", "nope", "nor", "not", "nothing", "nowhere",
    "oughtnt", "shant", "shouldnt", "uhuh", "wasnt", "werent",
    "oughtn't", "shan't", "shouldn't", "uh-uh", "wasn't", "weren't",
    "without", "wont", "wouldnt", "won't", "wouldn't", "rarely", "seldom", "despite",
)

# Intensity boosters (VADER's booster list; each adds B_INCR).
BOOSTERS = (
    "absolutely", "amazingly", "awfully", "completely", "considerable", "considerably",
    "decidedly", "deeply", "effing", "enormous", "enormously", "entirely", "especially",
    "exceptional", "exceptionally", "extreme", "extremely", "fabulously", "flipping",
    "flippin", "frackin", "fracking", "fricking", "frickin", "frigging", "friggin",
    "fully", "fuckin", "fucking", "fuggin", "fugging", "greatly", "hella", "highly",
    "hugely", "incredible", "incredibly", "intensely", "major", "majorly", "more", "most",
    "particularly", "purely", "quite", "really", "remarkably", "so", "substantially",
    "thoroughly", "total", "totally", "tremendous", "tremendously", "uber",
    "unbelievably", "unusually", "utter", "utterly", "very",
)

# Intensity dampeners (VADER's dampener list; each adds B_DECR).
DAMPENERS = (
    "almost", "barely", "hardly", "just enough", "kind of", "kinda", "kindof", "kind-of",
    "less", "little", "marginal", "marginally", "occasional", "occasionally", "partly",
    "scarce", "scarcely", "slight", "slightly", "somewhat", "sort of", "sorta", "sortof",
    "sort-of",
)

# ASCII punctuation stripped from token ends (Python's string.punctuation).
PUNCTUATION = string.punctuation

DEFAULT_MAX_LITERAL_LEXICON = 50_000


#: Valences by lower-case token.
Lookup = Mapping[str, float]

_NEGATIONS = frozenset(NEGATIONS)
_BOOSTS = dict.fromkeys(BOOSTERS, B_INCR) | dict.fromkeys(DAMPENERS, B_DECR)
_DECAY = (1.0, 1.0, 0.95, 0.9)


def lexicon_literal(lexicon: DataFrame, max_entries: int = DEFAULT_MAX_LITERAL_LEXICON) -> Lookup:
    """The lexicon as a dictionary that is sent along with the query, after checking its size.

    A sentiment lexicon is a fixed dimension table (thousands of words); its
    size does not grow with the review log. The count is checked before the
    rows are collected, and larger lexicons must use ``score_by_join``.
    """
    n = lexicon.count()
    if n > max_entries:
        raise ValueError(f"lexicon has {n} entries, above the literal-map limit {max_entries}; use score_by_join")
    rows = lexicon.select(F.lower("token").alias("token"), "valence").collect()
    return {r["token"]: float(r["valence"]) for r in rows if r["token"] is not None}


def scoring_tokens(text: Column) -> Column:
    """Tokens with edge punctuation removed unless that leaves two characters or fewer.

    Short tokens keep their punctuation so emoticons such as ":)" survive.
    """
    tokens = split_tokens(text)
    bare = F.transform(tokens, lambda t: F.btrim(t, F.lit(PUNCTUATION)))
    return F.zip_with(tokens, bare, lambda t, s: F.when(F.char_length(s) <= 2, t).otherwise(s))


def _is_upper(token: str) -> bool:
    return token.upper() == token and token.lower() != token


def _bare(token: str) -> str:
    """The same token as in ``scoring_tokens``."""
    bare = token.strip(PUNCTUATION)
    return token if len(bare) <= 2 else bare


class LowerTokens(dict[str, str]):
    """Tokens as the lexicon has them, by the token in the text; texts share most words, so each is worked out once."""

    def __missing__(self, token: str) -> str:
        low = self[token] = _bare(token).lower()
        return low


#: Words that change the valence of one of the three tokens after them, as any word with "n't" does.
_MODIFIERS = frozenset({*_BOOSTS, *_NEGATIONS, "no", "least"})


def _token_score(i: int, tokens: list[str], low: list[str], valence: Lookup, cap_diff: bool) -> float:
    """The valence of token ``i`` after the rules that read the three tokens before it and the next one."""
    word, following = low[i], low[i + 1] if i + 1 < len(low) else None
    if word in _BOOSTS or (word == "kind" and following == "of"):
        return 0.0

    v = valence[word]
    near_words = low[i - 3 if i > 3 else 0 : i]
    if _MODIFIERS.isdisjoint(near_words) and "n't" not in " ".join(near_words):
        v = 0.0 if word == "no" and following in valence else v
        return v + (C_INCR if v > 0 else -C_INCR) if cap_diff and _is_upper(tokens[i]) else v

    def emphasis(k: int, v: float) -> float:
        """What capitals of the token ``k`` places before add."""
        return (C_INCR if v > 0 else -C_INCR) if cap_diff and _is_upper(tokens[i - k]) else 0.0

    before = ["", *(low[i - k] if i >= k else "" for k in (1, 2, 3))]
    if before[1] == "no" or before[2] == "no" or (before[3] == "no" and before[1] in ("or", "nor")):
        v *= N_SCALAR
    elif word == "no" and following in valence:
        v = 0.0
    v += emphasis(0, v)
    for k in range(1, min(i, 3) + 1):
        near, between = before[k], before[1:k]
        if near in valence:
            continue
        boost = _BOOSTS.get(near)
        if boost is not None:
            v += ((-boost if v < 0 else boost) + emphasis(k, v)) * _DECAY[k]
        if near == "never" and ("so" in between or "this" in between):
            v *= 1.25
        elif (near in _NEGATIONS or "n't" in near) and not (near == "without" and "doubt" in between):
            v *= N_SCALAR
    if before[1] == "least" and "least" not in valence and (i == 1 or before[2] not in ("at", "very")):
        v *= N_SCALAR
    return v


def compound(text: str, valence: Lookup, lower: LowerTokens | None = None) -> float:
    """The compound score of one text, not yet rounded; 0 without any token that has a valence. ``lower`` is shared by texts."""
    tokens = text.split()
    low = list(map((LowerTokens() if lower is None else lower).__getitem__, tokens))
    found = [i for i, t in enumerate(low) if t in valence]
    if not found:
        return 0.0
    # Capitals stand out only in a text that has other tokens too.
    cap_diff = any(not _is_upper(t) for t in tokens)
    but = low.index("but") if "but" in low else None
    total = 0.0
    for i in found:
        v = _token_score(i, tokens, low, valence, cap_diff)
        total += v if but is None or i == but else v * (0.5 if i < but else 1.5)
    questions = text.count("?")
    emphasis = min(text.count("!"), EXCLAMATION_MAX) * EXCLAMATION_STEP
    emphasis += QUESTION_CAP if questions > 3 else questions * QUESTION_STEP if questions > 1 else 0.0
    total += emphasis if total > 0 else -emphasis if total < 0 else 0.0
    return total / math.sqrt(total * total + ALPHA)


def spread(df: DataFrame) -> DataFrame:
    """Deals rows evenly to all task slots, as scoring a text costs far more than moving it."""
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def with_sentiment(df: DataFrame, text: Column, valence: Lookup, out_col: str = "compound") -> DataFrame:
    """Adds the compound score of ``text`` by a small lexicon; blank text scores 0."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        lower = LowerTokens()  # one for each batch, so that it stays small
        return pd.Series([compound(t, valence, lower) for t in texts], dtype="float64")

    return df.withColumn(out_col, F.bround(score(F.coalesce(text, F.lit(""))), 4))


def score_by_join(df: DataFrame, text_col: str, lexicon: DataFrame, out_col: str = "compound") -> DataFrame:
    """Compound scores for a lexicon of any size, by joining exploded tokens.

    Each row gets a row id; its distinct tokens are exploded, joined to the
    lexicon in lower case, and gathered back with their valences. The gather
    groups by row id, so a group holds one text's tokens.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series, words: pd.Series, valences: pd.Series) -> pd.Series:
        return pd.Series([compound(t, dict(zip(w, v))) for t, w, v in zip(texts, words, valences)], dtype="float64")

    keyed = df.withColumn("_rid", F.monotonically_increasing_id())
    words = F.array_distinct(F.transform(scoring_tokens(F.col(text_col)), F.lower))
    lex = lexicon.select(F.lower("token").alias("_low"), F.col("valence").alias("_val")).dropna()
    found = keyed.select("_rid", F.explode(words).alias("_low")).join(lex, "_low")
    gathered = found.groupBy("_rid").agg(F.collect_list(F.struct("_low", "_val")).alias("_arr"))
    arr = F.coalesce("_arr", F.array().cast("array<struct<_low:string,_val:double>>"))
    scored = score(F.coalesce(text_col, F.lit("")), arr["_low"], arr["_val"])
    return keyed.join(gathered, "_rid", "left").withColumn(out_col, F.bround(scored, 4)).drop("_rid", "_arr")


def polarity_flags(score: Column, cut: float = 0.05, inclusive: bool = True) -> tuple[Column, Column, Column]:
    """Positive, negative and neutral 0/1 flags of a compound score."""
    if inclusive:
        pos = score >= cut
        neg = score <= -cut
    else:
        pos = score > cut
        neg = score < -cut
    neu = ~pos & ~neg
    return pos.cast("int"), neg.cast("int"), neu.cast("int")

"""Per-review sentiment and its per-family and per-star summaries."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlysignal.config import POLARITY_CUT_28D, RULES_28D, CurationRules
from earlysignal.functions.sentiment import Lookup, polarity_flags, spread, with_sentiment
from earlysignal.functions.text import build_text, review_tail
from earlysignal.functions.time import epoch_seconds, seconds_to_day


def early_reviews(reviews: DataFrame, kept: DataFrame, rules: CurationRules = RULES_28D, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Reviews of kept families with day offset ``d`` in [lo, hi] (default: the early window)."""
    lo = rules.early_lo if lo is None else lo
    hi = rules.early_hi if hi is None else hi
    d = (seconds_to_day(epoch_seconds("timestamp")) - seconds_to_day("launch_sec")).cast("int")
    return reviews.join(kept, rules.key, "inner").withColumn("d", d).filter(F.col("d").between(lo, hi))


def score_reviews(df: DataFrame, valence: Lookup, tail_chars: int | None = 500, cut: float = POLARITY_CUT_28D) -> DataFrame:
    """Adds ``review_tail``, its ``compound`` score and inclusive polarity flags; without ``tail_chars`` the whole body counts."""
    read = build_text("title", "text") if tail_chars is None else review_tail("title", "text", tail_chars)
    df = spread(df).withColumn("review_tail", read)
    df = with_sentiment(df, F.col("review_tail"), valence, "compound")
    pos, neg, neu = polarity_flags(F.col("compound"), cut, inclusive=True)
    return df.withColumn("sent_pos", pos).withColumn("sent_neg", neg).withColumn("sent_neu", neu)


def sentiment_features(scored: DataFrame, key: str = "parent_asin", *more: Column) -> DataFrame:
    """Per family: mean, sample std, p95 and p05 of compound, and polarity fractions; ``more`` aggregates share the pass.

    Exact percentiles keep a map of value counts per family; compound scores
    have four decimals, so a family's state holds at most 20,001 entries
    however many reviews it has, and Spark combines it map-side.
    """
    c = F.col("compound")
    return scored.groupBy(key).agg(
        F.avg(c).alias("vader_mean_28d"),
        F.stddev_samp(c).alias("vader_std_28d"),
        F.avg("sent_pos").alias("pct_pos_28d"),
        F.avg("sent_neg").alias("pct_neg_28d"),
        F.avg("sent_neu").alias("pct_neu_28d"),
        F.percentile(c, 0.95).alias("vader_p95_28d"),
        F.percentile(c, 0.05).alias("vader_p05_28d"),
        *more,
    )


def sentiment_mismatch(scored: DataFrame) -> DataFrame:
    """Counts and percents, of all scored reviews, whose sentiment contradicts the stars."""
    r = F.col("rating")
    cases = [
        ("one_star_positive", (r == 1.0) & (F.col("sent_pos") == 1)),
        ("five_star_negative", (r == 5.0) & (F.col("sent_neg") == 1)),
        ("low_star_positive", r.isin(1.0, 2.0) & (F.col("sent_pos") == 1)),
        ("high_star_negative", r.isin(4.0, 5.0) & (F.col("sent_neg") == 1)),
    ]
    agg = scored.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(cond).alias(name) for name, cond in cases])
    rows = [
        F.struct(F.lit(name).alias("mismatch"), F.col(name).alias("reviews"), F.col("n").alias("early_reviews"),
                 F.when(F.col("n") > 0, F.col(name) * 100.0 / F.col("n")).alias("pct"))
        for name, _ in cases
    ]
    return agg.select(F.inline(F.array(*rows)))


def polarity_by_rating(scored: DataFrame) -> DataFrame:
    """Percent negative, neutral and positive sentiment within each star rating."""
    return scored.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        (F.avg("sent_neg") * 100.0).alias("pct_negative"),
        (F.avg("sent_neu") * 100.0).alias("pct_neutral"),
        (F.avg("sent_pos") * 100.0).alias("pct_positive"),
    ).orderBy("rating")


def rule_flags(features: DataFrame, cut: float) -> Column:
    """The no-model rule: early mean sentiment above ``cut`` with at least three early reviews."""
    return F.coalesce(F.col("vader_mean_28d") > cut, F.lit(False)) & (F.col("reviews_28d") >= 3)


def rule_baseline(features: DataFrame, cuts=(0.6,), eps: float = 1e-8) -> DataFrame:
    """Precision and recall of the sentiment rule against the success label, per cut."""
    cut_rows = F.array(*[F.lit(float(c)) for c in cuts])
    x = features.select("vader_mean_28d", "reviews_28d", "success_label", F.explode(cut_rows).alias("cut"))
    flag = F.coalesce(F.col("vader_mean_28d") > F.col("cut"), F.lit(False)) & (F.col("reviews_28d") >= 3)
    y = F.col("success_label") == 1
    agg = x.groupBy("cut").agg(
        F.count(F.lit(1)).alias("families"),
        F.count_if(flag).alias("flagged"),
        F.count_if(flag & y).alias("tp"),
        F.count_if(flag & ~y).alias("fp"),
        F.count_if(~flag & y).alias("fn"),
    )
    return agg.select(
        "cut", "families", "flagged", "tp", "fp", "fn",
        (F.col("tp") / (F.col("tp") + F.col("fp") + eps)).alias("precision"),
        (F.col("tp") / (F.col("tp") + F.col("fn") + eps)).alias("recall"),
        (F.col("flagged") / F.col("families")).alias("fraction_flagged"),
    ).orderBy("cut")


TRUNCATIONS = [
    ("title_only", dict(body=False)),
    ("title_300", dict(head=300)),
    ("title_500", dict(head=500)),
    ("title_800", dict(head=800)),
    ("title_tail_500", dict(head=0, tail=500)),
    ("title_250_tail_300", dict(head=250, tail=300)),
    ("full_text", dict()),
]


def truncation_study(sample: DataFrame, valence: Lookup) -> DataFrame:
    """Spearman agreement of compound scores between text truncations of the same reviews.

    Each review gets a row id and is
    checkpointed so ids stay fixed; the truncations are scored in long form
    with one scorer expression, pivoted back to one column per truncation,
    checkpointed again, ranked with tie-averaged global ranks, and every pair
    of truncations is correlated once on those ranks. A truncation has at most
    20,001 different scores, so each table of ranks is small enough to broadcast.
    """
    from earlysignal.functions.text import build_text
    from earlysignal.operators.ranking import average_ranks
    from earlysignal.operators.stats import guarded_corr
    from earlysignal.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(sample.sparkSession)
    keyed = sample.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    variants = []
    for name, opt in TRUNCATIONS:
        body = None if opt.get("body") is False else F.col("text")
        variants.append(F.struct(F.lit(name).alias("variant"), build_text(F.col("title"), body, opt.get("head"), opt.get("tail")).alias("txt")))
    long = keyed.select("_rid", F.explode(F.array(*variants)).alias("v")).select("_rid", "v.variant", "v.txt")
    scored = with_sentiment(long, F.col("txt"), valence, "compound")
    names = [n for n, _ in TRUNCATIONS]
    wide = scored.groupBy("_rid").pivot("variant", names).agg(F.first("compound")).checkpoint(eager=True)
    ranked = wide
    for name in names:
        ranked = ranked.join(F.broadcast(average_ranks(wide, name, f"_r_{name}")), name, "left")
    pairs = list(itertools.combinations_with_replacement(names, 2))
    # A row for each pair keeps the aggregation small enough for Spark to compile.
    ranks = [F.struct(F.lit(f"{a}/{b}").alias("pair"), F.col(f"_r_{a}").alias("x"), F.col(f"_r_{b}").alias("y")) for a, b in pairs]
    by_pair = ranked.select(F.inline(F.array(*ranks))).groupBy("pair").agg(guarded_corr("x", "y").alias("spearman"), F.count("*").alias("n"))
    found = by_pair.agg(F.map_from_entries(F.collect_list(F.struct("pair", "spearman"))).alias("m"), F.coalesce(F.max("n"), F.lit(0)).alias("n"))
    rows = [
        F.struct(F.lit(a).alias("variant_a"), F.lit(b).alias("variant_b"), F.try_element_at("m", F.lit(f"{a}/{b}" if (a, b) in pairs else f"{b}/{a}")).alias("spearman"))
        for a in names for b in names
    ]
    return found.select("n", F.inline(F.array(*rows))).select("variant_a", "variant_b", "spearman", F.col("n").alias("reviews"))

"""The 90-day variant pipeline: window, per-variant features, tiers and the product table.

Grain is the variant (``asin``); offsets are whole elapsed 24-hour periods
from the variant's first review; the window keeps variants launched in 2013
or later and reviews within 90 days of launch. All per-variant features are
one aggregation over the window rows; the sentiment block is a second one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlysignal.config import POLARITY_CUT_90D, RULES_90D, MarketRules
from earlysignal.functions.bins import bucket_table
from earlysignal.functions.sentiment import Lookup, spread, with_sentiment
from earlysignal.functions.text import NON_WS_CLASS, char_count, join_text, word_count
from earlysignal.functions.time import elapsed_days, epoch_day, utc_year_of_day
from earlysignal.operators.profile import one_meta_row, store_top_grouping, variant_launch
from earlysignal.operators.ranking import exact_percentiles

STARS = (1, 2, 3, 4, 5)


def _pct(num: Column, den: Column) -> Column:
    return F.when(den != 0, num * 100.0 / den)


def window_rows(reviews: DataFrame, rules: MarketRules = RULES_90D) -> DataFrame:
    """Review rows of variants launched in ``min_launch_year`` or later, within the window.

    Launch is aggregated per variant and filtered by year before it is joined
    back, so the join only carries qualifying variants.
    """
    launches = variant_launch(reviews, rules.key).filter(
        utc_year_of_day(epoch_day("launch_ms")) >= rules.min_launch_year
    )
    j = reviews.join(launches, rules.key, "inner").withColumn("e", elapsed_days("timestamp", "launch_ms"))
    return j.filter(F.col("e") <= rules.max_elapsed_days)


def market_window_share(reviews: DataFrame, rules: MarketRules = RULES_90D) -> DataFrame:
    """Window reviews, all reviews, their percent share and the variants in the window."""
    w = window_rows(reviews.select("asin", "timestamp"), rules)
    agg = w.agg(F.count(F.lit(1)).alias("window_reviews"), F.count_distinct("asin").alias("window_asins"))
    total = reviews.agg(F.count(F.lit(1))).scalar()
    return agg.select("window_reviews", total.alias("total_reviews"),
                      _pct(F.col("window_reviews"), total).alias("window_pct"), "window_asins")


def variant_window_stats(win: DataFrame, key: str = "asin") -> DataFrame:
    """One aggregation of every numeric per-variant window feature."""
    r = F.col("rating")
    e = F.col("e")
    vp = F.col("verified_purchase")
    txt = join_text("title", "text")
    length = char_count(txt)
    return win.withColumn("_len", length).withColumn("_words", word_count(txt)).groupBy(key).agg(
        F.min_by(F.col("parent_asin"), F.struct(F.col("timestamp"), F.col("parent_asin"))).alias("parent_asin"),
        F.count(F.lit(1)).alias("review_count_90d"),
        F.avg(r).alias("avg_rating"), F.stddev_samp(r).alias("std_rating"),
        F.min(r).alias("min_rating"), F.max(r).alias("max_rating"), F.median(r).alias("median_rating"),
        *[F.count_if(r == float(k)).alias(f"count_{k}_star") for k in STARS],
        F.count_if(e <= 7).alias("week1_reviews"),
        F.count_if((e > 7) & (e <= 30)).alias("week2_4_reviews"),
        F.count_if((e > 30) & (e <= 60)).alias("month2_reviews"),
        F.count_if((e > 60) & (e <= 90)).alias("month3_reviews"),
        F.min(e).alias("_min_e"), F.max(e).alias("_max_e"),
        F.count_if(vp).alias("verified_purchase_count"), F.count(vp).alias("verified_total"),
        F.avg("_len").alias("avg_review_length"), F.stddev_samp("_len").alias("std_review_length"),
        F.avg("_words").alias("avg_word_count"),
        (F.avg((F.col("_len") >= 260).cast("double")) * 100.0).alias("pct_detailed_reviews"),
    )


SEGMENTS = ["high", "low", "least"]
SEGMENT_QUANTILES = [("p38", 0.38), ("p75", 0.75), ("p80", 0.80), ("p85", 0.85), ("p90", 0.90)]


def engagement_segments(stats: DataFrame) -> DataFrame:
    """Rating percentiles of variants by 90-day review volume (>=7, 2-6, <2)."""
    n = F.col("review_count_90d")
    seg = F.when(n >= 7, "high").when((n >= 2) & (n <= 6), "low").otherwise("least")
    rows = stats.select(seg.alias("segment"), "avg_rating")
    cuts = exact_percentiles(rows, ["avg_rating"], [q for _, q in SEGMENT_QUANTILES], by=["segment"])
    agg = rows.groupBy("segment").agg(F.count("*").alias("products")).join(cuts, "segment", "left").select(
        "segment", "products", *[F.col("avg_rating")[i].alias(name) for i, (name, _) in enumerate(SEGMENT_QUANTILES)]
    )
    segs = stats.sparkSession.createDataFrame([(s,) for s in SEGMENTS], "segment string")
    return segs.join(agg, "segment", "left").select(
        "segment", F.coalesce("products", F.lit(0)).cast("long").alias("products"), *[name for name, _ in SEGMENT_QUANTILES]
    )


BRACKETS = [("3-5 reviews", 3, 5), ("6-9 reviews", 6, 9), ("10-14 reviews", 10, 14), ("15-19 reviews", 15, 19),
            ("20-29 reviews", 20, 29), ("30+ reviews", 30, None)]


def rating_stabilization(stats: DataFrame) -> DataFrame:
    """How 90-day mean ratings settle as review volume grows, by volume bracket."""
    n = F.col("review_count_90d")
    label = None
    for name, lo, hi in BRACKETS:
        cond = (n >= lo) if hi is None else n.between(lo, hi)
        label = F.when(cond, name) if label is None else label.when(cond, name)
    a = F.col("avg_rating")
    rows = stats.select(label.alias("bracket"), "avg_rating")
    cuts = exact_percentiles(rows, ["avg_rating"], [0.5, 0.75], by=["bracket"])
    agg = rows.groupBy("bracket").agg(
        F.count(F.lit(1)).alias("products"), F.avg(a).alias("mean_rating"), (F.avg((a == 5.0).cast("double")) * 100.0).alias("pct_perfect"),
    ).join(cuts, "bracket", "left").select("*", F.col("avg_rating")[0].alias("median_rating"), F.col("avg_rating")[1].alias("p75_rating"))
    total = stats.agg(F.count(F.lit(1))).scalar()
    brackets = bucket_table(stats.sparkSession, [b[0] for b in BRACKETS], "bracket", "bracket_order")
    return brackets.join(agg, "bracket", "left").select(
        "bracket", "bracket_order", F.coalesce("products", F.lit(0)).cast("long").alias("products"),
        _pct(F.coalesce("products", F.lit(0)), total).alias("pct_products"),
        "mean_rating", "median_rating", "p75_rating", "pct_perfect",
    ).orderBy("bracket_order")


def tier_labels(stats: DataFrame) -> DataFrame:
    """High Engagement (>=10 reviews, mean >= 4.0), Niche (3-9 reviews, mean >= that band's p75) or Unsuccessful."""
    n = F.col("review_count_90d")
    a = F.col("avg_rating")
    niche_cut = exact_percentiles(stats.filter(n.between(3, 9)), ["avg_rating"], [0.75]).select(F.col("avg_rating")[0]).scalar()
    label = (
        F.when((n >= 10) & (a >= 4.0), "High Engagement")
        .when(n.between(3, 9) & F.coalesce(a >= niche_cut, F.lit(False)), "Niche")
        .otherwise("Unsuccessful")
    )
    return stats.select(
        "asin", "parent_asin", "review_count_90d", "avg_rating", niche_cut.alias("niche_cut"), label.alias("label"),
    ).withColumn("is_successful", (F.col("label") != "Unsuccessful").cast("int"))


def velocity(stats: DataFrame) -> DataFrame:
    """Review velocity and momentum over the first 90 days."""
    total = F.col("review_count_90d")
    gap = F.when(total > 1, (F.col("_max_e") - F.col("_min_e")) / (total - 1))
    return stats.select(
        "asin", "week1_reviews", "week2_4_reviews", "month2_reviews", "month3_reviews",
        F.bround(total / 13.0, 2).alias("reviews_per_week"), gap.alias("avg_days_between_reviews"),
        total.alias("total_reviews_90d"),
        (F.col("week2_4_reviews") - F.col("week1_reviews")).alias("momentum_shift"),
        F.bround(F.col("week1_reviews") * 100.0 / total, 2).alias("early_momentum_pct"),
    )


def rating_features(stats: DataFrame) -> DataFrame:
    """Rating summary with per-star counts and percentages."""
    n = F.col("review_count_90d")
    return stats.select(
        "asin", "avg_rating", "std_rating", "min_rating", "max_rating", F.col("median_rating").cast("double"),
        *[f"count_{k}_star" for k in STARS],
        *[(F.col(f"count_{k}_star") * 100.0 / n).alias(f"pct_{k}_star") for k in STARS],
    )


def verified_features(stats: DataFrame) -> DataFrame:
    """Verified-purchase count, mean and percent among non-null flags."""
    mean = F.when(F.col("verified_total") > 0, F.col("verified_purchase_count") / F.col("verified_total"))
    return stats.select(
        "asin", "verified_purchase_count", mean.alias("verified_purchase_mean"),
        F.col("verified_total").alias("total_reviews"), (mean * 100.0).alias("pct_verified_purchase"),
    )


def text_features(stats: DataFrame) -> DataFrame:
    """Length and detail of the joined title and text."""
    return stats.select("asin", "avg_review_length", "std_review_length", "avg_word_count", "pct_detailed_reviews")


def lifetime_features(stats: DataFrame, meta: DataFrame) -> DataFrame:
    """Window mean and volume against the catalogue's lifetime rating and rating count (leaks the future)."""
    m = one_meta_row(meta.select("parent_asin", "average_rating", "rating_number"))
    j = stats.select("asin", "parent_asin", "avg_rating", F.col("review_count_90d").alias("total_reviews_90d")).join(
        m, "parent_asin", "left"
    )
    return j.select(
        "asin", "parent_asin", "avg_rating", "total_reviews_90d",
        F.col("average_rating").alias("lifetime_avg_rating"),
        (F.col("average_rating") - F.col("avg_rating")).alias("rating_early_vs_lifetime"),
        F.log1p(F.col("rating_number").cast("double")).alias("lg_lifetime_reviews"),
        (F.col("rating_number") / F.col("total_reviews_90d")).alias("review_growth_rate"),
    )


def sentiment_features(win: DataFrame, valence: Lookup, cut: float = POLARITY_CUT_90D) -> DataFrame:
    """Per variant: mean, spread, extremes and percent strictly positive or negative compound sentiment."""
    scored = with_sentiment(spread(win.select("asin", "title", "text")), join_text("title", "text"), valence, "compound")
    c = F.col("compound")
    agg = scored.groupBy("asin").agg(
        F.avg(c).alias("avg_sentiment"), F.stddev_samp(c).alias("std_sentiment"),
        F.min(c).alias("min_sentiment"), F.max(c).alias("max_sentiment"),
        (F.avg((c > cut).cast("double")) * 100.0).alias("pct_positive_reviews"),
        (F.avg((c < -cut).cast("double")) * 100.0).alias("pct_negative_reviews"),
    )
    return agg.withColumn("sentiment_range", F.col("max_sentiment") - F.col("min_sentiment"))


def product_table(stats: DataFrame, sentiment: DataFrame, meta: DataFrame, top_stores: int = 25) -> DataFrame:
    """Tier labels joined with velocity, rating, verification, text, sentiment and catalogue features.

    Imputation: rating and sentiment spreads take their column median, the
    mean review gap takes 90 days and the length spread takes 0.
    """
    tiers = tier_labels(stats).select("asin", "parent_asin", "label", "is_successful")
    parts = [velocity(stats), rating_features(stats), verified_features(stats), text_features(stats)]
    t = tiers
    for p in parts:
        t = t.join(p, "asin", "left")
    t = t.join(sentiment, "asin", "left")
    med_rating, med_sent = (exact_percentiles(df, [c], [0.5]).select(F.col(c)[0]).scalar() for df, c in ((stats, "std_rating"), (sentiment, "std_sentiment")))
    t = (
        t.withColumn("std_rating", F.coalesce("std_rating", med_rating))
        .withColumn("std_sentiment", F.coalesce("std_sentiment", med_sent))
        .withColumn("avg_days_between_reviews", F.coalesce("avg_days_between_reviews", F.lit(90.0)))
        .withColumn("std_review_length", F.coalesce("std_review_length", F.lit(0.0)))
    )
    groups = store_top_grouping(meta, top_stores)
    life = lifetime_features(stats, meta).drop("parent_asin", "avg_rating", "total_reviews_90d")
    return t.join(groups.drop("in_top_store"), "parent_asin", "left").join(life, "asin", "left")

"""The 48-column per-family model table.

Numeric features and labels come from the gated family profile; the
sentiment block is one aggregation of scored early reviews. The two are
joined on the family key, both sides already one row per family.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlysignal.config import RULES_28D, CurationRules
from earlysignal.functions.sentiment import Lookup
from earlysignal.operators import features as FE
from earlysignal.operators.review_sentiment import early_reviews, score_reviews, sentiment_features

GATE_COLUMNS = ["keep_product", "eligible", "observable_55d"]
SIZE_COLUMNS = ["reviews_28d", "active_days_28d"]
RATING_COLUMNS = ["avg_rating_28d", "std_rating_28d", "low_star_share_28d"]
VOTE_COLUMNS = ["helpful_sum_28d", "helpful_mean_28d", "helpful_share_pos_28d"]
PACE_COLUMNS = ["reviews_per_day_28d"]
EARLY_COLUMNS = SIZE_COLUMNS + RATING_COLUMNS + VOTE_COLUMNS + ["verified_rate_28d"] + PACE_COLUMNS
SENTIMENT_COLUMNS = [
    "vader_mean_28d", "vader_std_28d", "pct_pos_28d", "pct_neg_28d", "pct_neu_28d", "vader_p95_28d", "vader_p05_28d",
]
OUTCOME_COLUMNS = [
    "future_reviews_28d", "future_avg_rating", "future_low_star_rating", "rating_delta", "rating_stability",
    "success_label", "traction_label",
]
RATING_TREND_COLUMNS = ["rating_slope_28d", "rating_trend_enough_reviews"]
SENTIMENT_TREND_COLUMNS = ["vader_slope_28d", "vader_trend_enough_reviews"]
FRONT_LOAD_COLUMNS = ["share_reviews_7d", "share_reviews_14d"]
VELOCITY_COLUMNS = ["reviews_7d", "reviews_14d"] + FRONT_LOAD_COLUMNS
POLARITY_SHARE_COLUMNS = ["neg_share_28d", "neu_share_28d", "pos_share_28d"]
STAR_COLUMNS = [
    "share_1star_28d", "share_2star_28d", "share_3star_28d", "share_4star_28d", "share_5star_28d",
    *POLARITY_SHARE_COLUMNS, "net_rating_balance_28d", "rating_polarity_28d", "extreme_polarity_28d", "div_rating_28d",
]
LATER_BLOCKS = RATING_TREND_COLUMNS + SENTIMENT_TREND_COLUMNS + VELOCITY_COLUMNS + STAR_COLUMNS
MODEL_TABLE_COLUMNS = ["parent_asin"] + GATE_COLUMNS + EARLY_COLUMNS + SENTIMENT_COLUMNS + OUTCOME_COLUMNS + LATER_BLOCKS
#: All that is known at the end of the early window, and so may be learned from.
FEATURE_COLUMNS = EARLY_COLUMNS + SENTIMENT_COLUMNS + LATER_BLOCKS


def numeric_block(gated: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """Gates, early, outcome, rating-trend, velocity and star-mix columns of kept families."""
    return numeric_columns(gated.filter("keep_product"), rules)


def numeric_columns(gated: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """The same columns for any families; outcomes mean nothing before the outcome window has passed."""
    return gated.select(
        rules.key, *GATE_COLUMNS,
        F.col("e_n").alias("reviews_28d"),
        F.col("e_days").alias("active_days_28d"),
        *[c for c in _early_exprs(rules)],
        *FE.outcome_columns(rules),
        FE.ols_slope("e_n_rated", "e_x", "e_rating_sum", "e_xy", "e_xx").alias("rating_slope_28d"),
        (F.col("e_n_rated") >= 3).cast("int").alias("rating_trend_enough_reviews"),
        F.col("e_n7").alias("reviews_7d"),
        F.col("e_n14").alias("reviews_14d"),
        (F.col("e_n7") / F.greatest(F.col("e_n"), F.lit(1))).alias("share_reviews_7d"),
        (F.col("e_n14") / F.greatest(F.col("e_n"), F.lit(1))).alias("share_reviews_14d"),
        *FE.star_mix_columns(),
    )


def _early_exprs(rules: CurationRules) -> list[Column]:
    r = FE._ratio
    return [
        r("e_rating_sum", "e_n_rated").alias("avg_rating_28d"),
        FE.sample_std("e_n_rated", "e_rating_sum", "e_rating_sq_sum").alias("std_rating_28d"),
        r("e_low_star", "e_n").alias("low_star_share_28d"),
        F.col("e_helpful_sum").alias("helpful_sum_28d"),
        r("e_helpful_sum", "e_n_votes").alias("helpful_mean_28d"),
        r("e_helpful_pos", "e_n").alias("helpful_share_pos_28d"),
        r("e_verified_true", "e_n").alias("verified_rate_28d"),
        (F.col("e_n") / F.lit(float(rules.early_window_days))).alias("reviews_per_day_28d"),
    ]


def sentiment_block(scored: DataFrame, key: str = "parent_asin") -> DataFrame:
    """Sentiment summary and sentiment trend of each family's scored early reviews."""
    d = F.col("d").cast("double")
    y = F.col("compound")
    # One pass, as each further one would score all texts again.
    agg = sentiment_features(
        scored, key, F.count(y).alias("_n"), F.sum(d).alias("_sx"), F.sum(y).alias("_sy"),
        F.sum(d * y).alias("_sxy"), F.sum(d * d).alias("_sxx"),
    )
    return agg.withColumns({
        "vader_slope_28d": FE.ols_slope("_n", "_sx", "_sy", "_sxy", "_sxx"),
        "vader_trend_enough_reviews": (F.col("_n") >= 3).cast("int"),
    }).drop("_n", "_sx", "_sy", "_sxy", "_sxx")


def model_table(gated: DataFrame, reviews: DataFrame, valence: Lookup, rules: CurationRules = RULES_28D, families: str | Column = "keep_product") -> DataFrame:
    """One row per kept family, or per family that ``families`` is true for, with the 48 model-table columns."""
    chosen = gated.filter(families)
    scored = score_reviews(early_reviews(reviews, chosen.select(rules.key, "launch_sec"), rules), valence)
    sent = sentiment_block(scored, rules.key)
    joined = numeric_columns(chosen, rules).join(sent, rules.key, "left")
    fill = {"vader_trend_enough_reviews": 0, "vader_slope_28d": 0.0}
    return joined.fillna(fill).select(*MODEL_TABLE_COLUMNS)

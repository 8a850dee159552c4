"""28-day features and later-window labels of kept families.

All blocks are projections of one gated family profile (see ``launch``), so a
model table needs a single pass over the review log plus one aggregation of
the per-review sentiment scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlysignal.config import RULES_28D, CurationRules
from earlysignal.operators.launch import STARS


def _ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, null when den is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den != 0, num.cast("double") / den)


def sample_std(n: str, s: str, ss: str) -> Column:
    """Sample standard deviation from count, sum and sum of squares; null when n < 2.

    For integer-valued ratings the numerator n*ss - s*s is an exact integer in
    double arithmetic.
    """
    n_, s_, ss_ = F.col(n).cast("double"), F.col(s), F.col(ss)
    var = (n_ * ss_ - s_ * s_) / (n_ * (n_ - 1.0))
    return F.when(F.col(n) >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def early_features(profile: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """Rating, engagement and trust features of the first four weeks."""
    return profile.select(
        rules.key,
        F.col("e_n").alias("reviews_28d"),
        F.col("e_days").alias("active_days_28d"),
        _ratio("e_rating_sum", "e_n_rated").alias("avg_rating_28d"),
        sample_std("e_n_rated", "e_rating_sum", "e_rating_sq_sum").alias("std_rating_28d"),
        _ratio("e_low_star", "e_n").alias("low_star_share_28d"),
        F.col("e_helpful_sum").alias("helpful_sum_28d"),
        _ratio("e_helpful_sum", "e_n_votes").alias("helpful_mean_28d"),
        _ratio("e_helpful_pos", "e_n").alias("helpful_share_pos_28d"),
        _ratio("e_verified_true", "e_n").alias("verified_rate_28d"),
        (F.col("e_n") / F.lit(float(rules.early_window_days))).alias("reviews_per_day_28d"),
    )


def ols_slope(n: str, sx: str, sy: str, sxy: str, sxx: str, min_n: int = 3) -> Column:
    """Closed-form least-squares slope; 0.0 below ``min_n`` points or for constant x."""
    n_ = F.col(n).cast("double")
    den = n_ * F.col(sxx) - F.col(sx).cast("double") * F.col(sx)
    num = n_ * F.col(sxy) - F.col(sx) * F.col(sy)
    return F.when((F.col(n) >= min_n) & (den != 0), num / den).otherwise(F.lit(0.0))


def rating_trend(profile: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """Slope of star rating on day offset over the early window."""
    return profile.select(
        rules.key,
        ols_slope("e_n_rated", "e_x", "e_rating_sum", "e_xy", "e_xx").alias("rating_slope_28d"),
        (F.col("e_n_rated") >= 3).cast("int").alias("rating_trend_enough_reviews"),
    )


def velocity(profile: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """Counts in the first one and two weeks and their shares of the early count."""
    den = F.greatest(F.col("e_n"), F.lit(1))
    return profile.select(
        rules.key,
        F.col("e_n7").alias("reviews_7d"),
        F.col("e_n14").alias("reviews_14d"),
        F.col("e_n").alias("reviews_28d"),
        (F.col("e_n7") / den).alias("share_reviews_7d"),
        (F.col("e_n14") / den).alias("share_reviews_14d"),
    )


def star_mix_columns() -> list[Column]:
    """Star shares and polarization measures from ``e_star*`` and ``e_n``."""
    s = {k: F.coalesce(_ratio(f"e_star{k}", "e_n"), F.lit(0.0)) for k in STARS}
    neg = s[1] + s[2]
    neu = s[3]
    pos = s[4] + s[5]
    return [
        *[s[k].alias(f"share_{k}star_28d") for k in STARS],
        neg.alias("neg_share_28d"),
        neu.alias("neu_share_28d"),
        pos.alias("pos_share_28d"),
        (pos - neg).alias("net_rating_balance_28d"),
        (pos + neg).alias("rating_polarity_28d"),
        (s[1] + s[5]).alias("extreme_polarity_28d"),
        (F.lit(2.0) * F.least(pos, neg)).alias("div_rating_28d"),
    ]


def star_mix(profile: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """Share of each star in the early window and the polarization measures."""
    return profile.select(rules.key, *star_mix_columns())


def outcome_columns(rules: CurationRules = RULES_28D) -> list[Column]:
    """Later-window outcome and the success and traction labels."""
    f_avg = _ratio("f_rating_sum", "f_n_rated")
    e_avg = _ratio("e_rating_sum", "e_n_rated")
    delta = f_avg - e_avg
    stable = F.coalesce((F.abs(delta) <= rules.stability_tolerance).cast("int"), F.lit(0))
    has_future = F.col("f_n") > 0
    success = has_future & F.coalesce(f_avg > rules.success_min_rating, F.lit(False)) & (stable == 1)
    return [
        F.col("f_n").alias("future_reviews_28d"),
        f_avg.alias("future_avg_rating"),
        _ratio("f_low_star", "f_n").alias("future_low_star_rating"),
        delta.alias("rating_delta"),
        stable.alias("rating_stability"),
        success.cast("int").alias("success_label"),
        has_future.cast("int").alias("traction_label"),
    ]


def future_outcomes(profile: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """Outcome in days 28-55 and the labels the rankers learn."""
    return profile.select(rules.key, *outcome_columns(rules))


def label_prevalence(labels: DataFrame) -> DataFrame:
    """Base rates of success and traction among kept families (one row)."""
    n = F.count(F.lit(1))
    out = labels.agg(
        n.alias("kept_products"),
        F.sum("success_label").cast("long").alias("success_count"),
        F.sum("traction_label").cast("long").alias("traction_count"),
    )
    return out.select(
        "kept_products",
        F.coalesce("success_count", F.lit(0)).alias("success_count"),
        _ratio("success_count", "kept_products").alias("success_rate"),
        F.coalesce("traction_count", F.lit(0)).alias("traction_count"),
        _ratio("traction_count", "kept_products").alias("traction_rate"),
        (F.lit(1.0) - _ratio("traction_count", "kept_products")).alias("low_traction_rate"),
    )

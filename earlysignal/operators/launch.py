"""Launch anchoring at family grain.

Every family-level job starts from the same skew-safe rollup: reviews are
pre-aggregated to one row per (family, UTC day) with additive sums. Spark
combines map-side before the shuffle, so the shuffle carries at most one row
per family and day, and even a family holding a third of all reviews
contributes only as many rows as it has review days. The launch day and the
day offset ``d`` are then constant within a rollup row, which makes every
window count, mean, variance and least-squares sum of the 28-day features a
sum over rollup rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlysignal.config import RULES_28D, CurationRules
from earlysignal.functions.time import SECONDS_PER_DAY, epoch_seconds, seconds_to_day

STARS = (1, 2, 3, 4, 5)


def family_days(reviews: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """One row per (family, UTC review day) with that day's additive sums."""
    key = rules.key
    rating = F.col("rating")
    votes = F.col("helpful_vote")
    r = reviews.select(
        F.col(key),
        F.col("timestamp"),
        epoch_seconds("timestamp").alias("review_sec"),
        rating,
        votes,
        F.col("verified_purchase"),
    ).withColumn("review_day", seconds_to_day("review_sec"))
    return r.groupBy(key, "review_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("review_sec").alias("first_sec"),
        F.max("review_sec").alias("last_sec"),
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
        F.count(rating).alias("n_rated"),
        F.sum(rating).alias("rating_sum"),
        F.sum(rating * rating).alias("rating_sq_sum"),
        F.count_if(rating <= rules.low_star_max).alias("low_star"),
        *[F.count_if(rating == float(k)).alias(f"star{k}") for k in STARS],
        F.count(votes).alias("n_votes"),
        F.sum(votes).alias("helpful_sum"),
        F.count_if(votes > 0).alias("helpful_pos"),
        F.count_if(F.col("verified_purchase")).alias("verified_true"),
    )


def anchor_days(days: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """Adds ``launch_sec`` (earliest review second of the family) and ``d``.

    ``d`` is the calendar-day offset of the rollup day from the launch day.
    The window is partitioned by family, so it reuses the partitioning of the
    following per-family aggregation; its input is the small day rollup.
    """
    w = Window.partitionBy(rules.key)
    return days.withColumn("launch_sec", F.min("first_sec").over(w)).withColumn(
        "d", (F.col("review_day") - seconds_to_day("launch_sec")).cast("int")
    )


def dataset_end_seconds(reviews: DataFrame) -> Column:
    """Latest review second of the whole table, as a scalar subquery column."""
    return reviews.agg(F.max(epoch_seconds("timestamp"))).scalar()


def _in(lo: int, hi: int) -> Column:
    return F.col("d").between(lo, hi)


def _sum_if(cond: Column, col: str) -> Column:
    return F.sum(F.when(cond, F.col(col)).otherwise(F.lit(0)))


def family_profile(reviews: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """Per family: launch, last review, and additive sums of both windows.

    Early window columns are prefixed ``e_``, the later label window ``f_``.
    ``e_x``, ``e_xy`` and ``e_xx`` are the least-squares sums with x = d and
    y = rating over rated early reviews.
    """
    return profile_from_days(family_days(reviews, rules), rules)


SUM_COLUMNS = ("n", "n_rated", "rating_sum", "rating_sq_sum", "low_star", "star1", "star2", "star3", "star4",
               "star5", "n_votes", "helpful_sum", "helpful_pos", "verified_true")


def merge_days(days: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """Re-aggregates family-day rollups (for example an old state plus a new batch)."""
    return days.groupBy(rules.key, "review_day").agg(
        F.min("first_sec").alias("first_sec"), F.max("last_sec").alias("last_sec"),
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
        *[F.sum(c).alias(c) for c in SUM_COLUMNS],
    )


def profile_from_days(days: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """The family profile of a family-day rollup."""
    days = anchor_days(days, rules)
    early = _in(rules.early_lo, rules.early_hi)
    future = _in(rules.future_lo, rules.future_hi)
    d = F.col("d")
    aggs = [
        F.min("launch_sec").alias("launch_sec"),
        F.max("last_sec").alias("last_sec"),
        F.min("first_ms").alias("launch_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("n").alias("total_reviews"),
        F.count_if(early).alias("e_days"),
        F.sum(F.when(early, d * F.col("n_rated")).otherwise(0)).alias("e_x"),
        F.sum(F.when(early, d * F.col("rating_sum")).otherwise(0.0)).alias("e_xy"),
        F.sum(F.when(early, d * d * F.col("n_rated")).otherwise(0)).alias("e_xx"),
        _sum_if(d.between(rules.early_lo, 6), "n").alias("e_n7"),
        _sum_if(d.between(rules.early_lo, 13), "n").alias("e_n14"),
    ]
    for prefix, cond in (("e_", early), ("f_", future)):
        for col in ("n", "n_rated", "rating_sum", "rating_sq_sum", "low_star", "n_votes",
                    "helpful_sum", "helpful_pos", "verified_true"):
            aggs.append(_sum_if(cond, col).alias(prefix + col))
    aggs += [_sum_if(early, f"star{k}").alias(f"e_star{k}") for k in STARS]
    return days.groupBy(rules.key).agg(*aggs)


def with_gates(profile: DataFrame, end_sec: Column, rules: CurationRules = RULES_28D) -> DataFrame:
    """Adds dataset end, observability, eligibility, traction flags and keep rule.

    A family is observable when it launched no later than midnight (UTC)
    starting the day ``horizon_days`` before the dataset end's date.
    """
    cutoff = (seconds_to_day("dataset_end_sec") - F.lit(rules.horizon_days)) * F.lit(SECONDS_PER_DAY)
    observable = F.col("observable_55d")
    traction = (F.col("f_n") > 0).cast("int")
    return (
        profile.withColumn("dataset_end_sec", end_sec)
        .withColumn("observable_55d", F.col("launch_sec") <= cutoff)
        .withColumn("eligible", F.col("e_n") >= rules.min_early_reviews)
        .withColumn("traction_flag", F.when(observable, traction))
        .withColumn("low_traction_flag", F.when(observable, F.lit(1) - traction))
        .withColumn("keep_product", F.col("eligible") & observable)
    )


def open_launch(rules: CurationRules = RULES_28D, end_sec: Column | None = None) -> Column:
    """True for families with enough early reviews whose early window is complete and whose outcome is still unknown.

    ``end_sec`` asks the question as of an earlier end of the data.
    """
    end_day = seconds_to_day("dataset_end_sec" if end_sec is None else end_sec)
    launch_day = seconds_to_day("launch_sec")
    decided = F.col("launch_sec") <= (end_day - rules.horizon_days) * SECONDS_PER_DAY
    return F.col("eligible") & ~decided & (launch_day <= end_day - rules.early_window_days)

"""Rolling health of every product: the last four weeks against the four weeks before.

The frames are calendar days over the family-day rollup, so a family costs one row per day
with reviews, not one per review, and days without reviews need no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlysignal.config import RULES_28D, CurationRules
from earlysignal.functions.time import day_to_date
from earlysignal.operators.launch import family_days


def product_health(reviews: DataFrame, days: int = 28, rules: CurationRules = RULES_28D) -> DataFrame:
    """One row per family and UTC day with a review: volume, mean rating and low-star share of the ``days`` up to it, and of those before.

    No window looks past its day, so later reviews leave earlier rows as they are.
    """
    by_day = Window.partitionBy(rules.key).orderBy("review_day")
    current, previous = by_day.rangeBetween(1 - days, 0), by_day.rangeBetween(1 - 2 * days, -days)

    def mean(window) -> Column:
        rated = F.sum("n_rated").over(window)
        return F.when(rated > 0, F.sum("rating_sum").over(window) / rated)

    rows = family_days(reviews, rules).select(
        rules.key, day_to_date("review_day").alias("day"), F.sum("n").over(current).alias("reviews"), mean(current).alias("avg_rating"),
        (F.sum("low_star").over(current) / F.sum("n").over(current)).alias("low_star_share"),
        F.coalesce(F.sum("n").over(previous), F.lit(0)).alias("previous_reviews"), mean(previous).alias("previous_avg_rating"),
    )
    return rows.withColumn("rating_change", F.col("avg_rating") - F.col("previous_avg_rating"))

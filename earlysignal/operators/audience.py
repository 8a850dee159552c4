"""How many different people review a group of products, from a summary that grows day by day.

The summary has a row per family and UTC day with a HyperLogLog sketch of its reviewers. Sketches
of any rows can be merged, so the distinct reviewers of every group and period come from the
summary alone. New reviews, late ones too, add rows; they never change old ones.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.functions.time import day_to_date, epoch_day

#: 2^14 registers: a standard error of 0.8 %, and near-exact counts of small groups.
SKETCH_BITS = 14

DIMENSIONS = ("store", "main_category", "launch_year")


def daily_audience(reviews: DataFrame, key: str = "parent_asin") -> DataFrame:
    """One row per family and UTC day: its number of reviews and a sketch of who wrote them."""
    return reviews.groupBy(key, day_to_date(epoch_day("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("reviewers"))


def add_delivery(reviews: DataFrame, summary_dir: str, delivery: str) -> None:
    """Adds the reviews of one delivery to a stored summary. A delivery that is already there is refused, so that none counts twice."""
    daily_audience(reviews).write.parquet(os.path.join(summary_dir, f"delivery={delivery}"))


def read_summary(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The rows of all deliveries; a family and day can have several."""
    return spark.read.parquet(summary_dir).drop("delivery")


def audience_reach(summary: DataFrame, meta: DataFrame, since: dt.date | None = None, until: dt.date | None = None,
                   key: str = "parent_asin") -> DataFrame:
    """Families, reviews and distinct reviewers by every subset of store, main category and launch year.

    ``grouped_by`` names the subset; columns outside it are null. ``since`` and ``until`` (both inclusive)
    limit the reviews that count, not the day that gives a family its launch year. Families without a
    catalogue row have a null store and category.
    """
    counted = F.lit(True)
    if since:
        counted &= F.col("day") >= F.lit(since)
    if until:
        counted &= F.col("day") <= F.lit(until)
    families = summary.groupBy(key).agg(
        F.year(F.min("day")).alias("launch_year"), F.sum(F.when(counted, F.col("reviews"))).alias("reviews"),
        F.hll_union_agg(F.when(counted, F.col("reviewers"))).alias("reviewers"),
    ).filter("reviews > 0")
    catalogue = meta.select(key, "store", "main_category").dropDuplicates([key])
    # A family lies in one cell, so subtotals add up cells instead of families.
    cells = families.join(catalogue, key, "left").groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("families"), F.sum("reviews").alias("reviews"), F.hll_union_agg("reviewers").alias("reviewers"))
    names = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS])
    totals = cells.cube(*DIMENSIONS).agg(
        names.alias("grouped_by"), F.sum("families").alias("families"), F.sum("reviews").alias("reviews"),
        F.hll_sketch_estimate(F.hll_union_agg("reviewers")).alias("reviewers"))
    return totals.select(F.when(F.col("grouped_by") == "", "total").otherwise(F.col("grouped_by")).alias("grouped_by"),
                         *DIMENSIONS, "families", "reviews", "reviewers")

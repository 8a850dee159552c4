"""Curation: the product index, the curated review and catalogue tables and QC.

The index is computed from the family-day rollup (see ``launch``); the curated
review table joins the kept families back onto the review log. That join runs
as a sort-merge join on ``parent_asin`` unless adaptive execution measures the
kept-family side below the broadcast threshold at run time; a hot family on the
review side is split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlysignal.config import RULES_28D, CurationRules
from earlysignal.functions.time import (
    epoch_seconds,
    seconds_to_day,
    to_timestamp_seconds,
    utc_year_of_day,
)
from earlysignal.operators.launch import dataset_end_seconds, family_profile, with_gates

META_DROPPED = ("images", "videos", "bought_together", "categories")

REVIEW_COLUMNS = (
    "parent_asin", "asin", "rating", "text", "title", "helpful_vote",
    "verified_purchase", "timestamp", "review_date", "launch_date",
    "day_from_launch", "user_id",
)


def gated_profile(reviews: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """Family profile with the dataset end, gates and keep rule attached."""
    return with_gates(family_profile(reviews, rules), dataset_end_seconds(reviews), rules)


def index_columns(gated: DataFrame, rules: CurationRules = RULES_28D, extra: tuple[str, ...] = ()) -> DataFrame:
    """Projects a gated profile onto the product index columns (plus ``extra``)."""
    return gated.select(
        F.col(rules.key),
        to_timestamp_seconds("launch_sec").alias("launch_date"),
        F.col("e_n").alias("reviews_28d"),
        F.col("f_n").alias("future_reviews_28d"),
        to_timestamp_seconds("dataset_end_sec").alias("dataset_end"),
        "observable_55d",
        "eligible",
        "traction_flag",
        "low_traction_flag",
        "keep_product",
        utc_year_of_day(seconds_to_day("launch_sec")).alias("launch_year"),
        *extra,
    )


def product_index(reviews: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """One row per family: launch, window counts, dataset end, gates and flags."""
    return index_columns(gated_profile(reviews, rules), rules)


def kept_families(reviews: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """Keys and launch seconds of the kept families."""
    return gated_profile(reviews, rules).filter("keep_product").select(rules.key, "launch_sec")


def reviews_filtered(reviews: DataFrame, kept: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """Every review of a kept family, at any day offset, with its launch anchor."""
    sec = epoch_seconds("timestamp")
    joined = reviews.join(kept, rules.key, "inner")
    return joined.select(
        *[F.col(c) for c in REVIEW_COLUMNS[:8]],
        to_timestamp_seconds(sec).alias("review_date"),
        to_timestamp_seconds("launch_sec").alias("launch_date"),
        (seconds_to_day(sec) - seconds_to_day("launch_sec")).cast("int").alias("day_from_launch"),
        F.col("user_id"),
    )


def meta_clean_filtered(meta: DataFrame, kept: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """Catalogue rows of kept families without media, bundle and category-path columns."""
    keys = kept.select(rules.key)
    return meta.join(keys, rules.key, "left_semi").select([c for c in meta.columns if c not in META_DROPPED])


def curation_report(
    index: DataFrame,
    curated_reviews: DataFrame,
    meta: DataFrame,
    reviews: DataFrame,
    rules: CurationRules = RULES_28D,
) -> DataFrame:
    """One-row QC of a curation run.

    Each check is a scalar subquery over the curated tables; Spark runs them as
    independent jobs and returns a single row.
    """
    key = rules.key
    kept = index.filter("keep_product").select(key)
    curated_keys = curated_reviews.select(key).distinct()
    meta_keys = meta.select(key).distinct()
    review_keys = reviews.select(key).distinct()
    totals = index.agg(
        F.count(F.lit(1)).alias("index_rows"),
        F.count_distinct(key).alias("total_products"),
        F.count_if("keep_product").alias("kept_products"),
    )
    dup = index.groupBy(key).count().filter("count > 1").agg(F.count(F.lit(1))).scalar()

    def _count(df: DataFrame) -> Column:
        return df.agg(F.count(F.lit(1))).scalar()

    return totals.select(
        F.col("total_products"),
        F.col("kept_products"),
        F.when(F.col("total_products") == 0, F.lit(0.0))
        .otherwise(F.col("kept_products") * 100.0 / F.col("total_products"))
        .alias("pct_kept"),
        dup.alias("duplicate_index_keys"),
        _count(kept.join(curated_keys, key, "left_anti")).alias("kept_without_reviews"),
        _count(curated_reviews).alias("curated_reviews"),
        _count(kept.join(meta_keys, key, "left_anti")).alias("kept_without_meta"),
        _count(meta_keys.join(review_keys, key, "left_anti")).alias("meta_without_reviews"),
    )


VALID_RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)


def invariant_report(reviews: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """One-row count of domain-rule violations after launch anchoring.

    Rows are first rolled up per (family, UTC day), so the launch window runs
    over at most one row per family and day. Rows without a family key have
    no launch.
    """
    key = rules.key
    ts = F.col("timestamp")
    rating = F.col("rating")
    day = F.when(ts.isNotNull(), seconds_to_day(epoch_seconds(ts)))
    bad_rating = rating.isNull() | ~rating.isin(*VALID_RATINGS)
    days = (
        reviews.select(F.col(key), day.alias("day"), bad_rating.alias("bad_rating"), ts.isNull().alias("no_ts"))
        .groupBy(key, "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("bad_rating").alias("bad_rating"),
            F.count_if("no_ts").alias("no_ts"),
        )
    )
    launch = F.when(F.col(key).isNotNull(), F.min("day").over(Window.partitionBy(key)))
    days = days.withColumn("launch_day", launch).withColumn("d", (F.col("day") - F.col("launch_day")).cast("int"))
    out = days.agg(
        F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("null_key"),
        F.sum(F.when(F.col("launch_day").isNull(), F.col("n")).otherwise(0)).alias("null_launch"),
        F.sum(F.when(F.col("d") < 0, F.col("n")).otherwise(0)).alias("negative_day"),
        F.sum("bad_rating").alias("rating_out_of_domain"),
        F.sum("no_ts").alias("null_timestamp"),
        F.min("d").alias("min_day"),
        F.max("d").alias("max_day"),
    )
    counts = ["null_key", "null_launch", "negative_day", "rating_out_of_domain", "null_timestamp"]
    out = out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts], "min_day", "max_day")
    passed = None
    for c in counts:
        cond = F.col(c) == 0
        passed = cond if passed is None else passed & cond
    return out.withColumn("passed", passed)


class InvariantViolation(RuntimeError):
    """Raised when the review table breaks a domain rule."""


def enforce_invariants(report: DataFrame) -> DataFrame:
    """Runs the one-row report once and fails the job if any rule is broken.

    Returns the evaluated report as a local one-row DataFrame so that callers
    do not recompute it.
    """
    row = report.first()
    if row is None or not row["passed"]:
        raise InvariantViolation(f"review table failed its domain rules: {row}")
    spark = report.sparkSession
    return spark.createDataFrame([row], report.schema)

"""Cohort feasibility and leakage diagnostics built on the family profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlysignal.config import RULES_28D, CurationRules
from earlysignal.functions.bins import bucket_table, right_closed_bucket
from earlysignal.functions.time import MS_PER_DAY, SECONDS_PER_DAY, epoch_day, epoch_seconds, floor_div, to_timestamp_millis, utc_year_of_day
from earlysignal.operators.curation import reviews_filtered
from earlysignal.operators.profile import one_meta_row


def _pct(num: Column, den: Column) -> Column:
    return F.when(den != 0, num * 100.0 / den)


def coverage(profile: DataFrame, rules: CurationRules = RULES_28D) -> DataFrame:
    """Per family: launch, last review, coverage in whole days and both window counts."""
    days_cov = floor_div(F.col("last_ms") - F.col("launch_ms"), MS_PER_DAY).cast("int")
    return profile.select(
        rules.key,
        to_timestamp_millis("launch_ms").alias("launch_date"),
        to_timestamp_millis("last_ms").alias("last_review_date"),
        F.col("total_reviews"),
        days_cov.alias("days_coverage"),
        F.col("e_n").alias("reviews_28d"),
        F.col("f_n").alias("future_reviews_28d"),
        (F.col("f_n") > 0).alias("label_window_presence"),
        (days_cov >= rules.horizon_days).alias("reviews_after_window"),
        utc_year_of_day(epoch_day("launch_ms")).cast("int").alias("launch_year"),
    )


SWEEP_THRESHOLDS = (1, 2, 3, 5, 7, 10)


def eligibility_sweep(cov: DataFrame, thresholds=SWEEP_THRESHOLDS, horizon: int = 55) -> DataFrame:
    """Eligible and eligible-and-labelable families for each minimum early-review count."""
    x = cov.select("reviews_28d", "days_coverage", F.explode(F.array(*[F.lit(int(t)) for t in thresholds])).alias("min_reviews"))
    elig = F.col("reviews_28d") >= F.col("min_reviews")
    agg = x.groupBy("min_reviews").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(elig).alias("eligible"),
        F.count_if(elig & (F.col("days_coverage") >= horizon)).alias("eligible_labelable"),
    )
    return agg.select(
        F.col("min_reviews").cast("int"), "eligible", _pct(F.col("eligible"), F.col("_all")).alias("eligible_pct"),
        "eligible_labelable", _pct(F.col("eligible_labelable"), F.col("_all")).alias("eligible_labelable_pct"),
    ).orderBy("min_reviews")


def era(year: Column) -> Column:
    return F.when(year <= 2013, "<=2013").when(year <= 2020, "2014-2020").when(year <= 2022, "2021-2022").otherwise("2023+")


def launch_cohorts(cov: DataFrame, min_reviews: int = 3, horizon: int = 55) -> DataFrame:
    """Per launch year: families, shares with enough early reviews and with a covered label window."""
    e = F.col("reviews_28d")
    agg = cov.groupBy("launch_year").agg(
        F.count(F.lit(1)).alias("products"),
        (F.avg((e >= min_reviews).cast("double")) * 100.0).alias("pct_ge3_early"),
        (F.avg((F.col("days_coverage") >= horizon).cast("double")) * 100.0).alias("pct_labelable"),
        F.median(e).alias("median_early_reviews"),
        F.median(F.when(e > min_reviews, e)).alias("median_early_reviews_gt3"),
    )
    return agg.select(
        F.col("launch_year").cast("int"), "products", "pct_ge3_early", "pct_labelable",
        F.col("median_early_reviews").cast("double"), F.col("median_early_reviews_gt3").cast("double"),
        era(F.col("launch_year")).alias("era"),
    ).orderBy("launch_year")


def index_approx_summary(kept_index: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count, mean, min and max and approximate p50 and p95 of both window counts."""
    rows = []
    aggs = []
    for i, m in enumerate(("reviews_28d", "future_reviews_28d")):
        c = F.col(m)
        aggs += [F.count(c).alias(f"c{i}"), F.avg(c).alias(f"a{i}"), F.min(c).alias(f"mn{i}"), F.max(c).alias(f"mx{i}"),
                 F.percentile_approx(c, [0.5, 0.95], accuracy).alias(f"p{i}")]
        rows.append(F.struct(
            F.lit(m).alias("metric"), F.col(f"c{i}").alias("count"), F.col(f"a{i}").alias("mean"),
            F.col(f"mn{i}").cast("long").alias("min"), F.col(f"mx{i}").cast("long").alias("max"),
            F.col(f"p{i}")[0].cast("long").alias("p50"), F.col(f"p{i}")[1].cast("long").alias("p95"),
        ))
    return kept_index.agg(*aggs).select(F.inline(F.array(*rows)))


AGE_EDGES = [0, 10, 30, 90, 180, 365, 730, 20000]
AGE_LABELS = ["0 - 10d", "11 - 30d", "31 - 90d", "91 - 180d", "181 - 365d", "1 - 2y", "2y+"]


def curated_with_age(reviews: DataFrame, kept: DataFrame, end_sec: Column) -> DataFrame:
    """Curated reviews with ``age``: whole days from the review second to the dataset end."""
    cur = reviews_filtered(reviews, kept)
    return cur.withColumn("age", floor_div(end_sec - epoch_seconds("timestamp"), SECONDS_PER_DAY).cast("int"))


def helpfulness_by_age(curated: DataFrame) -> DataFrame:
    """Helpful-vote statistics of curated reviews by age bucket at the dataset end."""
    label, _ = right_closed_bucket(F.col("age"), AGE_EDGES, AGE_LABELS)
    v = F.col("helpful_vote")
    agg = curated.groupBy(label.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("helpful_mean"), F.median(v).alias("helpful_median"),
        (F.avg((v > 0).cast("double")) * 100.0).alias("pct_helpful_pos"), F.percentile(v, 0.95).alias("helpful_p95"),
    )
    buckets = bucket_table(curated.sparkSession, AGE_LABELS, "age_bucket", "bucket_order")
    return buckets.join(agg, "age_bucket", "left").select(
        "age_bucket", "bucket_order", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.col("helpful_mean").cast("double"), F.col("helpful_median").cast("double"),
        "pct_helpful_pos", F.col("helpful_p95").cast("double"),
    ).orderBy("bucket_order")


def enrich_with_meta(index: DataFrame, meta: DataFrame, key: str = "parent_asin") -> DataFrame:
    """Index rows with catalogue attributes; families without a catalogue row keep nulls."""
    m = one_meta_row(meta.select(key, "main_category", "store", "price", "average_rating", "rating_number"), key)
    m = m.withColumn("_has", F.lit(True))
    j = index.select(key, "keep_product").join(m, key, "left")
    return j.select(
        key, "keep_product", F.coalesce("_has", F.lit(False)).alias("has_meta"),
        "main_category", "store", "price", "average_rating", "rating_number",
    )


def review_sample(population: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(n, population) rows without replacement, fixed by the seed.

    Rows are ordered by a seeded hash of their whole content (ties by the
    content itself), so the draw does not depend on partitioning; Spark keeps
    only the best ``n`` per partition before merging.
    """
    cols = population.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return population.withColumn("_h", h).orderBy("_h", *cols).limit(n).drop("_h")

"""Profiling, data-quality, catalogue and cohort-feasibility reports.

Each function takes the session and the folder holding the landed tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.operators import audience, health, reviewer_pairs
from earlysignal.operators import cohorts as CO
from earlysignal.operators import profile as PR
from earlysignal.operators.curation import gated_profile, index_columns
from earlysignal.operators.launch import dataset_end_seconds, family_profile
from earlysignal.operators.stats import correlation_matrix, spearman_pearson
from earlysignal.session import use_utc, work_dir
from earlysignal.sources.tables import load_meta, load_reviews


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, nulls and exact distinct counts of every column of the review log and catalogue."""
    return PR.table_profile(load_reviews(spark, data_dir), "reviews").unionByName(
        PR.table_profile(load_meta(spark, data_dir), "product_meta")
    )


def store_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows per store value (exact), with percent of rows that name a store."""
    return PR.value_frequency(load_meta(spark, data_dir), "store", "products")


def helpful_vote_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of helpful votes per review."""
    return PR.describe_column(load_reviews(spark, data_dir), "helpful_vote")


def rating_by_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star ratings of verified against unverified purchases."""
    return PR.rating_by_verified(load_reviews(spark, data_dir))


def helpfulness_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpful votes per star rating."""
    return PR.helpfulness_by_rating(load_reviews(spark, data_dir))


def product_stats_asin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime rating, helpful-vote and verification statistics per variant."""
    return PR.product_stats(load_reviews(spark, data_dir))


def engagement_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants with more than one helpful vote per review on average against those with fewer."""
    return PR.engagement_split(PR.product_stats(load_reviews(spark, data_dir)))


def product_stat_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of six per-variant lifetime statistics."""
    cols = ["rating_mean", "rating_std", "review_count", "helpful_avg", "helpful_total", "verified_mean"]
    return correlation_matrix(PR.product_stats(load_reviews(spark, data_dir)), cols)


def variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families reviewed under more than one variant."""
    return PR.variant_counts(load_reviews(spark, data_dir))


def variant_parent_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each variant's family, chosen deterministically, and how many families it was seen under."""
    return PR.variant_parent_map(load_reviews(spark, data_dir))


def title_rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-phrase titles against star ratings."""
    return PR.title_rating_audit(load_reviews(spark, data_dir))


def title_pattern_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles saying "one star", as the whole title or anywhere, with their rating mix."""
    return PR.title_pattern_audit(load_reviews(spark, data_dir))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers per activity bucket, one-review share and 95th percentile."""
    return PR.reviewer_activity(load_reviews(spark, data_dir))


def reviewer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating quantiles and reach of the most active reviewer."""
    return PR.reviewer_profile(load_reviews(spark, data_dir))


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 reviewers with the most reviews."""
    return PR.top_values(load_reviews(spark, data_dir), "user_id", "reviews", 25).orderBy("rank")


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 stores with the most catalogue rows."""
    return PR.top_values(load_meta(spark, data_dir), "store", "products", 25).orderBy("rank")


def rating_cumulative_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star rating distribution with cumulative percent in star order."""
    return PR.cumulative_distribution(load_reviews(spark, data_dir), "rating")


def yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per year, launches per year and launch-cohort reviews."""
    use_utc(spark)
    return PR.yearly_coverage(load_reviews(spark, data_dir))


def lifecycle_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews by elapsed days since their variant's first review."""
    return PR.lifecycle_distribution(load_reviews(spark, data_dir))


def helpful_vote_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of small and large helpful-vote counts."""
    return PR.helpful_vote_histogram(load_reviews(spark, data_dir))


def store_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores by number of catalogued families."""
    return PR.store_size_distribution(load_meta(spark, data_dir))


def reconcile_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed reviews against the catalogue's lifetime rating and rating count."""
    return PR.reconcile_metadata(load_reviews(spark, data_dir), load_meta(spark, data_dir))


def review_meta_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families reviewed but not catalogued, and catalogued but never reviewed."""
    return PR.key_gaps(load_reviews(spark, data_dir), load_meta(spark, data_dir))


def review_meta_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct families per table, families in both and the match rate."""
    return PR.key_overlap(load_reviews(spark, data_dir), load_meta(spark, data_dir))


def reviewed_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows of families with at least one review."""
    return PR.reviewed_metadata(load_meta(spark, data_dir), load_reviews(spark, data_dir))


def store_top25_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogued family's store group among the 25 largest stores or "Unknown"."""
    return PR.store_top_grouping(load_meta(spark, data_dir), 25)


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family: review coverage in days and presence of reviews in both windows."""
    use_utc(spark)
    return CO.coverage(family_profile(load_reviews(spark, data_dir))).drop("launch_year")


def eligibility_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible population by minimum early-review count, with and without a covered label window."""
    return CO.eligibility_sweep(CO.coverage(family_profile(load_reviews(spark, data_dir))))


def launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per launch year: families, early-review and label-window feasibility."""
    return CO.launch_cohorts(CO.coverage(family_profile(load_reviews(spark, data_dir))))


def index_approx_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick summary of early and future review counts of kept families."""
    gated = gated_profile(load_reviews(spark, data_dir))
    return CO.index_approx_summary(index_columns(gated).filter("keep_product"))


def enrich_index_with_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product index with catalogue attributes, one row per family."""
    use_utc(spark)
    index = index_columns(gated_profile(load_reviews(spark, data_dir)))
    return CO.enrich_with_meta(index, load_meta(spark, data_dir))


def _curated_with_age(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    reviews = load_reviews(spark, data_dir)
    kept = gated_profile(reviews).filter("keep_product").select("parent_asin", "launch_sec")
    return CO.curated_with_age(reviews, kept, dataset_end_seconds(reviews))


def helpfulness_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpful votes of curated reviews by their age at the dataset end."""
    return CO.helpfulness_by_age(_curated_with_age(spark, data_dir))


def age_vote_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and linear correlation of curated review age and helpful votes."""
    return spearman_pearson(_curated_with_age(spark, data_dir), "age", "helpful_vote")


def review_sample(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A reproducible sample of early reviews of kept families."""
    cur = _curated_with_age(spark, data_dir)
    pop = cur.filter(F.col("day_from_launch").between(0, 27)).drop("age")
    return CO.review_sample(pop, n, seed)


def product_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling four-week volume and rating of every product, compared with the four weeks before."""
    return health.product_health(load_reviews(spark, data_dir))


def coordinated_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of reviewers who review the same products within a week of each other, on two products or more."""
    return reviewer_pairs.coordinated_reviewers(load_reviews(spark, data_dir))


def audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviewers by store, category and launch year with all subtotals, from a stored daily summary."""
    summary_dir = work_dir(spark, "audience")
    audience.add_delivery(load_reviews(spark, data_dir), summary_dir, "all")
    return audience.audience_reach(audience.read_summary(spark, summary_dir), load_meta(spark, data_dir))

"""Profiling, data-quality and catalogue reports over the review log and catalogue.

Every report is an aggregation Spark combines map-side before shuffling;
order statistics use Spark's exact ``percentile``, whose per-group state is
a map of value counts (bounded by the distinct values, not the rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earlysignal.functions.bins import bucket_table, right_closed_bucket
from earlysignal.functions.time import MS_PER_DAY, elapsed_days, epoch_day, to_timestamp_millis, utc_year_of_day
from earlysignal.operators.ranking import cumulative_by_value


def _pct(num: Column, den: Column) -> Column:
    return F.when(den != 0, num * 100.0 / den)


# ---------------------------------------------------------------- table profile

def _distinct_key(field: T.StructField) -> Column:
    """A comparable form of a column: maps become sorted key-value arrays."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type, row and column counts, nulls and exact distinct non-null values."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_distinct(_distinct_key(f)).alias(f"_d{i}"))
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col("_rows").alias("row_count"),
            F.lit(len(fields)).alias("column_count"), F.col(f"_n{i}").alias("null_count"),
            _pct(F.col(f"_n{i}"), F.col("_rows")).alias("null_pct"), F.col(f"_d{i}").alias("distinct_count"),
        )
        for i, f in enumerate(fields)
    ]
    return stats.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------- frequencies

def value_frequency(df: DataFrame, col: str, count_name: str) -> DataFrame:
    """Count and percent of non-null rows per value of ``col``, most common first."""
    nn = df.filter(F.col(col).isNotNull())
    total = nn.agg(F.count(F.lit(1))).scalar()
    return nn.groupBy(col).agg(F.count(F.lit(1)).alias(count_name)).select(
        col, count_name, _pct(F.col(count_name), total).alias("pct")
    ).orderBy(F.col(count_name).desc(), F.col(col))


def top_values(df: DataFrame, col: str, count_name: str, n: int = 25) -> DataFrame:
    """The ``n`` most frequent non-null values, ties by value ascending, with rank."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(col).asc()).limit(n)
    w = Window.orderBy(F.col(count_name).desc(), F.col(col).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def cumulative_distribution(df: DataFrame, col: str) -> DataFrame:
    """Per value: rows, percent of non-null rows and cumulative percent in value order."""
    c = cumulative_by_value(df, col, {"reviews": F.lit(1)})
    total = df.filter(F.col(col).isNotNull()).agg(F.count(F.lit(1))).scalar()
    return c.select(
        col, F.col("reviews").cast("long").alias("reviews"),
        _pct(F.col("reviews"), total).alias("pct"),
        _pct(F.col("reviews") + F.col("reviews_before"), total).alias("cum_pct"),
    ).orderBy(col)


# ---------------------------------------------------------------- describe

def describe_column(df: DataFrame, col: str) -> DataFrame:
    """count, mean, sample std, min, max and interpolated quartiles of one column."""
    c = F.col(col)
    return df.agg(
        F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"), F.percentile(c, 0.25).alias("p25"), F.percentile(c, 0.5).alias("p50"),
        F.percentile(c, 0.75).alias("p75"), F.max(c).alias("max"),
    )


def rating_by_verified(reviews: DataFrame) -> DataFrame:
    """Rating statistics of verified and unverified purchases (null flag left out)."""
    r = F.col("rating")
    return reviews.filter(F.col("verified_purchase").isNotNull()).groupBy("verified_purchase").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(r).alias("mean_rating"), F.median(r).alias("median_rating"),
        F.stddev_samp(r).alias("std_rating"), F.min(r).alias("min_rating"), F.max(r).alias("max_rating"),
    ).orderBy("verified_purchase")


def helpfulness_by_rating(reviews: DataFrame) -> DataFrame:
    """Per star rating: reviews, mean helpful votes and percent with a vote."""
    v = F.col("helpful_vote")
    return reviews.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(v).alias("mean_votes"),
        (F.avg(F.coalesce(v > 0, F.lit(False)).cast("double")) * 100.0).alias("pct_with_vote"),
    ).orderBy("rating")


# ---------------------------------------------------------------- variant statistics

def product_stats(reviews: DataFrame, key: str = "asin") -> DataFrame:
    """Per variant: lifetime rating, helpful-vote and verification statistics."""
    r = F.col("rating")
    v = F.col("helpful_vote")
    vp = F.col("verified_purchase")
    s = reviews.groupBy(key).agg(
        F.avg(r).alias("rating_mean"), F.min(r).alias("rating_min"), F.max(r).alias("rating_max"),
        F.stddev_samp(r).alias("rating_std"), F.count(F.lit(1)).alias("review_count"),
        F.sum(v).alias("helpful_total"), F.avg(v).alias("helpful_avg"), F.max(v).alias("helpful_max"),
        F.avg(vp.cast("double")).alias("verified_mean"), F.count(vp).alias("verified_count"),
        F.count_if(vp).alias("verified_total"),
    )
    return s.select(
        key, "rating_mean", "rating_min", "rating_max", "rating_std", "review_count",
        (F.col("rating_max") - F.col("rating_min")).alias("rating_range"),
        "helpful_total", "helpful_avg", "helpful_max", "verified_mean", "verified_count", "verified_total",
        (F.col("helpful_total") / F.col("review_count")).alias("helpful_ratio"),
    )


def engagement_split(stats: DataFrame) -> DataFrame:
    """Variants averaging more than one helpful vote per review against those averaging fewer."""
    seg = F.when(F.col("helpful_ratio") > 1, "high").when(F.col("helpful_ratio") < 1, "low")
    agg = stats.withColumn("segment", seg).filter(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.count(F.lit(1)).alias("products"), F.avg("rating_mean").alias("avg_rating"),
        F.avg("rating_std").alias("avg_rating_std"), F.avg("review_count").alias("avg_review_count"),
    )
    segs = stats.sparkSession.createDataFrame([("high",), ("low",)], "segment string")
    return segs.join(agg, "segment", "left").select(
        "segment", F.coalesce("products", F.lit(0)).alias("products"), "avg_rating", "avg_rating_std", "avg_review_count"
    ).orderBy("segment")


def variant_counts(reviews: DataFrame) -> DataFrame:
    """Families reviewed under one or several variants."""
    fam = reviews.groupBy("parent_asin").agg(F.count_distinct("asin").alias("variants"))
    agg = fam.agg(F.count(F.lit(1)).alias("families"), F.count_if(F.col("variants") > 1).alias("multi_variant"))
    return agg.select(
        "families", "multi_variant", (F.col("families") - F.col("multi_variant")).alias("single_variant"),
        _pct(F.col("multi_variant"), F.col("families")).alias("pct_multi"),
    )


def variant_parent_map(reviews: DataFrame) -> DataFrame:
    """Each variant's family (of its earliest review, ties to the smallest) and its number of families."""
    first = F.min_by(F.col("parent_asin"), F.struct(F.col("timestamp"), F.col("parent_asin")))
    return reviews.groupBy("asin").agg(first.alias("parent_asin"), F.count_distinct("parent_asin").alias("n_parents"))


# ---------------------------------------------------------------- title audits

STAR_PHRASES = ["one star", "two star", "three star", "four star", "five star"]


def title_rating_audit(reviews: DataFrame) -> DataFrame:
    """Titles that are exactly a star phrase (after lower-casing) against the rating."""
    low = F.lower(F.col("title"))
    aggs = [F.count_if(F.col("title").isNull()).alias("null_titles")]
    for i, p in enumerate(STAR_PHRASES):
        m = F.coalesce(low == p, F.lit(False))
        aggs += [F.count_if(m).alias(f"m{i}"), F.count_if(m & (F.col("rating") != float(i + 1))).alias(f"x{i}")]
    a = reviews.agg(*aggs)
    rows = [
        F.struct(F.lit(p).alias("phrase"), F.lit(i + 1).alias("stars"), F.col(f"m{i}").alias("matches"),
                 F.col(f"x{i}").alias("mismatches"), F.col("null_titles").alias("null_titles"))
        for i, p in enumerate(STAR_PHRASES)
    ]
    return a.select(F.inline(F.array(*rows)))


# "One star" as words of their own, alone in a title or anywhere. Word characters are
# Unicode letters, digits and the underscore; Java's own class has emoji parts as well.
_WORD = r"\p{L}\p{N}_"
_ONE_STAR = r"one[\s-]*star"
ONE_STAR_WHOLE = rf"(?iU)^[^{_WORD}]*{_ONE_STAR}[^{_WORD}]*$"
ONE_STAR_ANYWHERE = rf"(?iU)(?<![{_WORD}]){_ONE_STAR}(?![{_WORD}])"


def title_pattern_audit(reviews: DataFrame) -> DataFrame:
    """Rating mix, distinct titles and mismatching rows of titles matching the one-star patterns."""
    t = F.col("title")
    pats = F.array(
        F.struct(F.lit("whole").alias("pattern"), F.coalesce(t.rlike(ONE_STAR_WHOLE), F.lit(False)).alias("hit")),
        F.struct(F.lit("anywhere").alias("pattern"), F.coalesce(t.rlike(ONE_STAR_ANYWHERE), F.lit(False)).alias("hit")),
    )
    hits = reviews.select("title", "rating", F.explode(pats).alias("p")).filter("p.hit").select("p.pattern", "title", "rating")
    per_rating = hits.groupBy("pattern", "rating").agg(F.count(F.lit(1)).alias("rows"))
    per_pattern = hits.groupBy("pattern").agg(
        F.count_distinct("title").alias("distinct_titles"),
        F.count_if(F.col("rating") != 1.0).alias("mismatch_rows"),
    )
    return per_rating.join(per_pattern, "pattern").select("pattern", "rating", "rows", "distinct_titles", "mismatch_rows")


# ---------------------------------------------------------------- reviewers

ACTIVITY_EDGES = [0, 1, 2, 5, 10, 20, 50, 100, float("inf")]
ACTIVITY_LABELS = ["1", "2", "3–5", "6–10", "11–20", "21–50", "51–100", "101+"]


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Reviewers per activity bucket, with the one-review share and the 95th percentile."""
    per_user = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    label, _ = right_closed_bucket(F.col("n"), ACTIVITY_EDGES, ACTIVITY_LABELS)
    counts = per_user.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("users"))
    summary = per_user.agg(
        F.count(F.lit(1)).alias("total_users"), F.count_if(F.col("n") == 1).alias("ones"),
        F.percentile("n", 0.95).alias("p95_reviews"),
    )
    total = summary.select("total_users").scalar()
    ones = summary.select("ones").scalar()
    p95 = summary.select("p95_reviews").scalar()
    buckets = bucket_table(reviews.sparkSession, ACTIVITY_LABELS, "bucket", "bucket_order")
    return buckets.join(counts, "bucket", "left").select(
        "bucket", "bucket_order", F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        _pct(F.coalesce("users", F.lit(0)), total).alias("pct_users"),
        total.alias("total_users"), _pct(ones, total).alias("pct_one_review"), p95.alias("p95_reviews"),
    ).orderBy("bucket_order")


REVIEWER_QUANTILES = [("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p85", 0.85), ("p95", 0.95), ("p99", 0.99)]


def reviewer_profile(reviews: DataFrame) -> DataFrame:
    """Rating quantiles and reach of the most active reviewer (ties to the smallest id)."""
    top = top_values(reviews, "user_id", "reviews", 1).select("user_id")
    theirs = reviews.join(top, "user_id", "left_semi")
    r = F.col("rating")
    return theirs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(r).alias("mean_rating"),
        *[F.percentile(r, q).alias(name) for name, q in REVIEWER_QUANTILES],
        F.count_distinct("asin").alias("distinct_asins"), F.count_distinct("parent_asin").alias("distinct_families"),
    )


# ---------------------------------------------------------------- time coverage

def yearly_coverage(reviews: DataFrame) -> DataFrame:
    """Reviews per year, family launches per year and the reviews of each launch cohort."""
    year = utc_year_of_day(epoch_day("timestamp"))
    per_year = reviews.groupBy(year.alias("year")).agg(F.count(F.lit(1)).alias("reviews"))
    fam = reviews.groupBy("parent_asin").agg(F.min("timestamp").alias("launch_ms"), F.count(F.lit(1)).alias("n"))
    cohorts = fam.groupBy(utc_year_of_day(epoch_day("launch_ms")).alias("year")).agg(
        F.count(F.lit(1)).alias("launches"), F.sum("n").alias("cohort_reviews")
    )
    first = reviews.agg(F.min("timestamp")).scalar()
    last = reviews.agg(F.max("timestamp")).scalar()
    return per_year.join(cohorts, "year", "left").select(
        F.col("year").cast("int"), "reviews", F.coalesce("launches", F.lit(0)).alias("launches"),
        F.coalesce("cohort_reviews", F.lit(0)).alias("cohort_reviews"),
        to_timestamp_millis(first).alias("first_review"), to_timestamp_millis(last).alias("last_review"),
    ).orderBy("year")


LIFECYCLE_EDGES = [-1, 7, 30, 60, 90, 180, 365, float("inf")]
LIFECYCLE_LABELS = ["Week 1", "Days 8-30", "Days 31-60", "Days 61-90", "Days 91-180", "Days 181-365", "Year 2+"]


def variant_launch(reviews: DataFrame, key: str = "asin") -> DataFrame:
    """Earliest review time (epoch ms) of each variant."""
    return reviews.groupBy(key).agg(F.min("timestamp").alias("launch_ms"))


def lifecycle_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews by elapsed days since their variant's first review, in seven stages."""
    j = reviews.select("asin", "timestamp").join(variant_launch(reviews), "asin")
    e = elapsed_days("timestamp", "launch_ms")
    label, _ = right_closed_bucket(e, LIFECYCLE_EDGES, LIFECYCLE_LABELS)
    counts = j.groupBy(label.alias("stage")).agg(F.count(F.lit(1)).alias("reviews"))
    total = reviews.agg(F.count(F.lit(1))).scalar()
    stages = bucket_table(reviews.sparkSession, LIFECYCLE_LABELS, "stage", "stage_order")
    return stages.join(counts, "stage", "left").select(
        "stage", "stage_order", F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        _pct(F.coalesce("reviews", F.lit(0)), total).alias("pct"),
    ).orderBy("stage_order")


# ---------------------------------------------------------------- histograms

def equal_width_histogram(df: DataFrame, col: str, subsets: list[tuple[str, Column, int]]) -> DataFrame:
    """Equal-width bins (last bin closed) per named subset, empty bins included."""
    v = F.col(col).cast("double")
    parts = []
    for name, cond, bins in subsets:
        sub = df.filter(cond & F.col(col).isNotNull()).select(v.alias("v"))
        bounds = sub.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
        lo = bounds.select("lo").scalar()
        hi = bounds.select("hi").scalar()
        width = (hi - lo) / float(bins)
        b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins))).cast("int")
        counts = sub.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("reviews"))
        grid = bounds.filter(F.col("lo").isNotNull()).select(
            F.lit(name).alias("subset"), F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi"
        )
        w = (F.col("hi") - F.col("lo")) / float(bins)
        parts.append(grid.join(counts, "bin", "left").select(
            "subset", F.col("bin").cast("int"),
            (F.col("lo") + (F.col("bin") - 1) * w).alias("lo_edge"), (F.col("lo") + F.col("bin") * w).alias("hi_edge"),
            F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def helpful_vote_histogram(reviews: DataFrame) -> DataFrame:
    """Histograms of helpful votes below 13 (13 bins) and above 13 (100 bins)."""
    v = F.col("helpful_vote")
    return equal_width_histogram(reviews, "helpful_vote", [("lt13", v < 13, 13), ("gt13", v > 13, 100)])


def store_size_distribution(meta: DataFrame) -> DataFrame:
    """Number of stores per count of distinct catalogued families; flags the largest."""
    per_store = meta.filter(F.col("store").isNotNull()).groupBy("store").agg(
        F.count_distinct("parent_asin").alias("products_per_store")
    )
    dist = per_store.groupBy("products_per_store").agg(F.count(F.lit(1)).alias("stores"))
    largest = per_store.agg(F.max("products_per_store")).scalar()
    return dist.select("products_per_store", "stores", (F.col("products_per_store") == largest).alias("is_largest")).orderBy(
        "products_per_store"
    )


# ---------------------------------------------------------------- keys and catalogue

def one_meta_row(meta: DataFrame, key: str = "parent_asin") -> DataFrame:
    """One catalogue row per family; repeated catalogue rows are identical copies."""
    return meta.dropDuplicates([key])


def reconcile_metadata(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Observed review count and mean against the catalogue's lifetime rating and count."""
    obs = reviews.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("observed_reviews"), F.avg("rating").alias("observed_mean")
    )
    m = one_meta_row(meta.select("parent_asin", "average_rating", "rating_number"))
    j = obs.join(m, "parent_asin", "inner")
    return j.select(
        "parent_asin", "observed_reviews", "observed_mean", "average_rating", "rating_number",
        (F.col("observed_mean") - F.col("average_rating")).alias("rating_gap"),
        (F.col("rating_number") - F.col("observed_reviews")).alias("rating_count_gap"),
    )


def key_gaps(reviews: DataFrame, meta: DataFrame, key: str = "parent_asin") -> DataFrame:
    """Families present in exactly one of the two tables, with the side they are on."""
    a = reviews.select(key).distinct().withColumn("_r", F.lit(True))
    b = meta.select(key).distinct().withColumn("_m", F.lit(True))
    j = a.join(b, key, "full_outer")
    side = F.when(F.col("_m").isNull(), "reviews_only").when(F.col("_r").isNull(), "meta_only")
    return j.select(key, side.alias("side")).filter(F.col("side").isNotNull())


def key_overlap(reviews: DataFrame, meta: DataFrame, key: str = "parent_asin") -> DataFrame:
    """Distinct families per side, families in both and the match rate."""
    a = reviews.select(key).distinct().withColumn("_r", F.lit(1))
    b = meta.select(key).distinct().withColumn("_m", F.lit(1))
    agg = a.join(b, key, "full_outer").agg(
        F.count("_r").alias("review_keys"), F.count("_m").alias("meta_keys"),
        F.count_if(F.col("_r").isNotNull() & F.col("_m").isNotNull()).alias("common"),
    )
    return agg.select("review_keys", "meta_keys", "common", F.when(F.col("review_keys") > 0, F.col("common") / F.col("review_keys")).alias("match_rate"))


def reviewed_metadata(meta: DataFrame, reviews: DataFrame, key: str = "parent_asin") -> DataFrame:
    """Catalogue rows of families with at least one review."""
    return meta.join(reviews.select(key).distinct(), key, "left_semi").select(meta.columns)


def store_top_grouping(meta: DataFrame, n: int = 25) -> DataFrame:
    """Each catalogued family's store group: one of the n largest stores, or "Unknown"."""
    top = top_values(meta, "store", "products", n).select(F.col("store").alias("_top"))
    fam = one_meta_row(meta.select("parent_asin", "store", "main_category"))
    j = fam.join(F.broadcast(top), fam["store"] == top["_top"], "left")
    group = F.when(F.col("_top").isNotNull() & (F.col("_top") != "Unknown"), F.col("_top")).otherwise(F.lit("Unknown"))
    return j.select(
        "parent_asin", group.alias("store_group"), F.col("main_category").alias("category"),
        (group != "Unknown").alias("in_top_store"),
    )

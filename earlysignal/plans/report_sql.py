"""Reference SQL (DuckDB dialect) of the reports; see ``oracle_sql`` for the rules it follows."""

RATING_CUMULATIVE_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS reviews, 100.0 * count(*) / sum(count(*)) OVER () AS pct,
       100.0 * sum(count(*)) OVER (ORDER BY rating) / sum(count(*)) OVER () AS cum_pct
FROM reviews WHERE rating IS NOT NULL GROUP BY rating
"""

YEARLY_COVERAGE_SQL = """
WITH r AS (SELECT *, year(make_timestamp("timestamp" * 1000)) AS year, min("timestamp") OVER (PARTITION BY parent_asin) AS launch FROM reviews),
cohorts AS (
  SELECT year(make_timestamp(launch * 1000)) AS year, count(DISTINCT parent_asin) AS launches, count(*) AS cohort_reviews FROM r GROUP BY 1
), ends AS (SELECT make_timestamp(min("timestamp") * 1000) AS first_review, make_timestamp(max("timestamp") * 1000) AS last_review FROM reviews)
SELECT y.year, y.reviews, coalesce(launches, 0) AS launches, coalesce(cohort_reviews, 0) AS cohort_reviews, first_review, last_review
FROM (SELECT year, count(*) AS reviews FROM r GROUP BY year) y LEFT JOIN cohorts USING (year) CROSS JOIN ends
"""

LIFECYCLE_DISTRIBUTION_SQL = """
WITH stages(stage, stage_order, low, high) AS (VALUES
  ('Week 1', 1, 0, 7), ('Days 8-30', 2, 8, 30), ('Days 31-60', 3, 31, 60), ('Days 61-90', 4, 61, 90),
  ('Days 91-180', 5, 91, 180), ('Days 181-365', 6, 181, 365), ('Year 2+', 7, 366, 1000000)),
r AS (SELECT ("timestamp" - min("timestamp") OVER (PARTITION BY asin)) // 86400000 AS elapsed FROM reviews)
SELECT stage, stage_order, count(elapsed) AS reviews, 100.0 * count(elapsed) / (SELECT count(*) FROM reviews) AS pct
FROM stages LEFT JOIN r ON elapsed BETWEEN low AND high GROUP BY stage, stage_order
"""

HELPFUL_VOTE_HISTOGRAM_SQL = """
WITH v AS (
  SELECT CASE WHEN helpful_vote < 13 THEN 'lt13' ELSE 'gt13' END AS subset, CASE WHEN helpful_vote < 13 THEN 13 ELSE 100 END AS bins, helpful_vote AS v
  FROM reviews WHERE helpful_vote <> 13
), ends AS (SELECT subset, bins, min(v)::DOUBLE AS lo, max(v)::DOUBLE AS hi FROM v GROUP BY subset, bins),
placed AS (
  SELECT subset, CASE WHEN hi = lo THEN 1 ELSE least(floor((v - lo) / ((hi - lo) / bins))::INT + 1, bins) END AS bin FROM v JOIN ends USING (subset, bins)
), all_bins AS (SELECT *, unnest(range(1, bins + 1))::INT AS bin FROM ends)
SELECT subset, bin, lo + (bin - 1) * ((hi - lo) / bins) AS lo_edge, lo + bin * ((hi - lo) / bins) AS hi_edge, count(p.bin) AS reviews
FROM all_bins LEFT JOIN placed p USING (subset, bin) GROUP BY ALL
"""

STORE_SIZE_DISTRIBUTION_SQL = """
WITH sizes AS (SELECT store, count(DISTINCT parent_asin) AS products_per_store FROM product_meta WHERE store IS NOT NULL GROUP BY store)
SELECT products_per_store, count(*) AS stores, products_per_store = max(products_per_store) OVER () AS is_largest FROM sizes GROUP BY products_per_store
"""

RECONCILE_METADATA_SQL = """
WITH seen AS (SELECT parent_asin, count(*) AS observed_reviews, avg(rating) AS observed_mean FROM reviews GROUP BY parent_asin),
page AS (SELECT DISTINCT ON (parent_asin) parent_asin, average_rating, rating_number FROM product_meta)
SELECT parent_asin, observed_reviews, observed_mean, average_rating, rating_number,
       observed_mean - average_rating AS rating_gap, rating_number - observed_reviews AS rating_count_gap
FROM seen JOIN page USING (parent_asin)
"""

HELPFULNESS_BY_RATING_SQL = """
SELECT rating, count(*) AS reviews, avg(helpful_vote) AS mean_votes, 100 * avg((helpful_vote > 0)::INT) AS pct_with_vote FROM reviews GROUP BY rating
"""

PRODUCT_STATS_SQL = """
SELECT asin, avg(rating) AS rating_mean, min(rating) AS rating_min, max(rating) AS rating_max, stddev_samp(rating) AS rating_std,
       count(*) AS review_count, max(rating) - min(rating) AS rating_range, sum(helpful_vote)::BIGINT AS helpful_total,
       avg(helpful_vote) AS helpful_avg, max(helpful_vote) AS helpful_max, avg(verified_purchase::INT) AS verified_mean,
       count(verified_purchase) AS verified_count, count(*) FILTER (WHERE verified_purchase) AS verified_total,
       sum(helpful_vote) / count(*) AS helpful_ratio
FROM reviews GROUP BY asin
"""

ENGAGEMENT_SPLIT_SQL = f"""
WITH stats AS ({PRODUCT_STATS_SQL})
SELECT segment, count(asin) AS products, avg(rating_mean) AS avg_rating, avg(rating_std) AS avg_rating_std, avg(review_count) AS avg_review_count
FROM (VALUES ('high', 1), ('low', -1)) s(segment, side) LEFT JOIN stats ON sign(helpful_ratio - 1) = side GROUP BY segment
"""

TITLE_RATING_AUDIT_SQL = """
SELECT phrase, stars, count(title) AS matches, count(*) FILTER (WHERE rating <> stars) AS mismatches,
       (SELECT count(*) FROM reviews WHERE title IS NULL) AS null_titles
FROM (VALUES ('one star', 1), ('two star', 2), ('three star', 3), ('four star', 4), ('five star', 5)) p(phrase, stars)
LEFT JOIN reviews ON lower(title) = phrase GROUP BY phrase, stars
"""

REVIEWER_ACTIVITY_SQL = """
WITH buckets(bucket, bucket_order, low, high) AS (VALUES
  ('1', 1, 1, 1), ('2', 2, 2, 2), ('3–5', 3, 3, 5), ('6–10', 4, 6, 10), ('11–20', 5, 11, 20), ('21–50', 6, 21, 50), ('51–100', 7, 51, 100),
  ('101+', 8, 101, 9223372036854775807)),
people AS (SELECT user_id, count(*) AS n FROM reviews GROUP BY user_id),
whole AS (SELECT count(*) AS total_users, 100 * avg((n = 1)::INT) AS pct_one_review, quantile_cont(n, 0.95) AS p95_reviews FROM people)
SELECT bucket, bucket_order, count(n) AS users, 100.0 * count(n) / total_users AS pct_users, total_users, pct_one_review, p95_reviews
FROM buckets CROSS JOIN whole LEFT JOIN people ON n BETWEEN low AND high
GROUP BY bucket, bucket_order, total_users, pct_one_review, p95_reviews
"""

REVIEWER_PROFILE_SQL = """
WITH most AS (SELECT user_id FROM reviews GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT user_id, count(*) AS reviews, avg(rating) AS mean_rating, quantile_cont(rating, 0.05) AS p05, quantile_cont(rating, 0.25) AS p25,
       quantile_cont(rating, 0.5) AS p50, quantile_cont(rating, 0.75) AS p75, quantile_cont(rating, 0.85) AS p85, quantile_cont(rating, 0.95) AS p95,
       quantile_cont(rating, 0.99) AS p99, count(DISTINCT asin) AS distinct_asins, count(DISTINCT parent_asin) AS distinct_families
FROM reviews JOIN most USING (user_id) GROUP BY user_id
"""

TOP_STORES_SQL = """
SELECT store, count(*) AS products, row_number() OVER (ORDER BY count(*) DESC, store) AS rank
FROM product_meta WHERE store IS NOT NULL GROUP BY store ORDER BY rank LIMIT 25
"""

REVIEW_META_KEY_GAPS_SQL = """
SELECT DISTINCT parent_asin, 'reviews_only' AS side FROM reviews ANTI JOIN product_meta USING (parent_asin)
UNION ALL SELECT DISTINCT parent_asin, 'meta_only' FROM product_meta ANTI JOIN reviews USING (parent_asin)
"""

VARIANT_PARENT_MAP_SQL = """
SELECT asin, min_by(parent_asin, ("timestamp", parent_asin)) AS parent_asin, count(DISTINCT parent_asin) AS n_parents FROM reviews GROUP BY asin
"""

# Per family: launch, last review and what its two windows hold.
COVERAGE_CTE = """
WITH r AS (
  SELECT *, min("timestamp") OVER (PARTITION BY parent_asin) AS launch FROM reviews
), coverage AS (
  SELECT parent_asin, launch, max("timestamp") AS latest, count(*) AS total_reviews, (max("timestamp") - launch) // 86400000 AS days_coverage,
         count(*) FILTER (WHERE "timestamp" // 86400000 - launch // 86400000 <= 27) AS reviews_28d,
         count(*) FILTER (WHERE "timestamp" // 86400000 - launch // 86400000 BETWEEN 28 AND 55) AS future_reviews_28d
  FROM r GROUP BY parent_asin, launch
)
"""

# Launch and latest review are shown to the second.
PRODUCT_COVERAGE_SQL = COVERAGE_CTE + """
SELECT parent_asin, make_timestamp(launch * 1000) AS launch_date, make_timestamp(latest * 1000) AS last_review_date, total_reviews, days_coverage,
       reviews_28d, future_reviews_28d, future_reviews_28d > 0 AS label_window_presence, days_coverage >= 55 AS reviews_after_window
FROM coverage
"""

ELIGIBILITY_SWEEP_SQL = COVERAGE_CTE + """
SELECT min_reviews, count(*) FILTER (WHERE reviews_28d >= min_reviews) AS eligible, 100 * avg((reviews_28d >= min_reviews)::INT) AS eligible_pct,
       count(*) FILTER (WHERE reviews_28d >= min_reviews AND days_coverage >= 55) AS eligible_labelable,
       100 * avg((reviews_28d >= min_reviews AND days_coverage >= 55)::INT) AS eligible_labelable_pct
FROM coverage CROSS JOIN (VALUES (1), (2), (3), (5), (7), (10)) t(min_reviews) GROUP BY min_reviews
"""

LAUNCH_COHORTS_SQL = COVERAGE_CTE + """
SELECT year(make_timestamp(launch * 1000)) AS launch_year, count(*) AS products, 100 * avg((reviews_28d >= 3)::INT) AS pct_ge3_early,
       100 * avg((days_coverage >= 55)::INT) AS pct_labelable, median(reviews_28d) AS median_early_reviews,
       median(reviews_28d) FILTER (WHERE reviews_28d > 3) AS median_early_reviews_gt3,
       CASE WHEN launch_year <= 2013 THEN '<=2013' WHEN launch_year <= 2020 THEN '2014-2020' WHEN launch_year <= 2022 THEN '2021-2022' ELSE '2023+' END AS era
FROM coverage GROUP BY launch_year
"""

STORE_TOP25_GROUPING_SQL = f"""
WITH top AS ({TOP_STORES_SQL}), page AS (SELECT DISTINCT ON (parent_asin) parent_asin, store, main_category FROM product_meta)
SELECT parent_asin, coalesce(nullif(top.store, 'Unknown'), 'Unknown') AS store_group, main_category AS category,
       coalesce(top.store <> 'Unknown', false) AS in_top_store
FROM page LEFT JOIN top USING (store)
"""

#: Query name -> reference SQL.
REPORT_QUERIES = {
    "rating_cumulative_distribution": RATING_CUMULATIVE_DISTRIBUTION_SQL,
    "yearly_coverage": YEARLY_COVERAGE_SQL,
    "lifecycle_distribution": LIFECYCLE_DISTRIBUTION_SQL,
    "helpful_vote_histogram": HELPFUL_VOTE_HISTOGRAM_SQL,
    "store_size_distribution": STORE_SIZE_DISTRIBUTION_SQL,
    "reconcile_metadata": RECONCILE_METADATA_SQL,
    "helpfulness_by_rating": HELPFULNESS_BY_RATING_SQL,
    "product_stats_asin": PRODUCT_STATS_SQL,
    "engagement_split": ENGAGEMENT_SPLIT_SQL,
    "title_rating_audit": TITLE_RATING_AUDIT_SQL,
    "reviewer_activity": REVIEWER_ACTIVITY_SQL,
    "reviewer_profile": REVIEWER_PROFILE_SQL,
    "top_stores": TOP_STORES_SQL,
    "review_meta_key_gaps": REVIEW_META_KEY_GAPS_SQL,
    "variant_parent_map": VARIANT_PARENT_MAP_SQL,
    "product_coverage": PRODUCT_COVERAGE_SQL,
    "eligibility_sweep": ELIGIBILITY_SWEEP_SQL,
    "launch_cohorts": LAUNCH_COHORTS_SQL,
    "store_top25_grouping": STORE_TOP25_GROUPING_SQL,
}

"""Reference SQL (DuckDB dialect) stating what several queries return.

The tables are views named after the landed tables. Integer division uses
``//``; times are epoch milliseconds, days are UTC calendar days. Tests run
each statement next to the Spark query of the same name and compare results.
"""

from earlysignal.plans.report_sql import REPORT_QUERIES

# Per-family launch, window counts and the keep rule of the 28-day curation.
KEPT_FAMILIES_CTE = """
WITH r AS (
  SELECT *, "timestamp" // 1000 AS sec, ("timestamp" // 1000) // 86400 AS day FROM reviews
), fam AS (
  SELECT parent_asin, min(sec) AS launch_sec FROM r GROUP BY parent_asin
), endt AS (SELECT max(sec) AS end_sec FROM r),
rd AS (
  SELECT r.*, f.launch_sec, CAST(r.day - f.launch_sec // 86400 AS INTEGER) AS d
  FROM r JOIN fam f USING (parent_asin)
), idx AS (
  SELECT parent_asin, launch_sec,
         count(*) FILTER (WHERE d BETWEEN 0 AND 27) AS reviews_28d,
         count(*) FILTER (WHERE d BETWEEN 28 AND 55) AS future_reviews_28d
  FROM rd GROUP BY parent_asin, launch_sec
), gated AS (
  SELECT idx.*, end_sec,
         launch_sec <= (end_sec // 86400 - 55) * 86400 AS observable_55d,
         reviews_28d >= 3 AS eligible
  FROM idx CROSS JOIN endt
), kept AS (
  SELECT parent_asin, launch_sec FROM gated WHERE eligible AND observable_55d
)
"""

PRODUCT_INDEX_SQL = KEPT_FAMILIES_CTE + """
SELECT parent_asin,
       make_timestamp(launch_sec * 1000000) AS launch_date,
       reviews_28d, future_reviews_28d,
       make_timestamp(end_sec * 1000000) AS dataset_end,
       observable_55d, eligible,
       CASE WHEN observable_55d THEN CAST(future_reviews_28d > 0 AS INTEGER) END AS traction_flag,
       CASE WHEN observable_55d THEN 1 - CAST(future_reviews_28d > 0 AS INTEGER) END AS low_traction_flag,
       eligible AND observable_55d AS keep_product,
       CAST(year(make_timestamp(launch_sec * 1000000)) AS INTEGER) AS launch_year
FROM gated
"""

EARLY_FEATURES_SQL = KEPT_FAMILIES_CTE + """
SELECT parent_asin,
       count(*) AS reviews_28d,
       count(DISTINCT day) AS active_days_28d,
       avg(rating) AS avg_rating_28d,
       stddev_samp(rating) AS std_rating_28d,
       avg(CASE WHEN rating <= 2 THEN 1.0 ELSE 0.0 END) AS low_star_share_28d,
       CAST(sum(helpful_vote) AS BIGINT) AS helpful_sum_28d,
       avg(helpful_vote) AS helpful_mean_28d,
       avg(CASE WHEN helpful_vote > 0 THEN 1.0 ELSE 0.0 END) AS helpful_share_pos_28d,
       avg(CASE WHEN verified_purchase THEN 1.0 ELSE 0.0 END) AS verified_rate_28d,
       count(*) / 28.0 AS reviews_per_day_28d
FROM rd JOIN kept USING (parent_asin, launch_sec)
WHERE d BETWEEN 0 AND 27
GROUP BY parent_asin
"""

EARLY_RATING_TREND_SQL = KEPT_FAMILIES_CTE + """
, s AS (
  SELECT parent_asin, count(*)::DOUBLE AS n, sum(d)::DOUBLE AS sx, sum(rating) AS sy,
         sum(d * rating) AS sxy, sum(d * d)::DOUBLE AS sxx
  FROM rd JOIN kept USING (parent_asin, launch_sec) WHERE d BETWEEN 0 AND 27 GROUP BY parent_asin
)
SELECT parent_asin,
       CASE WHEN n >= 3 AND n * sxx - sx * sx <> 0 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx) ELSE 0.0 END
         AS rating_slope_28d,
       CAST(n >= 3 AS INTEGER) AS rating_trend_enough_reviews
FROM s
"""

EARLY_VELOCITY_SQL = KEPT_FAMILIES_CTE + """
SELECT parent_asin,
       count(*) FILTER (WHERE d BETWEEN 0 AND 6) AS reviews_7d,
       count(*) FILTER (WHERE d BETWEEN 0 AND 13) AS reviews_14d,
       count(*) FILTER (WHERE d BETWEEN 0 AND 27) AS reviews_28d,
       (count(*) FILTER (WHERE d BETWEEN 0 AND 6)) / greatest(count(*) FILTER (WHERE d BETWEEN 0 AND 27), 1)::DOUBLE
         AS share_reviews_7d,
       (count(*) FILTER (WHERE d BETWEEN 0 AND 13)) / greatest(count(*) FILTER (WHERE d BETWEEN 0 AND 27), 1)::DOUBLE
         AS share_reviews_14d
FROM kept JOIN rd USING (parent_asin, launch_sec)
GROUP BY parent_asin
"""

EARLY_STAR_MIX_SQL = KEPT_FAMILIES_CTE + """
, s AS (
  SELECT parent_asin,
         avg(CASE WHEN rating = 1 THEN 1.0 ELSE 0.0 END) AS s1, avg(CASE WHEN rating = 2 THEN 1.0 ELSE 0.0 END) AS s2,
         avg(CASE WHEN rating = 3 THEN 1.0 ELSE 0.0 END) AS s3, avg(CASE WHEN rating = 4 THEN 1.0 ELSE 0.0 END) AS s4,
         avg(CASE WHEN rating = 5 THEN 1.0 ELSE 0.0 END) AS s5
  FROM rd JOIN kept USING (parent_asin, launch_sec) WHERE d BETWEEN 0 AND 27 GROUP BY parent_asin
)
SELECT parent_asin, s1 AS share_1star_28d, s2 AS share_2star_28d, s3 AS share_3star_28d, s4 AS share_4star_28d,
       s5 AS share_5star_28d, s1 + s2 AS neg_share_28d, s3 AS neu_share_28d, s4 + s5 AS pos_share_28d,
       (s4 + s5) - (s1 + s2) AS net_rating_balance_28d, (s4 + s5) + (s1 + s2) AS rating_polarity_28d,
       s1 + s5 AS extreme_polarity_28d, 2 * least(s4 + s5, s1 + s2) AS div_rating_28d
FROM s
"""

FUTURE_OUTCOMES_SQL = KEPT_FAMILIES_CTE + """
, e AS (
  SELECT parent_asin, sum(rating) / count(rating) AS early_avg
  FROM rd JOIN kept USING (parent_asin, launch_sec) WHERE d BETWEEN 0 AND 27 GROUP BY parent_asin
), f AS (
  SELECT parent_asin, count(*) AS n, sum(rating) / count(rating) AS favg,
         count(*) FILTER (WHERE rating <= 2) / count(*)::DOUBLE AS flow
  FROM rd JOIN kept USING (parent_asin, launch_sec) WHERE d BETWEEN 28 AND 55 GROUP BY parent_asin
), j AS (
  SELECT e.parent_asin, coalesce(f.n, 0) AS n, f.favg, f.flow, f.favg - e.early_avg AS delta
  FROM e LEFT JOIN f USING (parent_asin)
)
SELECT parent_asin, n AS future_reviews_28d, favg AS future_avg_rating, flow AS future_low_star_rating,
       delta AS rating_delta,
       coalesce(CAST(abs(delta) <= 0.5 AS INTEGER), 0) AS rating_stability,
       CAST(n > 0 AND coalesce(favg > 3.5, false) AND coalesce(abs(delta) <= 0.5, false) AS INTEGER) AS success_label,
       CAST(n > 0 AS INTEGER) AS traction_label
FROM j
"""

REVIEW_TAIL_TEXT_SQL = r"""
WITH t AS (
  SELECT parent_asin, asin, user_id, "timestamp",
         coalesce(title, '') AS t, coalesce("text", '') AS b FROM reviews
), w AS (
  SELECT *, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' AS ws
  FROM t
)
SELECT parent_asin, asin, user_id, "timestamp",
  regexp_replace(
    regexp_replace(t, '^' || ws || '+|' || ws || '+$', '', 'g') || '. ' ||
    regexp_replace(CASE WHEN length(b) <= 500 THEN b ELSE right(b, 500) END, '^' || ws || '+|' || ws || '+$', '', 'g'),
    '^' || ws || '+|' || ws || '+$', '', 'g') AS review_tail
FROM w
"""

HELPFUL_VOTE_DESCRIBE_SQL = """
SELECT count(helpful_vote) AS count, avg(helpful_vote) AS mean, stddev_samp(helpful_vote) AS std,
       min(helpful_vote) AS min, quantile_cont(helpful_vote, 0.25) AS p25, quantile_cont(helpful_vote, 0.5) AS p50,
       quantile_cont(helpful_vote, 0.75) AS p75, max(helpful_vote) AS max
FROM reviews
"""

STORE_FREQUENCY_SQL = """
SELECT store, count(*) AS products,
       count(*) * 100.0 / (SELECT count(*) FROM product_meta WHERE store IS NOT NULL) AS pct
FROM product_meta WHERE store IS NOT NULL GROUP BY store
"""

TOP_REVIEWERS_SQL = """
SELECT user_id, reviews, CAST(rank AS INTEGER) AS rank FROM (
  SELECT user_id, count(*) AS reviews,
         row_number() OVER (ORDER BY count(*) DESC, user_id ASC) AS rank
  FROM reviews GROUP BY user_id
) WHERE rank <= 25
"""

VARIANT_COUNTS_SQL = """
WITH f AS (SELECT parent_asin, count(DISTINCT asin) AS v FROM reviews GROUP BY parent_asin)
SELECT count(*) AS families, count(*) FILTER (WHERE v > 1) AS multi_variant,
       count(*) FILTER (WHERE v <= 1) AS single_variant,
       count(*) FILTER (WHERE v > 1) * 100.0 / count(*) AS pct_multi
FROM f
"""

RATING_BY_VERIFIED_SQL = """
SELECT verified_purchase, count(*) AS reviews, avg(rating) AS mean_rating, median(rating) AS median_rating,
       stddev_samp(rating) AS std_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM reviews WHERE verified_purchase IS NOT NULL GROUP BY verified_purchase
"""

REVIEW_META_KEY_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT parent_asin FROM reviews), b AS (SELECT DISTINCT parent_asin FROM product_meta)
SELECT (SELECT count(*) FROM a) AS review_keys, (SELECT count(*) FROM b) AS meta_keys,
       (SELECT count(*) FROM a JOIN b USING (parent_asin)) AS common,
       (SELECT count(*) FROM a JOIN b USING (parent_asin)) / (SELECT count(*) FROM a)::DOUBLE AS match_rate
"""

VELOCITY_90D_SQL = """
WITH l AS (SELECT asin, min("timestamp") AS launch FROM reviews GROUP BY asin),
w AS (
  SELECT r.asin, (r."timestamp" - l.launch) // 86400000 AS e
  FROM reviews r JOIN l USING (asin)
  WHERE year(epoch_ms(l.launch)) >= 2013 AND (r."timestamp" - l.launch) // 86400000 <= 90
)
SELECT asin,
       count(*) FILTER (WHERE e <= 7) AS week1_reviews,
       count(*) FILTER (WHERE e > 7 AND e <= 30) AS week2_4_reviews,
       count(*) FILTER (WHERE e > 30 AND e <= 60) AS month2_reviews,
       count(*) FILTER (WHERE e > 60 AND e <= 90) AS month3_reviews,
       round_even(count(*) / 13.0, 2) AS reviews_per_week,
       CASE WHEN count(*) > 1 THEN (max(e) - min(e)) / (count(*) - 1)::DOUBLE END AS avg_days_between_reviews,
       count(*) AS total_reviews_90d,
       count(*) FILTER (WHERE e > 7 AND e <= 30) - count(*) FILTER (WHERE e <= 7) AS momentum_shift,
       round_even(count(*) FILTER (WHERE e <= 7) * 100.0 / count(*), 2) AS early_momentum_pct
FROM w GROUP BY asin
"""

# Days are matched one by one instead of by window frames.
PRODUCT_HEALTH_SQL = """
WITH r AS (SELECT parent_asin, "timestamp" // 86400000 AS day, rating FROM reviews),
days AS (SELECT DISTINCT parent_asin, day FROM r),
j AS (SELECT d.parent_asin, d.day, r.rating, d.day - r.day < 28 AS current
      FROM days d JOIN r ON r.parent_asin = d.parent_asin AND r.day BETWEEN d.day - 55 AND d.day)
SELECT parent_asin, DATE '1970-01-01' + CAST(day AS INTEGER) AS day,
       count(*) FILTER (WHERE current) AS reviews,
       avg(rating) FILTER (WHERE current) AS avg_rating,
       count(*) FILTER (WHERE current AND rating <= 2) / (count(*) FILTER (WHERE current))::DOUBLE AS low_star_share,
       count(*) FILTER (WHERE NOT current) AS previous_reviews,
       avg(rating) FILTER (WHERE NOT current) AS previous_avg_rating,
       avg(rating) FILTER (WHERE current) - avg(rating) FILTER (WHERE NOT current) AS rating_change
FROM j GROUP BY parent_asin, day
"""

METADATA_FEATURES_SQL = KEPT_FAMILIES_CTE + """
, page AS (SELECT DISTINCT ON (parent_asin) * FROM product_meta),
named AS (
  SELECT k.parent_asin, p.price, p.price IS NOT NULL AS price_available,
         coalesce(nullif(lower(trim(p.store)), ''), 'unknown') AS store,
         coalesce(nullif(lower(trim(p.details['Brand'])), ''), 'unknown') AS brand,
         coalesce(len(p.features), 0) AS feature_count,
         coalesce(length(array_to_string(p.description, '')), 0) AS description_length
  FROM kept k LEFT JOIN page p USING (parent_asin)
),
stores AS (SELECT store FROM named WHERE store <> 'unknown' GROUP BY store ORDER BY count(*) DESC, store LIMIT 25),
brands AS (SELECT brand FROM named WHERE brand <> 'unknown' GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 25)
SELECT parent_asin, price, price_available,
       CASE WHEN store = 'unknown' OR store IN (FROM stores) THEN store ELSE 'other' END AS store_group,
       CASE WHEN brand = 'unknown' OR brand IN (FROM brands) THEN brand ELSE 'other' END AS brand_group,
       CAST(feature_count AS INTEGER) AS feature_count, CAST(description_length AS INTEGER) AS description_length
FROM named
"""

CATALOGUE_FEATURES_90D_SQL = """
WITH first_review AS (
  SELECT asin, min("timestamp") AS launch, min_by(parent_asin, ("timestamp", parent_asin)) AS parent_asin FROM reviews GROUP BY asin
), page AS (SELECT DISTINCT ON (parent_asin) * FROM product_meta),
categories AS (SELECT coalesce(list(DISTINCT main_category ORDER BY main_category), []) AS names FROM product_meta WHERE main_category IS NOT NULL),
top AS (SELECT store, count(*) AS n FROM product_meta WHERE store IS NOT NULL GROUP BY store ORDER BY n DESC, store LIMIT 25),
stores AS (SELECT coalesce(list(store ORDER BY n DESC, store), []) AS names FROM top WHERE store <> 'Unknown')
SELECT f.asin, f.parent_asin, p.average_rating AS lifetime_avg_rating, p.rating_number AS total_no_ratings,
       CASE WHEN p.parent_asin IS NOT NULL THEN list_transform(c.names, lambda x: CAST(coalesce(x = p.main_category, false) AS INTEGER)) END AS category_indicators,
       CASE WHEN p.parent_asin IS NOT NULL THEN list_append(list_transform(s.names, lambda x: CAST(coalesce(x = p.store, false) AS INTEGER)),
            CAST(NOT coalesce(list_contains(s.names, p.store), false) AS INTEGER)) END AS store_indicators
FROM first_review f CROSS JOIN categories c CROSS JOIN stores s LEFT JOIN page p USING (parent_asin)
WHERE year(make_timestamp(f.launch * 1000)) >= 2013
"""

COORDINATED_REVIEWERS_SQL = """
WITH visits AS (SELECT DISTINCT user_id, parent_asin, "timestamp" AS t, rating FROM reviews),
people AS (SELECT user_id, count(DISTINCT parent_asin) AS families FROM visits GROUP BY user_id),
met AS (
  SELECT a.user_id AS reviewer_a, b.user_id AS reviewer_b, parent_asin, coalesce(bool_or(a.rating = b.rating), false) AS agree
  FROM visits a JOIN visits b USING (parent_asin)
  WHERE a.user_id < b.user_id AND abs(a.t - b.t) <= 7 * 86400000
  GROUP BY ALL
)
SELECT reviewer_a, reviewer_b, count(*) AS common_families, count(*) FILTER (WHERE agree) AS agreeing_families,
       any_value(a.families) AS families_a, any_value(b.families) AS families_b
FROM met JOIN people a ON a.user_id = reviewer_a JOIN people b ON b.user_id = reviewer_b
GROUP BY reviewer_a, reviewer_b HAVING count(*) >= 2
"""

# Counts reviewers exactly; the query estimates them, so it is compared within a bound.
AUDIENCE_REACH_EXACT_SQL = """
WITH launches AS (SELECT parent_asin, year(make_timestamp(min("timestamp") * 1000)) AS launch_year FROM reviews GROUP BY parent_asin),
page AS (SELECT DISTINCT ON (parent_asin) parent_asin, store, main_category FROM product_meta),
r AS (SELECT * FROM reviews JOIN launches USING (parent_asin) LEFT JOIN page USING (parent_asin))
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(store) = 0 THEN 'store' END, CASE WHEN grouping(main_category) = 0 THEN 'main_category' END,
                                 CASE WHEN grouping(launch_year) = 0 THEN 'launch_year' END), ''), 'total') AS grouped_by,
       store, main_category, launch_year, count(DISTINCT parent_asin) AS families, count(*) AS reviews, count(DISTINCT user_id) AS reviewers
FROM r GROUP BY CUBE (store, main_category, launch_year)
"""


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL."""
    return REPORT_QUERIES | {
        "product_index": PRODUCT_INDEX_SQL,
        "early_features": EARLY_FEATURES_SQL,
        "early_rating_trend": EARLY_RATING_TREND_SQL,
        "early_velocity": EARLY_VELOCITY_SQL,
        "early_star_mix": EARLY_STAR_MIX_SQL,
        "future_outcomes": FUTURE_OUTCOMES_SQL,
        "review_tail_text": REVIEW_TAIL_TEXT_SQL,
        "helpful_vote_describe": HELPFUL_VOTE_DESCRIBE_SQL,
        "store_frequency": STORE_FREQUENCY_SQL,
        "top_reviewers": TOP_REVIEWERS_SQL,
        "variant_counts": VARIANT_COUNTS_SQL,
        "rating_by_verified": RATING_BY_VERIFIED_SQL,
        "review_meta_key_overlap": REVIEW_META_KEY_OVERLAP_SQL,
        "velocity_90d": VELOCITY_90D_SQL,
        "product_health": PRODUCT_HEALTH_SQL,
        "metadata_features": METADATA_FEATURES_SQL,
        "catalogue_features_90d": CATALOGUE_FEATURES_90D_SQL,
        "coordinated_reviewers": COORDINATED_REVIEWERS_SQL,
    }

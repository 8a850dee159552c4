"""Tiers, segments and brackets of the 90-day window, on made-up variants with hand-worked cuts."""

import pytest
from pyspark.sql import functions as F

from earlysignal.operators import market as M
from earlysignal.sources.schemas import REVIEW_SCHEMA

DAY = 86_400_000
START = 16_000 * DAY  # in October 2013


@pytest.fixture(scope="module")
def stats(spark):
    """Variants by number of reviews and mean rating; niche candidates have means 2, 3, 4 and 5, so the cut is 4.25."""
    rows = [("a", 3, 2.0), ("b", 4, 3.0), ("c", 9, 4.0), ("d", 6, 5.0), ("e", 10, 4.0), ("f", 10, 3.9), ("g", 2, 5.0), ("h", 1, 1.0), ("i", 35, 5.0)]
    return spark.createDataFrame(rows, "asin string, review_count_90d long, avg_rating double").withColumn("parent_asin", F.upper("asin"))


def test_tiers(stats):
    found = {r.asin: (r.label, r.is_successful, r.niche_cut) for r in M.tier_labels(stats).collect()}
    assert {k: v[0] for k, v in found.items() if v[1]} == {"d": "Niche", "e": "High Engagement", "i": "High Engagement"}
    assert {v[2] for v in found.values()} == {4.25} and {v[0] for v in found.values() if not v[1]} == {"Unsuccessful"}


def test_no_niche_candidate_means_no_cut(stats):
    assert {(r.label, r.niche_cut) for r in M.tier_labels(stats.filter("asin IN ('e', 'h')")).collect()} == {("High Engagement", None), ("Unsuccessful", None)}


def test_segments(stats):
    found = {r.segment: tuple(r)[1:] for r in M.engagement_segments(stats.filter("asin != 'h'")).collect()}
    # high: 3.9, 4, 4, 5; low: 2, 3, 5, 5; nobody has a single review.
    assert found["high"] == pytest.approx((4, 4.0, 4.25, 4.4, 4.55, 4.7)) and found["low"] == pytest.approx((4, 3.28, 5, 5, 5, 5))
    assert found["least"] == (0, None, None, None, None, None)


def test_brackets(stats):
    found = {r.bracket: r for r in M.rating_stabilization(stats).collect()}
    assert [r.products for r in sorted(found.values(), key=lambda r: r.bracket_order)] == [2, 2, 2, 0, 0, 1]
    row = found["6-9 reviews"]
    assert (row.mean_rating, row.median_rating, row.p75_rating, row.pct_perfect, row.pct_products) == pytest.approx((4.5, 4.5, 4.75, 50.0, 200 / 9))


def test_window_and_its_features(spark):
    """Reviews more than 90 whole days after launch, and variants launched before 2013, stay out."""
    def review(asin, days, rating, text="x", verified=True):
        return (rating, "t", text, None, asin, asin.upper(), "u", START + int(days * DAY), 0, verified)

    rows = [review("a", d, r) for d, r in ((0, 5.0), (7.5, 4.0), (8, 3.0), (30, 3.0), (31, 1.0), (90.9, 1.0), (91, 5.0))]
    rows += [review("b", 0, 2.0, "y" * 300, None), review("b", 1, 2.0, None, False), review("old", -2000, 5.0), review("old", 0, 5.0)]
    reviews = spark.createDataFrame(rows, REVIEW_SCHEMA)
    stats = M.variant_window_stats(M.window_rows(reviews)).cache()
    pace = {r.asin: r for r in M.velocity(stats).collect()}
    assert set(pace) == {"a", "b"}
    a = pace["a"]
    assert (a.week1_reviews, a.week2_4_reviews, a.month2_reviews, a.month3_reviews, a.total_reviews_90d) == (2, 2, 1, 1, 6)
    assert a.avg_days_between_reviews == 18.0 and a.momentum_shift == 0 and a.reviews_per_week == 0.46
    checked = {r.asin: tuple(r)[1:] for r in M.verified_features(stats).collect()}
    assert checked == {"a": (6, 1.0, 6, 100.0), "b": (0, 0.0, 1, 0.0)}
    text = {r.asin: r for r in M.text_features(stats).collect()}
    assert text["b"].pct_detailed_reviews == 50.0
    share = M.market_window_share(reviews).first()
    assert tuple(share) == pytest.approx((8, 11, 800 / 11, 2))

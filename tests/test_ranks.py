"""Rank statistics over many distinct values, which several partitions share, against closed forms."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from earlysignal.operators.ranking import average_ranks, cumulative_by_value, exact_percentiles
from earlysignal.operators.stats import box_stats, mann_whitney, spearman_pearson

N = 100_000


@pytest.fixture(scope="module")
def scored(spark):
    """Score k for k below N; every fifth row from the lower half on is positive, every tenth above."""
    rows = spark.range(0, N, 1, 16).withColumn("score", F.col("id") / 7.0)
    step = F.when(F.col("id") < N // 2, 5).otherwise(10)
    return rows.withColumn("success_label", (F.col("id") % step == 0).cast("int"))


def expected_u():
    labels = [int(k % (5 if k < N // 2 else 10) == 0) for k in range(N)]
    below, u = 0, 0
    for label in labels:
        u += below * label
        below += 1 - label
    return u, sum(labels)


def test_mann_whitney_statistic(scored):
    u, _ = expected_u()
    assert mann_whitney(scored, "score", "success_label").first().u_statistic == u


def test_ranks_are_the_order(scored):
    ranks = average_ranks(scored, "score", "rank", parts=16)
    assert ranks.filter(F.abs(F.round(F.col("score") * 7) + 1 - F.col("rank")) > 1e-6).count() == 0


def test_thousands_of_ranges(scored):
    u, positives = expected_u()
    ranks = average_ranks(scored, "score", "rank", parts=5000)
    assert ranks.filter(F.abs(F.round(F.col("score") * 7) + 1 - F.col("rank")) > 1e-6).count() == 0
    summed = cumulative_by_value(scored, "score", {"p": F.col("success_label"), "q": 1 - F.col("success_label")}, parts=5000)
    assert summed.agg(F.sum(F.col("p") * F.col("q_before"))).first()[0] == u and positives > 0


def test_percentiles_equal_the_single_task_ones(spark, scored):
    """100,000 distinct values in one column, few in the other, in a large and a small group."""
    rows = scored.select((F.col("id") % 1000 == 0).alias("small"), F.col("score"), F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("coarse"), F.lit(None).cast("double").alias("none"))
    fractions = [0.0, 0.05, 0.38, 0.5, 0.75, 1.0]
    expected = rows.groupBy("small").agg(*[F.percentile(c, fractions).alias(c) for c in ("score", "coarse", "none")])
    found = exact_percentiles(rows, ["score", "coarse", "none"], fractions, by=["small"])
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    assert tuple(exact_percentiles(rows.limit(0), ["score"], [0.5]).first()) == (None,)


def test_correlation_of_grouped_pairs(spark):
    """A vote count that most rows share; ranks and correlations from the plain definitions."""
    rng = np.random.default_rng(3)
    x, y = rng.integers(0, 500, 4000), np.where(rng.random(4000) < 0.8, 0, rng.integers(0, 9, 4000))
    rows = spark.createDataFrame([*zip(x.tolist(), y.tolist()), (None, 1), (2, None)], "x long, y long")

    def ranks(v):
        return np.array([(v < a).sum() + ((v == a).sum() + 1) / 2 for a in v])

    found = spearman_pearson(rows, "x", "y").first()
    assert tuple(found) == pytest.approx((4000, np.corrcoef(ranks(x), ranks(y))[0, 1], np.corrcoef(x, y)[0, 1]), abs=1e-12)
    assert tuple(spearman_pearson(rows.limit(0), "x", "y").first()) == (0, None, None)


def test_box_statistics(spark):
    rows = spark.createDataFrame([(g, v) for g in (0, 1) for v in [1.0, 2.0, 3.0, 4.0, 100.0 * g]], "g int, v double")
    found = {r.g: r.asDict() for r in box_stats(rows, "v", "g").collect()}
    assert (found[1]["q1"], found[1]["median"], found[1]["q3"]) == (2.0, 3.0, 4.0)
    assert (found[1]["whisker_lo"], found[1]["whisker_hi"], found[1]["outliers"]) == (1.0, 4.0, 1)
    assert (found[0]["whisker_lo"], found[0]["whisker_hi"], found[0]["outliers"]) == (0.0, 4.0, 0)

"""Correlation, rank tests and box statistics as distributed aggregations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlysignal.operators.ranking import average_ranks, cumulative_by_value, exact_percentiles
from earlysignal.session import evaluated


def guarded_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation aggregate; null for fewer than two rows or zero variance."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    ok = (F.count(xs) >= 2) & (F.stddev_pop(xs) > 0) & (F.stddev_pop(ys) > 0)
    return F.when(ok, F.corr(xs, ys))


def with_average_ranks(df: DataFrame, value: str, rank_col: str) -> DataFrame:
    """Joins each row to the tie-averaged rank of its value (ascending)."""
    ranks = average_ranks(df.select(value), value, rank_col)
    return df.join(ranks, value, "left")


def _weighted_corr(x: str, y: str, weight: str) -> Column:
    """Pearson correlation aggregate over rows that stand for ``weight`` rows each."""
    w, a, b = F.col(weight), F.col(x).cast("double"), F.col(y).cast("double")
    n = F.sum(w)
    xy, xx, yy = (F.sum(w * p * q) - F.sum(w * p) * F.sum(w * q) / n for p, q in ((a, b), (a, a), (b, b)))
    return F.when((F.min(a) < F.max(a)) & (F.min(b) < F.max(b)), xy / F.sqrt(xx) / F.sqrt(yy))


def spearman_pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, Spearman (Pearson of tie-averaged ranks) and Pearson of x and y.

    Rows are grouped to distinct pairs first, and these are kept, so the input is read once and a value that most
    rows share is joined to its rank once per pair.
    """
    pairs = evaluated(df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(x, y).agg(F.count("*").alias("_n")))
    ranked = pairs
    for c, rank in ((x, "_rx"), (y, "_ry")):
        ranked = ranked.join(average_ranks(pairs, c, rank, weight="_n"), c)
    return ranked.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n"), _weighted_corr("_rx", "_ry", "_n").alias("spearman"), _weighted_corr(x, y, "_n").alias("pearson")
    )


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long Pearson matrix over pairwise-complete rows: (col_a, col_b, pearson, n_pairs)."""
    aggs = []
    for a in cols:
        for b in cols:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs.append(F.struct(
                F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                guarded_corr(a, b).alias("pearson"), F.count_if(both).alias("n_pairs"),
            ))
    return df.agg(F.array(*aggs).alias("m")).select(F.inline("m"))


def mann_whitney(df: DataFrame, value: str, group: str) -> DataFrame:
    """Two-sided Mann-Whitney U test of ``value`` between group 1 and group 0.

    U is the statistic of group 1: its rank sum minus n1(n1+1)/2, ranks
    tie-averaged. The p-value uses the normal approximation with tie
    correction and continuity correction. Medians of both groups are exact.
    """
    data = df.select(value, F.col(group).cast("int").alias("_g")).filter(F.col(value).isNotNull() & F.col("_g").isNotNull())
    c = cumulative_by_value(data, value, {"_n": F.lit(1), "_n1": (F.col("_g") == 1).cast("long")})
    per_value = c.select(
        (F.col("_n1") * (F.col("_n_before") + (F.col("_n") + 1) / 2.0)).alias("_ranksum1"),
        (F.col("_n") * F.col("_n") * F.col("_n") - F.col("_n")).alias("_tie"),
        "_n", "_n1",
    )
    totals = per_value.agg(
        F.sum("_ranksum1").alias("r1"), F.sum("_tie").cast("double").alias("tie"),
        F.sum("_n").cast("double").alias("n"), F.sum("_n1").cast("double").alias("n1"),
    )
    medians = exact_percentiles(data, [value], [0.5], by=["_g"])
    median_1, median_0 = (medians.filter(F.col("_g") == g).select(F.col(value)[0]).scalar() for g in (1, 0))
    n1 = F.col("n1")
    n0 = F.col("n") - n1
    u = F.col("r1") - n1 * (n1 + 1) / 2.0
    mu = n1 * n0 / 2.0
    var = n1 * n0 / 12.0 * ((F.col("n") + 1) - F.col("tie") / (F.col("n") * (F.col("n") - 1)))
    z = (F.abs(u - mu) - 0.5) / F.sqrt(var)
    z = F.greatest(z, F.lit(0.0))
    # two-sided p = erfc(z / sqrt(2)); erfc from the complementary normal tail.
    p = _erfc(z / math.sqrt(2.0))
    return totals.select(
        n1.cast("long").alias("n_success"), n0.cast("long").alias("n_other"),
        u.alias("u_statistic"),
        F.when((n1 > 0) & (n0 > 0) & (var > 0), p).alias("p_value"),
        median_1.alias("median_success"), median_0.alias("median_other"),
    )


def _erfc(x: Column) -> Column:
    """Complementary error function of x >= 0, by formula 7.1.26 of Abramowitz and Stegun (error below 1.5e-7)."""
    t = 1.0 / (1.0 + 0.3275911 * x)
    tail = F.lit(0.0)
    for a in (1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592):
        tail = (tail + a) * t
    return tail * F.exp(-x * x)


def box_stats(df: DataFrame, value: str, group: str) -> DataFrame:
    """Per group: quartiles, 1.5 IQR whiskers (most extreme values inside the fences) and outliers."""
    quartiles = exact_percentiles(df, [value], [0.25, 0.5, 0.75], by=[group])
    q = df.groupBy(group).agg(F.count(value).alias("n")).join(quartiles, group, "left").select(
        group, "n", *[F.col(value)[i].alias(c) for i, c in enumerate(["q1", "median", "q3"])]
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("lo_fence", F.col("q1") - 1.5 * F.col("iqr")).withColumn("hi_fence", F.col("q3") + 1.5 * F.col("iqr"))
    # One row for each of a few groups, so that large groups need not be brought together.
    j = df.select(group, value).join(F.broadcast(q.select(group, "lo_fence", "hi_fence")), group)
    inside = F.col(value).between(F.col("lo_fence"), F.col("hi_fence"))
    w = j.groupBy(group).agg(
        F.min(F.when(inside, F.col(value))).alias("whisker_lo"),
        F.max(F.when(inside, F.col(value))).alias("whisker_hi"),
        F.count_if(F.col(value).isNotNull() & ~inside).alias("outliers"),
    )
    return q.join(w, group, "left").orderBy(group)

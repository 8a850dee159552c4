"""Global order statistics without a single-task window.

A window ordered over a whole table runs in one task. The functions here group
rows to their distinct values and deal these to ranges whose bounds are quantiles.
Each range is summed and gets the offset of the ranges before it, so that each task
sorts one range. ``exact_percentiles`` sorts only the ranges that hold a wanted rank.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE = "_value_range"
#: Distinct values that a task can sort with ease; fewer values get fewer ranges.
VALUES_PER_RANGE = 10_000


def _with_range(grouped: DataFrame, value: str, parts: int | None) -> DataFrame:
    """Adds the number of each value's range, ascending; the bounds are computed once, so a value keeps its range.

    Without ``parts`` there is up to one range per core, and no more than ``VALUES_PER_RANGE`` asks for.
    """
    most = parts or max(1, grouped.sparkSession.sparkContext.defaultParallelism)
    if most == 1:
        return grouped.withColumn(_RANGE, F.lit(0.0))
    number = F.col(value).cast("double")
    n, cuts = grouped.agg(F.count("*"), F.percentile_approx(number, [k / most for k in range(1, most)], 10 * most)).first()
    every = 1 if parts else max(1, math.ceil(most * VALUES_PER_RANGE / max(1, n)))
    bounds = sorted({c for c in (cuts or [])[every - 1 :: every] if math.isfinite(c)})
    if not bounds:
        return grouped.withColumn(_RANGE, F.lit(0.0))
    split = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="_number", outputCol=_RANGE, handleInvalid="keep")
    return split.transform(grouped.withColumn("_number", number)).drop("_number")


def cumulative_by_value(
    df: DataFrame,
    value: str,
    sums: dict[str, Column],
    descending: bool = False,
    parts: int | None = None,
) -> DataFrame:
    """Distinct values of the numeric column ``value`` with group sums and the sums over all earlier values.

    For each name in ``sums`` the output has ``name`` (sum over rows with this
    value) and ``name_before`` (sum over rows whose value comes strictly
    earlier in the chosen order). Null values are dropped.
    """
    names = list(sums)
    grouped = df.filter(F.col(value).isNotNull()).groupBy(value).agg(
        *[F.sum(c).alias(n) for n, c in sums.items()]
    )
    ranged = _with_range(grouped, value, parts)
    if descending:
        ranged = ranged.withColumn(_RANGE, -F.col(_RANGE))
    totals = ranged.groupBy(_RANGE).agg(*[F.sum(n).alias(n) for n in names])
    prior = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_RANGE, *[F.coalesce(F.sum(n).over(prior), F.lit(0)).alias(f"{n}_offset") for n in names])
    order = F.col(value).desc() if descending else F.col(value).asc()
    local = Window.partitionBy(_RANGE).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.select(
        value, _RANGE, *names, *[F.coalesce(F.sum(n).over(local), F.lit(0)).alias(f"{n}_local") for n in names]
    )
    joined = within.join(F.broadcast(offsets), _RANGE)
    return joined.select(
        value, *names, *[(F.col(f"{n}_local") + F.col(f"{n}_offset")).alias(f"{n}_before") for n in names]
    )


def average_ranks(df: DataFrame, value: str, rank_col: str, parts: int | None = None, weight: str | None = None) -> DataFrame:
    """Distinct values with their tie-averaged 1-based rank in ascending order; a row stands for ``weight`` rows."""
    c = cumulative_by_value(df, value, {"_n": F.col(weight) if weight else F.lit(1)}, parts=parts)
    return c.select(value, (F.col("_n_before") + (F.col("_n") + F.lit(1)) / F.lit(2.0)).alias(rank_col))


def numbered_by(df: DataFrame, value: str, tie: str, name: str) -> DataFrame:
    """Adds the row number from 1 by ``value`` descending, ties by ``tie`` ascending; only rows of equal value share a task."""
    earlier = cumulative_by_value(df, value, {"_n": F.lit(1)}, descending=True).select(value, "_n_before")
    place = F.row_number().over(Window.partitionBy(value).orderBy(tie))
    return df.join(earlier, value).withColumn(name, (F.col("_n_before") + place).cast("int")).drop("_n_before")


#: Ranges that each column's distinct values are dealt to when a percentile is looked for.
SELECTION_RANGES = 64


def exact_percentiles(df: DataFrame, columns: Sequence[str], fractions: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated percentiles of several numeric columns: ``(*by, *columns)``, each column an array in the order of ``fractions``.

    Equals Spark's ``percentile``, whose state holds all distinct values of a group in one task. Here counts of
    distinct values stay spread over the cluster, and only ranges that hold a wanted rank are sorted. ``by`` is meant
    for few, large groups; rows with a null in it are left out. A column without values gives null; without ``by`` there is always one row.
    """
    by = list(by)
    place = [*by, "_column"]
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("_column"), F.col(c).cast("double").alias("_value")) for i, c in enumerate(columns)]))
    counts = df.select(*by, values.alias("_v")).select(*by, "_v.*").filter(F.col("_value").isNotNull()).groupBy(*place, "_value").agg(F.count("*").alias("_n"))
    cuts = [k / SELECTION_RANGES for k in range(1, SELECTION_RANGES)]
    bounds = counts.groupBy(*place).agg(F.percentile_approx("_value", cuts, 10 * SELECTION_RANGES).alias("_bounds"))
    ranged = counts.join(bounds, place).select(*place, "_value", "_n", F.size(F.filter("_bounds", lambda b: b <= F.col("_value"))).alias(_RANGE))

    whole = Window.partitionBy(*place)
    totals = ranged.groupBy(*place, _RANGE).agg(F.sum("_n").alias("_in_range")).select(
        *place, _RANGE, "_in_range", F.sum("_in_range").over(whole).alias("_all"),
        (F.sum("_in_range").over(whole.orderBy(_RANGE)) - F.col("_in_range")).alias("_offset"),
    )
    positions = [F.lit(float(q)) * (F.col("_all") - 1) for q in fractions]
    ranks = [(F.floor(p), F.ceil(p)) for p in positions]

    def holds(first: Column, count: Column, rank: Column) -> Column:
        return (first <= rank) & (rank < first + count)

    wanted = F.lit(False)
    for rank in [r for pair in ranks for r in pair]:
        wanted = wanted | holds(F.col("_offset"), F.col("_in_range"), rank)
    near = ranged.join(totals.filter(wanted), [*place, _RANGE])
    before = F.sum("_n").over(Window.partitionBy(*place, _RANGE).orderBy("_value")) - F.col("_n") + F.col("_offset")
    found = near.withColumn("_before", before).groupBy(*place, "_all").agg(
        *[F.max(F.when(holds(F.col("_before"), F.col("_n"), r), F.col("_value"))).alias(f"_{side}{i}") for i, pair in enumerate(ranks) for side, r in zip(("low", "high"), pair)]
    )
    results = []
    for i, (p, (low, high)) in enumerate(zip(positions, ranks)):
        between = (high - p) * F.col(f"_low{i}") + (p - low) * F.col(f"_high{i}")
        results.append(F.when((low == high) | (F.col(f"_low{i}") == F.col(f"_high{i}")), F.col(f"_low{i}")).otherwise(between))
    found = found.select(*place, F.array(*results).alias("_result"))
    return found.groupBy(*by).agg(*[F.max(F.when(F.col("_column") == i, F.col("_result"))).alias(c) for i, c in enumerate(columns)])

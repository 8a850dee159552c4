"""Seeded, class-preserving splits and folds with exact sizes.

Positions within each label class follow a seeded hash of the key, so the
assignment does not depend on partitioning. Positions are computed without a
single-task window: the hash range is cut into buckets, bucket sizes give
offsets (a table of at most 2 x buckets rows), and each bucket is numbered in
its own task.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 10


def class_positions(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Adds ``_pos``: 0-based position of each row within its label class in seeded hash order."""
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    bucket = (F.shiftright(h, 64 - BUCKET_BITS) + F.lit(1 << (BUCKET_BITS - 1))).cast("int")
    x = df.withColumn("_h", h).withColumn("_b", bucket)
    sizes = x.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    prior = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, "_b", F.coalesce(F.sum("_bn").over(prior), F.lit(0)).alias("_off"))
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    x = x.withColumn("_i", F.row_number().over(within) - 1)
    return x.join(F.broadcast(offsets), [label, "_b"]).withColumn("_pos", F.col("_off") + F.col("_i")).drop("_h", "_b", "_i", "_off")


def allocate(class_sizes: dict[int, int], fractions: list[float]) -> dict[int, list[int]]:
    """Integer split sizes per class, each within 1 of fraction x class size, totals within 1 of fraction x n."""
    classes = sorted(class_sizes)
    n = sum(class_sizes.values())
    floors = {c: [int(f * class_sizes[c]) for f in fractions] for c in classes}
    options = {}
    for c in classes:
        rest = class_sizes[c] - sum(floors[c])
        options[c] = [set(s) for s in itertools.combinations(range(len(fractions)), rest)]
    best, best_err = None, None
    for combo in itertools.product(*[options[c] for c in classes]):
        sizes = {c: [floors[c][s] + (1 if s in combo[i] else 0) for s in range(len(fractions))] for i, c in enumerate(classes)}
        err = max(abs(sum(sizes[c][s] for c in classes) - fractions[s] * n) for s in range(len(fractions)))
        err += 1e-3 * sum(abs(sizes[c][s] - fractions[s] * class_sizes[c]) for c in classes for s in range(len(fractions)))
        if best_err is None or err < best_err:
            best, best_err = sizes, err
    return best or {c: floors[c] for c in classes}


def stratified_split(df: DataFrame, key: str, label: str, names: list[str], fractions: list[float], seed: int) -> DataFrame:
    """Assigns each row a split name; sizes follow ``allocate`` within each class.

    Only the per-class row counts (one row per class) are collected to plan
    the cut points.
    """
    counts = {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}
    sizes = allocate(counts, fractions)
    pos = class_positions(df, key, label, seed)
    split: Column | None = None
    for c, per in sizes.items():
        cum = list(itertools.accumulate(per))
        for name, hi in zip(names, cum):
            cond = (F.col(label) == c) & (F.col("_pos") < hi)
            split = F.when(cond, F.lit(name)) if split is None else split.when(cond, F.lit(name))
    split = F.lit(names[-1]) if split is None else split.otherwise(F.lit(names[-1]))
    out = pos.withColumn("split", split).drop("_pos")
    return out.select(key, label, *[c for c in out.columns if c not in (key, label)])


def stratified_folds(df: DataFrame, key: str, label: str, k: int, seed: int) -> DataFrame:
    """Assigns each row a fold 0..k-1; within a class fold sizes differ by at most one."""
    out = class_positions(df, key, label, seed).withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_pos")
    return out.select(key, label, *[c for c in out.columns if c not in (key, label)])

"""Binning helpers: labelled right-closed buckets and equal-width histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def right_closed_bucket(value: Column, edges: list[float], labels: list[str]) -> tuple[Column, Column]:
    """Label and 1-based order of the bin ``(edges[i], edges[i+1]]`` holding ``value``; null outside."""
    label = None
    order = None
    for i, lab in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond = value > lo if hi == float("inf") else (value > lo) & (value <= hi)
        label = F.when(cond, F.lit(lab)) if label is None else label.when(cond, F.lit(lab))
        order = F.when(cond, F.lit(i + 1)) if order is None else order.when(cond, F.lit(i + 1))
    return label, order


def bucket_table(spark: SparkSession, labels: list[str], label_col: str, order_col: str) -> DataFrame:
    """The fixed list of bucket labels with their order, to keep empty buckets in reports."""
    return spark.createDataFrame([(lab, i + 1) for i, lab in enumerate(labels)], f"{label_col} string, {order_col} int")

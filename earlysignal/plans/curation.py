"""Curation jobs: the product index, curated tables, QC and validation gate.

``curate`` is the batch job a data team schedules: it reads the landed review
and catalogue tables, writes the three curated tables and prints a QC summary.
The other functions are the individual reports, each taking the session and
the folder holding the landed tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.config import RULES_28D
from earlysignal.operators import curation as C
from earlysignal.session import use_utc, work_dir
from earlysignal.sources.parquet import read_merged, with_columns_of, write_table
from earlysignal.sources.schemas import REVIEW_SCHEMA
from earlysignal.sources.tables import load_meta, load_reviews, table_path


def curate(spark: SparkSession, reviews_path: str, meta_path: str, out_dir: str, show_qc: bool = True) -> dict[str, str]:
    """Builds and writes ``product_index``, ``reviews_filtered`` and ``meta_clean_filtered``.

    The index is written first and read back, so the two filtered tables and the
    QC summary start from a materialized table instead of recomputing the
    launch rollup. Columns that the review table lacks count as null. Returns the paths of the written tables.
    """
    use_utc(spark)
    reviews = with_columns_of(read_merged(spark, reviews_path), REVIEW_SCHEMA)
    meta = spark.read.option("mergeSchema", "true").parquet(meta_path)
    paths = {name: os.path.join(out_dir, name) for name in ("product_index", "reviews_filtered", "meta_clean_filtered")}

    write_table(C.product_index(reviews), paths["product_index"])
    index = spark.read.parquet(paths["product_index"])
    kept = index.filter("keep_product").select(RULES_28D.key, F.unix_seconds("launch_date").alias("launch_sec"))
    write_table(C.reviews_filtered(reviews, kept), paths["reviews_filtered"])
    write_table(C.meta_clean_filtered(meta, kept), paths["meta_clean_filtered"])

    if show_qc:
        curated = spark.read.parquet(paths["reviews_filtered"])
        C.curation_report(index, curated, meta, reviews).show(truncate=False)
        kept_idx = index.filter("keep_product")
        kept_idx.select(
            F.count(F.lit(1)).alias("kept"),
            F.min("reviews_28d").alias("min_reviews_28d"),
            F.percentile_approx("reviews_28d", [0.5, 0.95]).alias("reviews_28d_p50_p95"),
            F.min("future_reviews_28d").alias("min_future_reviews_28d"),
            F.percentile_approx("future_reviews_28d", [0.5, 0.95]).alias("future_p50_p95"),
        ).show(truncate=False)
    return paths


def product_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the curation job into a fresh shared folder and returns the written index."""
    out = work_dir(spark, "curate")
    paths = curate(spark, table_path(data_dir, "reviews"), table_path(data_dir, "product_meta"), out, show_qc=True)
    return spark.read.parquet(paths["product_index"])


def product_index_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product index as one lazy plan, without writing anything."""
    use_utc(spark)
    return C.product_index(load_reviews(spark, data_dir))


def reviews_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the curated review table and returns it read back."""
    use_utc(spark)
    reviews = load_reviews(spark, data_dir)
    out = os.path.join(work_dir(spark, "reviews_filtered"), "reviews_filtered")
    write_table(C.reviews_filtered(reviews, C.kept_families(reviews)), out)
    return spark.read.parquet(out)


def meta_clean_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the curated catalogue table and returns it read back."""
    use_utc(spark)
    reviews = load_reviews(spark, data_dir)
    out = os.path.join(work_dir(spark, "meta_clean_filtered"), "meta_clean_filtered")
    write_table(C.meta_clean_filtered(load_meta(spark, data_dir), C.kept_families(reviews)), out)
    return spark.read.parquet(out)


def curation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row QC of curation: totals, kept share, duplicate keys, referential integrity."""
    use_utc(spark)
    reviews = load_reviews(spark, data_dir)
    meta = load_meta(spark, data_dir)
    gated = C.gated_profile(reviews)
    index = C.index_columns(gated)
    kept = gated.filter("keep_product").select(RULES_28D.key, "launch_sec")
    return C.curation_report(index, C.reviews_filtered(reviews, kept), meta, reviews)


def invariant_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation gate over the review log; raises when a domain rule is broken."""
    use_utc(spark)
    return C.enforce_invariants(C.invariant_report(load_reviews(spark, data_dir)))

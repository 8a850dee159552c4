"""Loading the landed Parquet tables by name from a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REVIEWS = "reviews"
PRODUCT_META = "product_meta"
SENTIMENT_LEXICON = "sentiment_lexicon"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (one Parquet dataset per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, REVIEWS)


def load_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, PRODUCT_META)


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, SENTIMENT_LEXICON)

"""90-day variant jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earlysignal.functions.sentiment import lexicon_literal
from earlysignal.operators import market as M
from earlysignal.operators.catalogue import CatalogueLevels, catalogue_block, wide_block
from earlysignal.session import evaluated, use_utc, work_dir
from earlysignal.sources.tables import load_lexicon, load_meta, load_reviews


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return M.variant_window_stats(M.window_rows(load_reviews(spark, data_dir)))


def market_window_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the 90-day modelling window and its share of all reviews."""
    return M.market_window_share(load_reviews(spark, data_dir))


def engagement_segments_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating percentiles of variants segmented by 90-day review volume."""
    return M.engagement_segments(_stats(spark, data_dir))


def rating_stabilization_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """90-day mean ratings by review-volume bracket."""
    return M.rating_stabilization(_stats(spark, data_dir))


def tier_labels_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success tier of each variant from its first 90 days."""
    return M.tier_labels(_stats(spark, data_dir))


def velocity_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review velocity and momentum of each variant's first 90 days."""
    return M.velocity(_stats(spark, data_dir))


def rating_features_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating summary and star mix of each variant's first 90 days."""
    return M.rating_features(_stats(spark, data_dir))


def verified_features_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified-purchase share of each variant's first 90 days."""
    return M.verified_features(_stats(spark, data_dir))


def text_features_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and detail of review text in each variant's first 90 days."""
    return M.text_features(_stats(spark, data_dir))


def lifetime_features_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window rating and volume against the catalogue's lifetime values."""
    return M.lifetime_features(_stats(spark, data_dir), load_meta(spark, data_dir))


def sentiment_features_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound sentiment summary of each variant's first 90 days."""
    use_utc(spark)
    lex = lexicon_literal(load_lexicon(spark, data_dir))
    return M.sentiment_features(M.window_rows(load_reviews(spark, data_dir)), lex)


def product_table_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputed 90-day per-variant product table with catalogue features."""
    use_utc(spark)
    reviews = load_reviews(spark, data_dir)
    win = M.window_rows(reviews)
    lex = lexicon_literal(load_lexicon(spark, data_dir))
    stats, sentiment = evaluated(M.variant_window_stats(win)), evaluated(M.sentiment_features(win, lex))
    return M.product_table(stats, sentiment, load_meta(spark, data_dir))


def catalogue_features_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime ratings, category and store indicators per variant; the fitted levels and the wide table are written beside it."""
    meta, out = load_meta(spark, data_dir), work_dir(spark, "catalogue_features")
    CatalogueLevels.fit(meta).table(spark).write.parquet(f"{out}/levels")
    levels = CatalogueLevels.from_table(spark.read.parquet(f"{out}/levels"))
    catalogue_block(_stats(spark, data_dir), meta, levels).write.parquet(f"{out}/block")
    block = spark.read.parquet(f"{out}/block")
    wide_block(block, levels).write.parquet(f"{out}/wide")
    return block

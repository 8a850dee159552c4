"""Declared schemas of the raw feeds; ingestion never infers types."""

from __future__ import annotations

from pyspark.sql import types as T

REVIEW_IMAGE = T.StructType([
    T.StructField("small_image_url", T.StringType()),
    T.StructField("medium_image_url", T.StringType()),
    T.StructField("large_image_url", T.StringType()),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("rating", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("images", T.ArrayType(REVIEW_IMAGE)),
    T.StructField("asin", T.StringType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("helpful_vote", T.LongType()),
    T.StructField("verified_purchase", T.BooleanType()),
])

META_IMAGE = T.StructType([
    T.StructField("thumb", T.StringType()),
    T.StructField("large", T.StringType()),
    T.StructField("hi_res", T.StringType()),
    T.StructField("variant", T.StringType()),
])

META_VIDEO = T.StructType([T.StructField("title", T.StringType()), T.StructField("url", T.StringType())])

META_SCHEMA = T.StructType([
    T.StructField("main_category", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("rating_number", T.LongType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("description", T.ArrayType(T.StringType())),
    T.StructField("price", T.DoubleType()),
    T.StructField("images", T.ArrayType(META_IMAGE)),
    T.StructField("videos", T.ArrayType(META_VIDEO)),
    T.StructField("store", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("details", T.MapType(T.StringType(), T.StringType())),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("bought_together", T.ArrayType(T.StringType())),
])

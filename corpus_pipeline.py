"""Cleans a corpus and packs it for language-model training.

``STAGES`` run in order, each on all that the one before it kept. Every stage takes
``(spark, docs, data_dir)``; its result is written below ``spark.checkpoint.dir`` and
read back, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.llm.language import UNDETERMINED, fit_language_model, identify_languages
from earlysignal.llm.line_chunks import remove_repeated_chunks
from earlysignal.llm.near_duplicates import near_duplicate_components
from earlysignal.llm.packing import pack_documents
from earlysignal.llm.personal_data import mask_personal_data
from earlysignal.llm.sampling import numbered, stored
from earlysignal.sources.tables import load_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in which no language can be told, such as those without a letter."""
    model = fit_language_model(docs)
    found = identify_languages(docs.select(F.struct("*").alias("row"), "text"), model, key="row")
    return found.filter(F.col("lang_pred") != UNDETERMINED).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes passages that other documents repeat out of all but the first of them.

    Whole copies stay for the next stage, which removes them as documents. Documents of which nothing is left go.
    """
    # Rows without an id are told apart by their text.
    keyed = docs.withColumn("_key", F.coalesce("doc_id", F.xxhash64("text")))
    cleaned = remove_repeated_chunks(keyed, "_key", keep_copies=True).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.filter(F.col("text").rlike(r"\S")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, and one row of it; rows without an id come last."""
    rows = numbered(docs, "_row")
    groups = rows.select("_row", "doc_id").join(near_duplicate_components(rows, "_row").select("_row", "component_id"), "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data and credentials by their kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``data_dir``."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

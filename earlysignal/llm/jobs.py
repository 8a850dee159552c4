"""The corpus jobs: each applies one operator to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.llm import anomaly, chat, language, line_chunks, near_duplicates, packing, personal_data, pieces, text_quality, url_filters, vector_search
from earlysignal.llm.sampling import held_out
from earlysignal.sources.tables import load_table

#: Sections of sites whose pages are always or never wanted.
SITE_VERDICTS = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = personal_data.find_personal_data(load_table(spark, data_dir, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def spelled(name: str) -> Column:
        return F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(number, personal_data.BASE_KINDS), F.sha2(spelled("base"), 256).alias("base_sha256"), spelled("spans").alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    docs = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels").filter(~held_out())
    scored = text_quality.score_quality(docs, labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector."""
    found = vector_search.exact_top_k(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 2,048 tokens."""
    return packing.pack_documents(load_table(spark, data_dir, "documents"), _tokenizers()).drop("ids")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return pieces.sample_pieces(load_table(spark, data_dir, "documents"), os.path.join(_tokenizers(), "piece_bpe_32k.model"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as each of its participants would have to continue it."""
    return chat.perspectives(load_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and of its parts, learned from documents that are not held out."""
    docs = load_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~held_out()))
    return language.identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and the verdict of rules and isolation forest."""
    judged = anomaly.judge_quality(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without runs of lines that an earlier document or place has."""
    return line_chunks.remove_repeated_chunks(load_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether the document stays."""
    return near_duplicates.near_duplicate_components(load_table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to block the address of every page, by site rules and by rules mined from what these decide."""
    return url_filters.judge_urls(load_table(spark, data_dir, "pages"), SITE_VERDICTS)

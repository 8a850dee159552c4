"""28-day feature, label and sentiment jobs over the landed tables.

Each function takes the session and the folder holding the landed tables and
returns a lazy DataFrame (sentiment jobs first collect the small, fixed-size
lexicon into a literal map after checking its size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.config import RULES_28D
from earlysignal.functions.sentiment import lexicon_literal, spread
from earlysignal.functions.text import review_tail
from earlysignal.operators import features as FE
from earlysignal.operators import model_table as MT
from earlysignal.operators import review_sentiment as RS
from earlysignal.operators.curation import gated_profile
from earlysignal.operators.stats import box_stats, mann_whitney
from earlysignal.session import evaluated, use_utc
from earlysignal.sources.tables import load_lexicon, load_reviews

KEY = RULES_28D.key


def _kept_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return gated_profile(load_reviews(spark, data_dir)).filter("keep_product")


def early_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating, engagement and trust features of each kept family's first four weeks."""
    return FE.early_features(_kept_profile(spark, data_dir))


def early_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of rating on day offset over each kept family's early window."""
    return FE.rating_trend(_kept_profile(spark, data_dir))


def early_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How front-loaded each kept family's early reviews are."""
    return FE.velocity(_kept_profile(spark, data_dir))


def early_star_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star shares and polarization measures of each kept family's early reviews."""
    return FE.star_mix(_kept_profile(spark, data_dir))


def future_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days 28-55 outcome and the success and traction labels of each kept family."""
    return FE.future_outcomes(_kept_profile(spark, data_dir))


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rates of the success and traction labels among kept families."""
    return FE.label_prevalence(FE.future_outcomes(_kept_profile(spark, data_dir)))


def review_tail_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment input text of every review: trimmed title plus trimmed last 500 body characters."""
    r = load_reviews(spark, data_dir)
    return r.select("parent_asin", "asin", "user_id", "timestamp", review_tail("title", "text", 500).alias("review_tail"))


def _scored_early(spark: SparkSession, data_dir: str, tail_chars: int | None = 500) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    reviews = load_reviews(spark, data_dir)
    gated = gated_profile(reviews)
    kept = gated.filter("keep_product").select(KEY, "launch_sec")
    lex = lexicon_literal(load_lexicon(spark, data_dir))
    return gated, RS.score_reviews(RS.early_reviews(reviews, kept), lex, tail_chars)


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """VADER-style compound sentiment of every review's tail text, with polarity flags."""
    use_utc(spark)
    lex = lexicon_literal(load_lexicon(spark, data_dir))
    r = load_reviews(spark, data_dir).select("parent_asin", "asin", "user_id", "timestamp", "rating", "title", "text")
    return RS.score_reviews(r, lex).select(
        "parent_asin", "asin", "user_id", "timestamp", "rating", "review_tail", "compound", "sent_pos", "sent_neg", "sent_neu"
    )


def early_sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept family: mean, spread, tails and polarity fractions of early compound scores."""
    _, scored = _scored_early(spark, data_dir)
    return RS.sentiment_features(scored)


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 48-column per-family model table of kept families."""
    use_utc(spark)
    reviews = load_reviews(spark, data_dir)
    lex = lexicon_literal(load_lexicon(spark, data_dir))
    return MT.model_table(gated_profile(reviews), reviews, lex)


def sentiment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of early reviews whose sentiment contradicts their stars, from whole texts."""
    _, scored = _scored_early(spark, data_dir, tail_chars=None)
    return RS.sentiment_mismatch(scored)


def polarity_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent negative, neutral and positive early-review sentiment per star rating, from whole texts."""
    _, scored = _scored_early(spark, data_dir, tail_chars=None)
    return RS.polarity_by_rating(scored)


def _family_sentiment_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    gated, scored = _scored_early(spark, data_dir)
    labels = gated.filter("keep_product").select(KEY, F.col("e_n").alias("reviews_28d"), *FE.outcome_columns())
    return labels.join(RS.sentiment_features(scored), KEY, "left")


def sentiment_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney test of early mean sentiment between successful and other kept families."""
    return mann_whitney(evaluated(_family_sentiment_and_labels(spark, data_dir)), "vader_mean_28d", "success_label")


def sentiment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of early mean sentiment per success class."""
    return box_stats(evaluated(_family_sentiment_and_labels(spark, data_dir)), "vader_mean_28d", "success_label")


def rule_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment rule (mean above 0.6, at least three early reviews) scored against success."""
    return RS.rule_baseline(_family_sentiment_and_labels(spark, data_dir), cuts=(0.6,))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment rule at cuts 0.4 to 0.8 in one pass."""
    return RS.rule_baseline(_family_sentiment_and_labels(spark, data_dir), cuts=(0.4, 0.5, 0.6, 0.7, 0.8))


def truncation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agreement of sentiment between truncations of all early reviews of kept families."""
    use_utc(spark)
    reviews = load_reviews(spark, data_dir)
    kept = gated_profile(reviews).filter("keep_product").select(KEY, "launch_sec")
    early = spread(RS.early_reviews(reviews, kept).select("title", "text"))
    return RS.truncation_study(early, lexicon_literal(load_lexicon(spark, data_dir)))

"""Feature sets of the rankers, and star-against-text reports on hand-worked reviews."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from earlysignal.functions.sentiment import compound, lexicon_literal, with_sentiment
from earlysignal.operators import model_table
from earlysignal.operators import review_sentiment as RS


def test_mismatch_reads_whole_texts(spark):
    lexicon = lexicon_literal(spark.createDataFrame([("great", 3.1), ("awful", -2.0)], "token string, valence double"))
    filler = " it came in a box" * 40
    # Made-up reviews; the second and third say what they think long before their last 500 characters.
    rows = [(5.0, "great", "great"), (1.0, "", "great" + filler), (5.0, None, "awful" + filler), (3.0, None, None)]
    reviews = spark.createDataFrame(rows, "rating double, title string, text string")
    whole = {r.mismatch: (r.reviews, r.pct) for r in RS.sentiment_mismatch(RS.score_reviews(reviews, lexicon, None)).collect()}
    assert whole == {"one_star_positive": (1, 25.0), "five_star_negative": (1, 25.0), "low_star_positive": (1, 25.0), "high_star_negative": (1, 25.0)}
    tails = {r.reviews for r in RS.sentiment_mismatch(RS.score_reviews(reviews, lexicon)).collect()}
    assert tails == {0}
    shares = {r.rating: (r.reviews, r.pct_negative, r.pct_neutral, r.pct_positive) for r in RS.polarity_by_rating(RS.score_reviews(reviews, lexicon, None)).collect()}
    assert shares == {1.0: (1, 0.0, 0.0, 100.0), 3.0: (1, 0.0, 100.0, 0.0), 5.0: (2, 50.0, 0.0, 50.0)}


@pytest.mark.parametrize("text, total", [
    ("good", 1.9), ("never so good", (1.9 + 0.293) * 1.25), ("without a doubt good", 1.9), ("not a GOOD one", (1.9 + 0.733) * -0.74),
    ("very plain good", 1.9 + 0.293 * 0.95), ("kind of good!!", 1.9 + 2 * 0.292), ("least good", 1.9 * -0.74), ("good but awful", 1.9 * 0.5 - 2.0 * 1.5),
])
def test_rules_on_worked_texts(text, total):
    """Made-up texts whose valence sums follow by hand from the published rules."""
    assert compound(text, {"good": 1.9, "awful": -2.0}) == pytest.approx(total / (total * total + 15) ** 0.5)


def test_lexicon_stays_out_of_the_plan(spark):
    """A plan that holds thousands of words takes long to compile, and each token then searches it."""
    lexicon = lexicon_literal(spark.range(2000).select(F.concat(F.lit("word"), "id").alias("token"), F.lit(1.5).alias("valence")))
    scored = with_sentiment(spark.createDataFrame([("a word7 here",)], "t string"), F.col("t"), lexicon)
    assert "word1234" not in scored._jdf.queryExecution().toString()
    assert scored.first().compound == 0.3612


def _scored(spark):
    """Made-up scores of two families' reviews."""
    rows = spark.createDataFrame([("f", 0, "good one"), ("f", 1, "good"), ("f", 2, "bad"), ("g", 0, "it")], "parent_asin string, d int, t string")
    scored = with_sentiment(rows, F.col("t"), {"good": 1.9, "bad": -2.5})
    return scored.withColumns({"sent_pos": (F.col("compound") > 0).cast("int"), "sent_neg": (F.col("compound") < 0).cast("int"), "sent_neu": (F.col("compound") == 0).cast("int")})


def test_sentiment_block_scores_texts_once(spark):
    block = model_table.sentiment_block(_scored(spark))
    assert block._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    rows = {r.parent_asin: r for r in block.collect()}
    assert rows["f"].vader_slope_28d == pytest.approx((-0.5423 - 0.4404) / 2)
    assert (rows["f"].vader_trend_enough_reviews, rows["g"].vader_trend_enough_reviews) == (1, 0)


def test_truncations_are_ranked_without_repeated_joins(spark):
    # Made-up reviews; cutting the body changes which of them sounds better.
    filler = " it came in a box" * 60
    rows = [("good", "fine" + filler + " bad"), ("bad", filler + " good good"), ("it", "good"), ("good good", None), (None, "bad" + filler)]
    study = RS.truncation_study(spark.createDataFrame(rows, "title string, text string"), {"good": 1.9, "bad": -2.5, "fine": 0.8})
    # One join adds a rank to the rows and one adds range offsets to the ranks.
    assert study._jdf.queryExecution().optimizedPlan().toString().count("Join ") <= 2 * len(RS.TRUNCATIONS)
    found = {(r.variant_a, r.variant_b): r for r in study.collect()}
    assert len(found) == 49 and {r.reviews for r in found.values()} == {5}
    assert found["full_text", "full_text"].spearman == pytest.approx(1)
    titles, whole = ([compound(t, {"good": 1.9, "bad": -2.5, "fine": 0.8}) for t in ts] for ts in ([a or "" for a, _ in rows], [f"{a or ''}. {b or ''}" for a, b in rows]))
    expected = pd.Series(titles).round(4).rank().corr(pd.Series(whole).round(4).rank())
    assert found["title_only", "full_text"].spearman == pytest.approx(expected) == found["full_text", "title_only"].spearman


def test_truncation_study_without_reviews(spark):
    empty = RS.truncation_study(spark.createDataFrame([], "title string, text string"), {"good": 1.9}).collect()
    assert len(empty) == 49 and {(r.spearman, r.reviews) for r in empty} == {(None, 0)}

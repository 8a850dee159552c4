"""Hand-worked cases: text builders, curation boundaries, metrics, splits, sentiment, CSV."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from earlysignal.functions import text as T
from earlysignal.functions.sentiment import lexicon_literal, score_by_join, with_sentiment
from earlysignal.operators import features as FE
from earlysignal.operators import splits as SP
from earlysignal.operators.curation import gated_profile, index_columns
from earlysignal.operators.stats import spearman_pearson
from earlysignal.sources.csv import read_csv, write_csv
from earlysignal.sources.schemas import REVIEW_SCHEMA


def _ms(y, mo, d, h=12, mi=0, s=0):
    return int(dt.datetime(y, mo, d, h, mi, s, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_text_builders(spark):
    df = spark.createDataFrame([(None, None), (" Hi ", "abcdef"), ("T", "ab"), (" x\t", "y　")], "t string, b string")
    out = df.select(
        T.review_tail("t", "b", 3).alias("tail"),
        T.build_text("t", "b", 0, 3).alias("mixed"),
        T.build_text("t", "b", 250, 300).alias("mixed2"),
        T.join_text("t", "b").alias("joined"),
    ).collect()
    assert out[0]["tail"] == "."
    assert out[1]["tail"] == "Hi. def"
    assert out[1]["mixed"] == "Hi. . def"
    assert out[2]["mixed2"] == "T. ab. ab"
    assert out[0]["joined"] == " "
    assert out[3]["tail"] == "x. y"


def _boundary_reviews(spark):
    # Made-up families A-E around the day-27/28, day-55/56 and cutoff boundaries.
    rows = [
        ("A", _ms(2020, 1, 1, 23, 30), 5.0), ("A", _ms(2020, 1, 2, 0, 10), 4.0), ("A", _ms(2020, 1, 28), 3.0),
        ("A", _ms(2020, 1, 29), 4.0), ("A", _ms(2020, 2, 25), 5.0), ("A", _ms(2020, 2, 26), 1.0),
        ("B", _ms(2021, 3, 1, 8), 1.0), ("B", _ms(2021, 3, 1, 9), 5.0), ("B", _ms(2021, 3, 1, 10), 5.0),
        ("C", _ms(2022, 5, 1), 5.0), ("C", _ms(2022, 5, 10), 5.0), ("C", _ms(2022, 6, 5), 5.0),
        ("D", _ms(2023, 7, 16, 0, 0, 0), 4.0), ("D", _ms(2023, 7, 17), 4.0), ("D", _ms(2023, 7, 18), 3.0),
        ("D", _ms(2023, 8, 15), 3.0), ("D", _ms(2023, 8, 16), 4.0),
        ("E", _ms(2023, 7, 16, 0, 0, 1), 5.0), ("E", _ms(2023, 7, 17), 5.0), ("E", _ms(2023, 7, 18), 5.0),
        ("E", _ms(2023, 9, 9), 5.0),
    ]
    return spark.createDataFrame(
        [(r, None, None, [], p + "1", p, "U", t, 0, True) for p, t, r in rows], REVIEW_SCHEMA
    )


def test_curation_boundaries(spark):
    gated = gated_profile(_boundary_reviews(spark))
    idx = {r["parent_asin"]: r for r in index_columns(gated).collect()}
    assert [idx[k]["keep_product"] for k in "ABCDE"] == [True, True, False, True, False]
    assert idx["A"]["reviews_28d"] == 3 and idx["A"]["future_reviews_28d"] == 2
    assert idx["C"]["reviews_28d"] == 2 and idx["C"]["traction_flag"] == 1
    assert idx["E"]["traction_flag"] is None and idx["E"]["observable_55d"] is False
    assert idx["D"]["observable_55d"] is True
    kept = gated.filter("keep_product")
    out = {r["parent_asin"]: r for r in FE.future_outcomes(kept).collect()}
    trend = {r["parent_asin"]: r for r in FE.rating_trend(kept).collect()}
    assert out["A"]["success_label"] == 1 and out["A"]["rating_delta"] == pytest.approx(0.5)
    assert out["B"]["future_reviews_28d"] == 0 and out["B"]["future_avg_rating"] is None
    assert out["B"]["success_label"] == 0 and trend["B"]["rating_slope_28d"] == 0.0
    assert out["D"]["future_avg_rating"] == pytest.approx(3.5) and out["D"]["success_label"] == 0
    assert trend["A"]["rating_slope_28d"] == pytest.approx(-0.057610, abs=1e-6)
    assert trend["D"]["rating_slope_28d"] == pytest.approx(-0.5)


def _scored(spark):
    return spark.createDataFrame(
        [("1", 0.9, 1), ("2", 0.8, 1), ("3", 0.8, 0), ("4", 0.4, 0), ("5", 0.3, 1), ("6", 0.1, 0)],
        "parent_asin string, score double, success_label int",
    )


def test_spearman_ties(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (2, 20), (3, 5)], "x int, y int")
    r = spearman_pearson(df, "x", "y").first()
    assert r["n"] == 4
    import statistics

    rx, ry = [1, 2.5, 2.5, 4], [2, 3.5, 3.5, 1]
    assert r["spearman"] == pytest.approx(statistics.correlation(rx, ry))


def test_stratified_split_sizes(spark):
    df = spark.range(0, 1003).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    s = SP.stratified_split(df, "k", "y", ["train", "validation", "test"], [0.6, 0.2, 0.2], 7)
    counts = {(r["y"], r["split"]): r["count"] for r in s.groupBy("y", "split").count().collect()}
    n = {0: 1003 - 335, 1: 335}
    for name, f in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
        total = sum(counts.get((c, name), 0) for c in (0, 1))
        assert abs(total - f * 1003) <= 1
        for c in (0, 1):
            assert abs(counts.get((c, name), 0) - f * n[c]) <= 1
    again = SP.stratified_split(df.repartition(5), "k", "y", ["train", "validation", "test"], [0.6, 0.2, 0.2], 7)
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.collect()))


def test_sentiment_rules(spark):
    lex = spark.createDataFrame([("good", 1.9, 0.5, [2] * 10), ("bad", -2.5, 0.5, [-2] * 10)], "token string, valence double, valence_sd double, ratings array<int>")
    texts = ["good", "not good", "very good", "GOOD product", "good but bad", "good!!!", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    m = lexicon_literal(lex)
    got = {r["t"]: r["c"] for r in with_sentiment(df, F.col("t"), m, "c").collect()}
    assert got["good"] > 0 and got["not good"] < 0
    assert got["very good"] > got["good"] and got["GOOD product"] > got["good"]
    assert got["good but bad"] < 0 and got["good!!!"] > got["good"]
    assert got[""] == 0.0 and got[None] == 0.0
    joined = {r["t"]: r["compound"] for r in score_by_join(df, "t", lex).collect()}
    assert joined == got


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up rows with separators, quotes, line breaks and empty versus null text.
    rows = [(1.0, 'a, "b"\n\r\tc 😀', "", [], "A1", "P1", "U1", 5, 0, None),
            (2.0, None, "  x  ", [{"small_image_url": None, "medium_image_url": "m", "large_image_url": "l"}], "A2", "P2", "U2", 6, 1, True),
            (2.0, None, "  x  ", [{"small_image_url": None, "medium_image_url": "m", "large_image_url": "l"}], "A2", "P2", "U2", 6, 1, True)]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "csv")
    write_csv(df, path)
    back = read_csv(spark, path, REVIEW_SCHEMA)
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0

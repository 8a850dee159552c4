"""Landing of feeds and the curation job, on small made-up files."""

import datetime as dt
import json

import pytest

from earlysignal.plans.curation import curate
from earlysignal.sources.categories import category_counts, read_categories
from earlysignal.sources.deliveries import Delivery, land_deliveries, landed, quarantined
from earlysignal.sources.jsonl import ingest_metadata, ingest_reviews, read_reviews
from earlysignal.sources.parquet import read_merged


def day(year, month, d, hour=12):
    return int(dt.datetime(year, month, d, hour, tzinfo=dt.timezone.utc).timestamp() * 1000)


def write_lines(path, *lines):
    path.write_text("\n".join(line if isinstance(line, str) else json.dumps(line, ensure_ascii=False) for line in lines) + "\n", encoding="utf-8")
    return str(path)


def test_deliveries_of_two_formats(spark, tmp_path):
    # Made-up reviews; some lines are cut off or no objects on purpose.
    text = " é \t\n  \"x\" <br /> \\n 日本 "
    old = write_lines(
        tmp_path / "old.jsonl",
        {"rating": 4.0, "title": None, "text": text, "asin": "A", "parent_asin": "P", "user_id": "u", "timestamp": 1_400_000_000_123_000_000, "helpful_vote": "n/a"},
        '{"parent_asin":"P"', "", "[1]", "no json",
        {"rating": "5", "parent_asin": "0123456789", "timestamp": 999_999, "helpful_vote": "7", "verified_purchase": "maybe", "unknown": {"a": 1}},
    )
    new = write_lines(tmp_path / "new.jsonl", {"rating": 1.0, "timestamp": 5, "images": [{"large_image_url": "x"}], "verified_purchase": True, "helpful_vote": 0})
    target = str(tmp_path / "landed")
    land_deliveries(spark, [Delivery("old", old, "ns"), Delivery("new", new)], target)
    rows = sorted(landed(spark, target).collect(), key=lambda r: (r.delivery, r.timestamp))
    assert [(r.delivery, r.timestamp, r.rating, r.helpful_vote, r.verified_purchase) for r in rows] == [
        ("new", 5, 1.0, 0, True), ("old", 0, 5.0, 7, None), ("old", 1_400_000_000_123, 4.0, None, None),
    ]
    assert rows[2].text == text and rows[2].images is None and rows[1].parent_asin == "0123456789"
    assert rows[0].images[0].large_image_url == "x" and rows[0].images[0].small_image_url is None
    assert sorted(map(tuple, quarantined(spark, target).collect())) == [("old", "[1]"), ("old", "no json"), ("old", '{"parent_asin":"P"')]
    assert read_reviews(spark, old).count() == 2 and read_reviews(spark, old, limit=1).count() == 1


@pytest.mark.parametrize("unit, value", [("s", 1_600_000_000), ("ms", 1_600_000_000_000), ("us", 1_600_000_000_000_999), ("ns", 1_600_000_000_000_999_999)])
def test_time_units(spark, tmp_path, unit, value):
    land_deliveries(spark, [Delivery("x", write_lines(tmp_path / "x.jsonl", {"timestamp": value}), unit)], str(tmp_path / "out"))
    assert [r.timestamp for r in landed(spark, str(tmp_path / "out")).collect()] == [1_600_000_000_000]


def test_a_landed_table_is_reused_or_replaced(spark, tmp_path):
    one = write_lines(tmp_path / "1.jsonl", {"parent_asin": "A", "details": {"Brand": "x", "brand": "y"}})
    two = write_lines(tmp_path / "2.jsonl", {"parent_asin": "B"}, {"parent_asin": "C"})
    target = str(tmp_path / "reviews")
    counts = []
    for source, overwrite in ((one, False), (two, False), (two, True)):
        ingest_reviews(spark, source, target, overwrite)
        counts.append(spark.read.parquet(target).count())
    assert counts == [1, 1, 2]
    ingest_metadata(spark, one, str(tmp_path / "meta"))
    assert spark.read.parquet(str(tmp_path / "meta")).first().details == {"Brand": "x", "brand": "y"}


def test_curation_writes_three_tables(spark, tmp_path):
    """Kept: A. Too few early reviews: B. Launched too late to be judged: C. The review table lacks listed columns."""
    times = [("A", day(2020, 1, 1)), ("A", day(2020, 1, 2)), ("A", day(2020, 1, 28)), ("A", day(2020, 2, 20)), ("B", day(2020, 1, 1)), ("B", day(2020, 1, 29))]
    times += [("C", day(2020, 6, d)) for d in (1, 2, 3, 30)]
    spark.createDataFrame([(p, p + "1", 5.0, t) for p, t in times], "parent_asin string, asin string, rating double, timestamp long").write.parquet(str(tmp_path / "reviews"))
    spark.createDataFrame([("A", "s", ["x"]), ("A", "s", ["x"]), ("B", "s", None)], "parent_asin string, store string, categories array<string>").write.parquet(str(tmp_path / "meta"))
    paths = curate(spark, str(tmp_path / "reviews"), str(tmp_path / "meta"), str(tmp_path / "out"))
    index = {r.parent_asin: r for r in spark.read.parquet(paths["product_index"]).collect()}
    assert {k: (r.reviews_28d, r.future_reviews_28d, r.keep_product, r.traction_flag) for k, r in index.items()} == {
        "A": (3, 1, True, 1), "B": (1, 1, False, 1), "C": (3, 1, False, None),
    }
    reviews = spark.read.parquet(paths["reviews_filtered"]).collect()
    assert sorted((r.parent_asin, r.day_from_launch, r.verified_purchase) for r in reviews) == [("A", 0, None), ("A", 1, None), ("A", 27, None), ("A", 50, None)]
    meta = spark.read.parquet(paths["meta_clean_filtered"])
    assert meta.columns == ["parent_asin", "store"] and [r.parent_asin for r in meta.collect()] == ["A", "A"]
    assert sorted(p.name for p in (tmp_path / "out").iterdir()) == ["meta_clean_filtered", "product_index", "reviews_filtered"]


def test_files_with_either_time_type_merge(spark, tmp_path):
    spark.sql("SELECT timestamp_millis(1500) AS timestamp, 'a' AS asin").write.parquet(f"{tmp_path}/x/part=1")
    assert read_merged(spark, f"{tmp_path}/x/part=1").first().timestamp == 1500


def test_a_category_may_be_a_folder_of_part_files(spark, tmp_path):
    rows = spark.range(6).selectExpr("cast(id AS string) AS parent_asin")
    rows.repartition(3).write.json(f"{tmp_path}/All Toys.jsonl")
    (tmp_path / "meta_All Toys.jsonl").write_text('{"parent_asin":"1"}\n')
    (tmp_path / "Pens.jsonl").write_text('{"parent_asin":"2"}\n')
    rows.limit(2).write.json(f"{tmp_path}/meta_Pens.jsonl")
    rows.write.json(f"{tmp_path}/Alone.jsonl")
    counts = category_counts(*read_categories(spark, str(tmp_path))).collect()
    assert sorted(map(tuple, counts)) == [("All Toys", 6, 1), ("Pens", 1, 2)]

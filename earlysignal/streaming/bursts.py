"""Bursts of reviews per product, kept current while reviews stream in.

A run is a longest sequence of one family's reviews in which each follows the one before within
a day; a burst is a run of at least five. Reviews arrive in any order and count however late they
are: they lengthen runs and join them, but never split one. So a batch only has to merge its own
runs with the stored ones next to them, and a newer run replaces every older one inside it.

The state is two tables that only ever grow: ``runs``, the runs as each batch left them, and
``reviewers``, who reviewed which family when. A batch repeated after a stop adds the same rows
again, which changes no result. The stream's checkpoint lies beside them, as they belong together.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earlysignal.functions.time import MS_PER_DAY, floor_div, to_timestamp_millis
from earlysignal.sources.schemas import REVIEW_SCHEMA
from earlysignal.streaming.ingest import ANY_FILE_AGE

KEY = "parent_asin"
GAP_MS = MS_PER_DAY
MIN_REVIEWS = 5
_SUMS = ("reviews", "rated", "rating_sum", "verified")


def _cell(ms: Column | str) -> Column:
    """Number of the time cell; two reviews of one cell are always less than the gap apart, so they share a run."""
    return floor_div(ms, GAP_MS)


def _short_runs(reviews: DataFrame) -> DataFrame:
    """One piece of a run per family and time cell."""
    return reviews.groupBy(KEY, _cell("timestamp").alias("cell")).agg(
        F.min("timestamp").alias("start_ms"), F.max("timestamp").alias("end_ms"), F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"), F.sum("rating").alias("rating_sum"), F.count_if("verified_purchase").alias("verified"),
    ).drop("cell")


def _merged(pieces: DataFrame) -> DataFrame:
    """Joins pieces less than the gap apart. A family has at most a piece per time cell, so its window stays small."""
    by_start = Window.partitionBy(KEY).orderBy("start_ms")
    end_before = F.max("end_ms").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start_ms") - end_before >= GAP_MS, F.lit(True)).cast("int")
    # Rows of equal start lie in one run, whichever comes first.
    numbered = pieces.withColumn("opens", opens).withColumn("run", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(KEY, "run").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), *[F.sum(c).alias(c) for c in _SUMS], F.max("is_new").alias("is_new"),
    ).drop("run")


def _newest(runs: DataFrame) -> DataFrame:
    """The runs that lie in no other: of two stored runs that overlap, the newer contains the older."""
    widest_first = Window.partitionBy(KEY).orderBy("start_ms", F.desc("end_ms"), F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.max("end_ms").over(widest_first)
    return runs.withColumn("covered_to", covered_to).filter("covered_to IS NULL OR start_ms > covered_to").drop("covered_to")


def _reviewers(bursts: DataFrame, seen: DataFrame) -> DataFrame:
    """Distinct reviewers of each burst, joined by family and time cell so that a busy family is spread over its cells."""
    cells = bursts.select(KEY, "start_ms", F.explode(F.sequence(_cell("start_ms"), _cell("end_ms"))).alias("cell"))
    return cells.join(seen, [KEY, "cell"]).groupBy(KEY, "start_ms").agg(F.count_distinct("user_id").alias("reviewers"))


def update_bursts(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Merges one micro-batch into the stored runs. Rows without a family or time take no part."""
    spark = batch.sparkSession
    runs_path, seen_path = os.path.join(state_dir, "runs"), os.path.join(state_dir, "reviewers")
    rows = batch.select(KEY, "timestamp", "user_id", "rating", "verified_purchase").dropna(subset=[KEY, "timestamp"]).persist()
    rows.select(KEY, _cell("timestamp").alias("cell"), "user_id").distinct().write.mode("append").parquet(seen_path)
    new = _short_runs(rows)
    pieces = new.withColumn("is_new", F.lit(True))
    if batch_id > 0:
        first, last = rows.agg(F.min("timestamp"), F.max("timestamp")).first()
        near = (F.col("batch") < batch_id) & (F.col("end_ms") > F.lit(first) - GAP_MS) & (F.col("start_ms") < F.lit(last) + GAP_MS)
        stored = spark.read.parquet(runs_path).filter(near).join(rows.select(KEY).distinct(), KEY, "left_semi")
        pieces = pieces.unionByName(_newest(stored).select(*new.columns, F.lit(False).alias("is_new")))
    changed = _merged(pieces).filter("is_new").drop("is_new").persist()
    bursts = changed.filter(F.col("reviews") >= MIN_REVIEWS)
    counted = changed.join(_reviewers(bursts, spark.read.parquet(seen_path)), [KEY, "start_ms"], "left")
    counted.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(runs_path)
    changed.unpersist()
    rows.unpersist()


def run_burst_stream(spark: SparkSession, source_dir: str, state_dir: str, file_format: str = "parquet", max_files_per_trigger: int = 1) -> None:
    """Takes in every review file of ``source_dir`` not yet seen, then stops; the next call goes on from there."""
    reader = spark.readStream.schema(REVIEW_SCHEMA).option("maxFileAge", ANY_FILE_AGE).option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.format(file_format).load(source_dir).writeStream
        .foreachBatch(lambda batch, batch_id: update_bursts(batch, batch_id, state_dir))
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint")).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def current_bursts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The bursts over all reviews taken in so far; a null ``verified_purchase`` counts as false."""
    runs = _newest(spark.read.parquet(os.path.join(state_dir, "runs"))).filter(F.col("reviews") >= MIN_REVIEWS)
    return runs.select(
        KEY, to_timestamp_millis("start_ms").alias("burst_start"), to_timestamp_millis("end_ms").alias("burst_end"), "reviews", "reviewers",
        F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("avg_rating"), (F.col("verified") / F.col("reviews")).alias("verified_rate"),
    )

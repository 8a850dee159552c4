"""Keeping the product index, early features and launch scores current as reviews stream in.

State is two tables: the family-day rollup (one row per family and UTC day) and the family
profiles that follow from it. Both are dealt to buckets by a hash of the family. A micro-batch
rewrites only the buckets of its own families, so a late review that moves a launch earlier
re-anchors that family alone. The end of the data moves the gates of every family; these are
applied when a table is read. Batch ``b`` writes its buckets to ``batch=b`` folders and then a
catalogue that names the current batch of every bucket. A batch replayed after a restart starts
from the catalogue before it and writes the same folders again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from earlysignal.config import RULES_28D
from earlysignal.operators import features as FE
from earlysignal.operators.curation import index_columns
from earlysignal.operators.launch import family_days, merge_days, open_launch, profile_from_days, with_gates
from earlysignal.operators.model_table import numeric_columns
from earlysignal.operators.models import FittedRanker
from earlysignal.sources.schemas import REVIEW_SCHEMA
from earlysignal.streaming.ingest import ANY_FILE_AGE

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Complete versions (with a success marker) of a versioned table, ascending."""
    p, fs = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _VERSION.match(st.getPath().getName())
        if m and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def latest(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version, optionally older than ``before``."""
    vs = [v for v in versions(spark, table_dir) if before is None or v < before]
    if not vs:
        return None
    return spark.read.parquet(os.path.join(table_dir, f"v={vs[-1]}"))


#: Parts that families are dealt to. A state folder must keep the number it began with.
BUCKETS = 64


def _bucket(buckets: int, key: str = RULES_28D.key) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _catalogue(spark: SparkSession, state_dir: str, before: int | None = None) -> list[Row]:
    """The current batch and latest review second of each bucket, at most one row per bucket."""
    found = latest(spark, os.path.join(state_dir, "catalogue"), before)
    return found.collect() if found is not None else []


def _read_buckets(spark: SparkSession, state_dir: str, table: str, rows: list[Row]) -> DataFrame:
    days = family_days(spark.createDataFrame([], REVIEW_SCHEMA))
    schema = (days if table == "days" else profile_from_days(days)).schema
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(state_dir, table, f"batch={r.batch}", f"bucket={r.bucket}") for r in rows])


def update_state(batch: DataFrame, batch_id: int, state_dir: str, buckets: int = BUCKETS) -> None:
    """Merges one micro-batch into the buckets of its families; all others stay as they are."""
    spark = batch.sparkSession
    new_days = family_days(batch).persist()
    touched = {r.bucket: r.last_sec for r in new_days.groupBy(_bucket(buckets).alias("bucket")).agg(F.max("last_sec").alias("last_sec")).collect()}
    before = _catalogue(spark, state_dir, batch_id)
    merged = merge_days(_read_buckets(spark, state_dir, "days", [r for r in before if r.bucket in touched]).unionByName(new_days))

    def write(df: DataFrame, table: str) -> None:
        rows = df.withColumn("bucket", _bucket(buckets)).repartition("bucket")
        rows.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(state_dir, table, f"batch={batch_id}"))

    if touched:
        write(merged, "days")
        written = [Row(bucket=b, batch=batch_id) for b in touched]
        write(profile_from_days(_read_buckets(spark, state_dir, "days", written)), "families")
    new_days.unpersist()
    last = {r.bucket: r.last_sec for r in before}
    rows = [(r.bucket, r.batch, r.last_sec) for r in before if r.bucket not in touched]
    rows += [(b, batch_id, max(sec, last.get(b, sec))) for b, sec in touched.items()]
    catalogue = spark.createDataFrame(rows, "bucket int, batch long, last_sec long").coalesce(1)
    catalogue.write.mode("overwrite").parquet(os.path.join(state_dir, "catalogue", f"v={batch_id}"))


def current_profiles(spark: SparkSession, state_dir: str) -> DataFrame:
    """All family profiles with the gates that hold at the latest review seen."""
    rows = _catalogue(spark, state_dir)
    end = max((r.last_sec for r in rows), default=None)
    return with_gates(_read_buckets(spark, state_dir, "families", rows), F.lit(end).cast("long"))


def run_review_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = 1,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    timeout_s: float | None = None,
) -> None:
    """Processes every review file not yet seen in ``source_dir``, then stops.

    ``on_batch(batch, batch_id)`` runs after the state update, for example to
    re-score changed families.
    """
    reader = spark.readStream.schema(REVIEW_SCHEMA).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.format(file_format).load(source_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_state(batch, batch_id, state_dir)
        if on_batch is not None:
            on_batch(batch, batch_id)

    q = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()


def current_index(spark: SparkSession, state_dir: str) -> DataFrame:
    return index_columns(current_profiles(spark, state_dir))


def current_early_features(spark: SparkSession, state_dir: str) -> DataFrame:
    return FE.early_features(current_profiles(spark, state_dir).filter("keep_product"))


def rescoring_handler(ranker: FittedRanker, state_dir: str, key: str = RULES_28D.key) -> Callable[[DataFrame, int], None]:
    """A batch callback that scores new launches: those the batch touched, and those whose first four weeks it completed.

    Scores go to ``scores/batch=<id>``; the current score of a launch is its row from the newest batch that scored it.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        end_before = max((r.last_sec for r in _catalogue(spark, state_dir, batch_id)), default=None)
        launches = current_profiles(spark, state_dir).filter(open_launch())
        completed = F.coalesce(~open_launch(end_sec=F.lit(end_before).cast("long")), F.lit(True))
        touched = batch.select(key).distinct().withColumn("_touched", F.lit(True))
        changed = launches.join(touched, key, "left").filter(F.col("_touched") | completed)
        scored = ranker.score(numeric_columns(changed)).select(key, "score", "prediction")
        scored.write.mode("overwrite").parquet(os.path.join(state_dir, "scores", f"batch={batch_id}"))

    return on_batch


def current_scores(spark: SparkSession, state_dir: str, key: str = RULES_28D.key) -> DataFrame:
    """Latest score of each launch whose outcome is still open."""
    scores = spark.read.parquet(os.path.join(state_dir, "scores"))
    newest = scores.groupBy(key).agg(F.max_by(F.struct("score", "prediction"), "batch").alias("_r"), F.max("batch").alias("batch_id"))
    still_open = current_profiles(spark, state_dir).filter(open_launch()).select(key)
    return newest.select(key, "_r.*", "batch_id").join(still_open, key, "left_semi")

"""Incremental landing of review files with Structured Streaming.

The file source records every processed file path in the query checkpoint,
so each file is read once, a restarted query resumes where it stopped, and a
file delivered again under the same name adds nothing. The Parquet sink
commits each micro-batch atomically through the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from earlysignal.sources.schemas import REVIEW_SCHEMA

#: By default the file source skips, and forgets, files a week older than the newest.
ANY_FILE_AGE = "36500d"


def ingest_new_review_files(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> None:
    """Appends every not-yet-seen file of ``source_dir`` to ``target``, then stops."""
    reader = spark.readStream.schema(REVIEW_SCHEMA).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.json(source_dir)
    q = (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()

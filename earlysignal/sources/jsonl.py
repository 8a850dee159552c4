"""Landing JSON Lines feeds (plain or gzip-compressed) as typed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earlysignal.sources.schemas import META_SCHEMA, REVIEW_SCHEMA


_BROKEN = "_broken_line"


def read_lines(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Parses JSON Lines to ``(line, row)``: ``row`` is typed by ``schema``, ``line`` is set for lines that are no JSON object.

    Omitted fields read as null and unknown fields are ignored. A number or flag that cannot be read is null and spoils
    no other field. Blank lines are skipped.
    """
    nested = (T.ArrayType, T.MapType, T.StructType)
    # Single values are read as text first, and cast one by one.
    loose = T.StructType([T.StructField(f.name, f.dataType if isinstance(f.dataType, nested) else T.StringType()) for f in schema])
    lines = spark.read.option("lineSep", "\n").text(path).filter(F.trim("value") != "")
    parsed = F.from_json("value", loose.add(_BROKEN, T.StringType()), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN})
    rows = lines.select("value", parsed.alias("r"))
    values = [(F.col("r")[f.name] if isinstance(f.dataType, (*nested, T.StringType)) else F.col("r")[f.name].try_cast(f.dataType)).alias(f.name) for f in schema]
    broken = F.col("r").isNull() | F.col("r")[_BROKEN].isNotNull()
    return rows.select(F.when(broken, F.col("value")).alias("line"), F.struct(*values).alias("row"))


def read_jsonl(spark: SparkSession, path: str | list[str], schema: T.StructType, limit: int | None = None) -> DataFrame:
    """Reads the readable lines of JSON Lines with a declared schema; the codec follows the file extension.

    Broken lines give no row; ``deliveries.land_deliveries`` also keeps them. A gzip file is read by one task, so
    feeds should arrive as many files; ``limit`` keeps the first rows for a quick look.
    """
    df = read_lines(spark, path, schema).filter(F.col("line").isNull()).select("row.*")
    return df.limit(limit) if limit is not None else df


def read_reviews(spark: SparkSession, path: str | list[str], limit: int | None = None) -> DataFrame:
    return read_jsonl(spark, path, REVIEW_SCHEMA, limit)


def read_metadata(spark: SparkSession, path: str | list[str], limit: int | None = None) -> DataFrame:
    return read_jsonl(spark, path, META_SCHEMA, limit)


def ingest(spark: SparkSession, source: str | list[str], target: str, schema: T.StructType,
           overwrite: bool = False, partitions: int | None = None) -> str:
    """Lands a JSON Lines feed as Parquet at ``target``.

    Reuse mode (the default) leaves an existing target unchanged; overwrite
    mode replaces it. ``partitions`` redistributes rows read from a few
    large compressed files before the write.
    """
    df = read_jsonl(spark, source, schema)
    if partitions:
        df = df.repartition(partitions)
    df.write.mode("overwrite" if overwrite else "ignore").parquet(target)
    return target


def ingest_reviews(spark: SparkSession, source, target: str, overwrite: bool = False, partitions: int | None = None) -> str:
    """Lands the review feed; ``timestamp`` stays bigint epoch milliseconds."""
    return ingest(spark, source, target, REVIEW_SCHEMA, overwrite, partitions)


def ingest_metadata(spark: SparkSession, source, target: str, overwrite: bool = False, partitions: int | None = None) -> str:
    """Lands the catalogue feed with nested lists and a case-sensitive attribute map."""
    return ingest(spark, source, target, META_SCHEMA, overwrite, partitions)

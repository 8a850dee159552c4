"""Row choices that depend on nothing but a row's key."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.session import checkpoint_root


def held_out(key: str = "doc_id") -> Column:
    """True for the quarter of rows that no model may learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, or all of a smaller table, chosen by a hash of ``key`` without a shuffle."""
    share = min(1.0, rows / max(1, df.count()))
    return df if share == 1.0 else df.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df``, written and read back, with a number of its own for every row in the new column ``name``."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "rows")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder below ``spark.checkpoint.dir`` and reads it back, so that lost executors cost no recomputation."""
    spark: SparkSession = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

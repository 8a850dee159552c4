"""Parquet scans and writes of the curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_merged(spark: SparkSession, path: str, epoch_ms_columns: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Reads Parquet with a merged schema and forces epoch columns to bigint ms.

    Files written by different tools may store review time either as an
    integer or as a timestamp; both become epoch milliseconds.
    """
    df = spark.read.option("mergeSchema", "true").parquet(path)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for c in epoch_ms_columns:
        if c not in types:
            continue
        if isinstance(types[c], (T.TimestampType, T.TimestampNTZType)):
            df = df.withColumn(c, F.unix_millis(F.col(c).cast("timestamp")))
        elif not isinstance(types[c], T.LongType):
            df = df.withColumn(c, F.col(c).cast("long"))
    return df


def with_columns_of(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Adds the columns of ``schema`` that ``df`` lacks, as nulls; older deliveries have fewer columns."""
    return df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in df.columns})


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
    """Writes a table as Snappy Parquet in parallel (no single-file coalesce)."""
    w = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)

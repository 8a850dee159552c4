"""Landing review deliveries of several formats in one typed table.

Older deliveries lack fields, write numbers as text and count time in other units.
Lines that are no JSON object are kept apart, unchanged, so that they can be mended and
delivered again. Both tables come out of one pass over the files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earlysignal.functions.time import to_epoch_ms
from earlysignal.sources.jsonl import read_lines
from earlysignal.sources.schemas import REVIEW_SCHEMA

@dataclass(frozen=True)
class Delivery:
    """Files of one format; ``time_unit`` is ``s``, ``ms``, ``us`` or ``ns``."""

    name: str
    path: str | list[str]
    time_unit: str = "ms"


def land_deliveries(spark: SparkSession, deliveries: Sequence[Delivery], target: str, schema: T.StructType = REVIEW_SCHEMA, time_column: str = "timestamp") -> None:
    """Writes all lines of the deliveries to the new Parquet folder ``target``, readable and broken ones in partitions of their own.

    ``landed`` and ``quarantined`` read the two tables. Absent fields and unreadable numbers are null, times are
    epoch milliseconds and texts are as delivered.
    """
    parts = []
    for d in deliveries:
        time = to_epoch_ms(F.col("row")[time_column], d.time_unit)
        values = [(time if f.name == time_column else F.col("row")[f.name]).alias(f.name) for f in schema]
        parts.append(read_lines(spark, d.path, schema).select(F.lit(d.name).alias("delivery"), "line", *values))
    state = F.when(F.col("line").isNull(), "landed").otherwise("quarantined")
    reduce(DataFrame.unionByName, parts).withColumn("state", state).write.partitionBy("state").parquet(target)


def landed(spark: SparkSession, target: str, schema: T.StructType = REVIEW_SCHEMA) -> DataFrame:
    """The typed rows with their delivery."""
    kept = T.StructType([T.StructField("delivery", T.StringType()), *schema, T.StructField("state", T.StringType())])
    return spark.read.schema(kept).parquet(target).filter("state = 'landed'").drop("state")


def quarantined(spark: SparkSession, target: str) -> DataFrame:
    """The broken lines, unchanged, with their delivery."""
    return spark.read.schema("delivery string, line string, state string").parquet(target).filter("state = 'quarantined'").drop("state")

"""CSV hand-off of the review table and reading it back without loss.

Values are quoted where needed, quotes are doubled and records may span
lines. CSV cannot tell an empty string from a null on its own, so the writer
adds a ``_nulls`` column: a bit mask of the string columns that are null in
the row. Nested lists travel as their JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MASK = "_nulls"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _nested(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]


def _strings(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def write_csv(df: DataFrame, path: str) -> None:
    """Writes a table as CSV with a header; nested columns become JSON text."""
    nested = set(_nested(df.schema))
    strings = _strings(df.schema)
    mask = F.lit(0)
    for i, c in enumerate(strings):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    cols = [F.to_json(F.col(c)).alias(c) if c in nested else F.col(c) for c in df.columns]
    df.select(*cols, mask.cast("long").alias(NULL_MASK)).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads CSV written by ``write_csv`` back into ``schema``."""
    nested = set(_nested(schema))
    strings = _strings(schema)
    fields = [T.StructField(f.name, T.StringType() if f.name in nested else f.dataType, True) for f in schema.fields]
    text_schema = T.StructType(fields + [T.StructField(NULL_MASK, T.LongType(), True)])
    raw = spark.read.schema(text_schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name in nested:
            out.append(F.from_json(c, f.dataType).alias(f.name))
        elif f.name in strings:
            bit = 1 << strings.index(f.name)
            is_null = F.col(NULL_MASK).bitwiseAND(F.lit(bit)) != 0
            out.append(F.when(is_null, F.lit(None).cast("string")).otherwise(F.coalesce(c, F.lit(""))).alias(f.name))
        else:
            out.append(c)
    return raw.select(*out)

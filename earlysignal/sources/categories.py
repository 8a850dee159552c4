"""Loading a folder of per-category review and catalogue files.

A category ``X`` is present when both ``X.jsonl`` and ``meta_X.jsonl`` exist;
unpaired files are skipped. Either may also be a folder of that name with any number
of part files, so that no single task has to write or unpack a large category. Rows carry the category taken from their file
name, so one scan per side loads every category in parallel.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.sources.jsonl import read_metadata, read_reviews

SUFFIXES = (".jsonl", ".jsonl.gz")


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly inside ``folder``, via the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    return [s.getPath().getName() for s in fs.listStatus(path)]


def _stem(name: str) -> str | None:
    for suf in SUFFIXES:
        if name.endswith(suf):
            return name[: -len(suf)]
    return None


def pair_category_files(names: list[str]) -> dict[str, tuple[str, str]]:
    """Category -> (review file, catalogue file) for every complete pair."""
    stems = {}
    for n in names:
        s = _stem(n)
        if s is not None:
            stems[s] = n
    pairs = {}
    for s, n in stems.items():
        if s.startswith("meta_"):
            continue
        meta = stems.get("meta_" + s)
        if meta is not None:
            pairs[s] = (n, meta)
    return pairs


def _category_of(names: list[str], prefix: str = "") -> F.Column:
    """The category of a row from the name of its file, or of the folder that is one of ``names``."""
    # Paths come encoded as in addresses, but with a plain "+".
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    parent, own = (F.element_at(F.split(path, "/"), k) for k in (-2, -1))
    name = F.when(parent.isin(names), parent).otherwise(own)
    stem = F.regexp_replace(name, r"\.jsonl(\.gz)?$", "")
    return F.regexp_replace(stem, f"^{prefix}", "") if prefix else stem


def _literal(name: str) -> str:
    """A file name in which no character acts as a wildcard."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", name)


def read_categories(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Reviews and catalogue rows of every paired category, tagged with ``category``."""
    base = folder.rstrip("/")
    pairs = pair_category_files(list_files(spark, folder))
    if not pairs:
        raise FileNotFoundError(f"no paired category files in {folder}")
    rev_paths = [f"{base}/{_literal(r)}" for r, _ in pairs.values()]
    meta_paths = [f"{base}/{_literal(m)}" for _, m in pairs.values()]
    reviews = read_reviews(spark, rev_paths).withColumn("category", _category_of([r for r, _ in pairs.values()]))
    meta = read_metadata(spark, meta_paths).withColumn("category", _category_of([m for _, m in pairs.values()], "meta_"))
    return reviews, meta


def category_counts(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Rows loaded per category from each side."""
    r = reviews.groupBy("category").agg(F.count(F.lit(1)).alias("review_rows"))
    m = meta.groupBy("category").agg(F.count(F.lit(1)).alias("meta_rows"))
    return r.join(m, "category", "full_outer").select(
        "category", F.coalesce("review_rows", F.lit(0)).alias("review_rows"), F.coalesce("meta_rows", F.lit(0)).alias("meta_rows")
    )

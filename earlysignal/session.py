"""Session settings and shared work folders.

Jobs that write intermediate tables put them under the folder the cluster
names in ``spark.checkpoint.dir``; that folder is shared by all executors and
outlives a lost executor, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Presents timestamps in UTC; every calendar rule of the library is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``checkpoint()`` write into the configured shared folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def evaluated(df: DataFrame) -> DataFrame:
    """``df`` evaluated once and kept in the shared checkpoint folder, for plans that read it several times."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "earlysignal", name, uuid.uuid4().hex)


def build_session(master: str = "local[*]", app: str = "earlysignal", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution on."""
    b = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for k, v in conf.items():
        b = b.config(k.replace("__", "."), v)
    return b.getOrCreate()

"""Session settings and the shared work folder used for written intermediate tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "flowsift",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session tuned for these jobs: adaptive execution, UTC timestamps, Arrow transfer, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint folder is set: configure spark.checkpoint.dir to a folder shared by "
            "all executors (for example on the cluster's distributed file system)."
        )
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "flowsift", f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """For steps over all features: the JVM does not compile methods of over 8000 bytes, and Spark
    generates such methods for wide rows. While this is open, it splits them up instead."""
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "8000")
    try:
        yield
    finally:
        spark.conf.set(limit, before)


def ship_by_value(module) -> None:
    """Pickles a module's functions by value when Spark sends them to Python workers, so
    executors need not have the package installed for per-partition code to run."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def checkpointed(df):
    """``df.checkpoint()`` into the cluster's checkpoint folder, read from the session's
    ``spark.checkpoint.dir`` when the context has none yet."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)

"""Published versions of prepared tables, so that many jobs share one preparation.

A version is written to a folder of its own. Only when all of it is there does one row in a log
name it, and readers take the last version that the log names for the files the input has now.
A failed or interrupted write is therefore never read, and jobs that still read an earlier
version keep it. A changed input gets a version of its own.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from flowsift.session import checkpoint_root, work_dir

LOG_SCHEMA = "name string, input string, path string, published_at timestamp"


def _log_path(spark: SparkSession) -> str:
    return os.path.join(checkpoint_root(spark), "flowsift", "published-versions.parquet")


def input_state(spark: SparkSession, path: str) -> str:
    """Tells apart the states of a table's files: their names, sizes and times of change. Only
    the file listing is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{path}:{state[0]}:{state[1]}"


def current_version(spark: SparkSession, name: str, state: str) -> str | None:
    """Folder of the last published version of a table for this state of its input."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(_log_path(spark))
    except AnalysisException:  # nothing is published yet
        return None
    found = log.where((F.col("name") == name) & (F.col("input") == state)).orderBy(F.desc("published_at"), "path").first()
    return found["path"] if found else None


def publish(spark: SparkSession, name: str, state: str, write: Callable[[str], None]) -> str:
    """Lets ``write`` fill a new folder, then makes it the current version; returns the folder."""
    path = work_dir(spark, name)
    write(path)
    row = spark.createDataFrame([(name, state, path)], "name string, input string, path string")
    row.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(_log_path(spark))
    return path


def published(spark: SparkSession, name: str, state: str, write: Callable[[str], None]) -> str:
    """The current version's folder, published first if there is none."""
    return current_version(spark, name, state) or publish(spark, name, state, write)

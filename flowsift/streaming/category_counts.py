"""Streaming row counts per capture day and traffic category, with late deliveries apart.

A delivery is late when it lands four or more days after the capture day named in its path
(the yyyy/mm/dd folders before the run folder). Each micro-batch writes its own partial counts
into a log partition named by its batch id (a replay overwrites the same partition); the
result sums the log, so it does not depend on batch boundaries or restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.labels import capture_date, category_of
from flowsift.streaming.deliveries import delivery_stream, lines_of, run_available

LATE_AFTER_DAYS = 4


def is_late(landed_at: Column, day: Column, days: int = LATE_AFTER_DAYS) -> Column:
    """Landed at or after 00:00 UTC of the capture day plus ``days``; never late without a day.
    Compared in epoch seconds, so the session time zone plays no part."""
    limit = (F.unix_date(day) + days) * F.lit(86400)
    return F.coalesce(F.unix_seconds(landed_at) >= limit, F.lit(False))


def partial_counts(lines: DataFrame) -> DataFrame:
    day = capture_date("path")
    late = is_late(F.col("landed_at"), day)
    return lines.groupBy("file_id", day.alias("capture_date"), category_of("source_file").alias("category")).agg(
        F.count_if(~late).alias("on_time_rows"), F.count_if(late).alias("late_rows")
    )


class CountLogSink:
    """Writes each micro-batch's partial counts to its own log partition, then emits the
    updated totals as a snapshot table (one row per capture day and category)."""

    def __init__(self, table_dir: str, lines_path: str):
        self.table_dir = table_dir
        self.log_path = os.path.join(table_dir, "counts")
        self.lines_path = lines_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("file_id").agg(F.min(F.struct("landed_at", "path")).alias("first"))
        lines = lines_of(first.select("file_id", "first.*"), self.lines_path)
        if lines is None:
            return
        (partial_counts(lines).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.log_path))
        snapshot = current_counts(batch.sparkSession, self.table_dir).withColumn("as_of_batch", F.lit(batch_id))
        snapshot.write.mode("overwrite").parquet(os.path.join(self.table_dir, "current", f"batch={batch_id}"))


def current_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counts so far, over all deliveries. A delivery whose manifest landed more than once
    counts once, as it first landed."""
    log = spark.read.parquet(os.path.join(table_dir, "counts"))
    counts = F.struct("on_time_rows", "late_rows")
    once = log.groupBy("file_id", "capture_date", "category").agg(F.min_by(counts, "batch_id").alias("c"))
    return once.select("capture_date", "category", "c.*").groupBy("capture_date", "category").agg(
        F.sum("on_time_rows").cast("long").alias("on_time_rows"),
        F.sum("late_rows").cast("long").alias("late_rows"),
    )


def count_deliveries(spark: SparkSession, manifests_dir: str, lines_path: str, table_dir: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Processes every landed manifest not yet committed and returns the updated counts."""
    run_available(delivery_stream(spark, manifests_dir, files_per_trigger), CountLogSink(table_dir, lines_path),
                  os.path.join(table_dir, "_checkpoint"))
    return current_counts(spark, table_dir)

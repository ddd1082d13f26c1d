"""Per-category feature statistics kept up to date as deliveries land, with superseded
deliveries retracted.

Each micro-batch stores mergeable partial statistics per (delivery, category, feature):
count, mean, sum of squared deviations (M2), min and max. The result merges the partials of
each path's latest delivery only (Chan et al.'s pairwise update), so a re-delivery retracts
its predecessor exactly, min and max included, and batch boundaries do not matter. The
partial table holds 45 rows per delivery and category, never flow lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.labels import category_of
from flowsift.operators.reshape import unpivot_features
from flowsift.schema import FEATURES
from flowsift.streaming.deliveries import delivery_stream, latest_logged, lines_of, log_deliveries, run_available


def partial_statistics(lines: DataFrame) -> DataFrame:
    """(file_id, category, feature, n, mean, m2, min, max) over non-null values."""
    labelled = lines.withColumn("category", category_of("source_file"))
    long = unpivot_features(labelled, ["file_id", "category"], FEATURES)
    return long.groupBy("file_id", "category", "feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("value")).alias("m2"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def merge_partials(parts: DataFrame) -> DataFrame:
    """Combines partial statistics per (category, feature) into n, mean, sample std, min, max.
    An infinite value makes the mean infinite and the deviation NaN, as a direct pass would."""
    keys = ["category", "feature"]
    tot = parts.groupBy(*keys).agg(
        F.sum("n").alias("n_all"),
        F.sum(F.when(F.col("n") > 0, F.col("n") * F.col("mean"))).alias("_sum"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    ).withColumn("mean_all", F.when(F.col("n_all") > 0, F.col("_sum") / F.col("n_all")))
    joined = parts.join(tot.select(*keys, "mean_all"), keys)
    dev = F.when(F.col("n") > 0, F.col("m2") + F.col("n") * (F.col("mean") - F.col("mean_all")) ** 2)
    m2 = joined.groupBy(*keys).agg(F.sum(dev).alias("m2_all"))
    out = tot.join(m2, keys)
    finite = F.abs(F.col("mean_all")) < float("inf")
    std = (
        F.when(F.col("n_all") < 2, F.lit(None).cast("double"))
        .when(~finite | F.isnan("mean_all"), F.lit(float("nan")))
        .otherwise(F.sqrt(F.greatest(F.col("m2_all"), F.lit(0.0)) / (F.col("n_all") - 1)))
    )
    return out.select(
        "category", "feature", F.col("n_all").cast("long").alias("n"), F.col("mean_all").alias("mean"),
        std.alias("std"), "min", "max",
    )


class PartialStatsSink:
    def __init__(self, table_dir: str, lines_path: str):
        self.table_dir = table_dir
        self.lines_path = lines_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        log_deliveries(batch, self.table_dir, batch_id)
        lines = lines_of(batch, self.lines_path)
        if lines is None:
            return
        (partial_statistics(lines).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(os.path.join(self.table_dir, "partials")))


def current_statistics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Statistics over the lines of each path's latest logged delivery."""
    parts = spark.read.parquet(os.path.join(table_dir, "partials")).dropDuplicates(["file_id", "category", "feature"])
    latest = latest_logged(spark, table_dir).select("file_id")
    return merge_partials(parts.join(latest, "file_id", "left_semi"))


def track_statistics(spark: SparkSession, manifests_dir: str, lines_path: str, table_dir: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Processes every landed manifest not yet committed and returns the current statistics."""
    run_available(delivery_stream(spark, manifests_dir, files_per_trigger), PartialStatsSink(table_dir, lines_path),
                  os.path.join(table_dir, "_checkpoint"))
    return current_statistics(spark, table_dir)

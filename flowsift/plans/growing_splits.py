"""Splits that grow with the landed captures: a flow line keeps its split for good, so lines that
a model was once tested on never reach training."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.labels import base_name_of, category_of
from flowsift.operators.sampling import assign_by_rank, three_way_sizes
from flowsift.schema import DEFAULT_SEED
from flowsift.session import work_dir
from flowsift.sources.tables import read_capture_files, read_table

LINE = ("path", "line_no")
SCHEMA = "path string, line_no long, category string, landed_on date, split string"
#: Landing days split in one go; each needs a small broadcast entry per category and hash bucket.
DAYS_AT_ONCE = 16


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every path once, with its category and the UTC day on which it first landed."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86_400).cast("int"))
    deliveries = read_capture_files(spark, data_dir).select("file_id", "path", day.alias("landed_on"))
    lines = read_table(spark, data_dir, "flow_records").select("file_id", "line_no").join(deliveries, "file_id")
    return lines.groupBy(*LINE).agg(F.min("landed_on").alias("landed_on")).select(*LINE, category_of(base_name_of("path")).alias("category"), "landed_on")


def split_by_day(lines: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds split (train, val, test in 70/15/15 proportions) to lines; each landing day is split
    on its own, exactly per category."""
    stratum = F.concat_ws(" ", F.col("landed_on").cast("string"), "category")
    lines = lines.withColumn("stratum", stratum)
    by_day: dict[object, dict[str, int]] = defaultdict(dict)
    for r in lines.groupBy("landed_on", "category", "stratum").count().collect():  # one row per day and category
        by_day[r.landed_on][r.stratum] = r["count"]
    counts = {s: n for day in by_day.values() for s, n in day.items()}
    sizes = {s: parts for day in by_day.values() for s, parts in three_way_sizes(day).items()}
    cuts = {s: [train, train + val, counts[s]] for s, (train, val, _) in sizes.items()}
    return assign_by_rank(lines, "stratum", cuts, ["train", "val", "test"], "split", seed, "growing", LINE, counts).drop("stratum")


def grow_splits(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The split of every landed line. ``store`` keeps the assignments between runs (by default a
    new folder): a run adds the lines that it lacks and leaves the others as they are. Run it
    when a day's landings are complete, since lines that come later are split on their own."""
    store = store or os.path.join(work_dir(spark, "growing-splits"), "splits.parquet")
    lines = landed_lines(spark, data_dir)
    known = _kept(spark, store)
    folder = work_dir(spark, "new-lines")
    lines.join(known.select(*LINE), list(LINE), "left_anti").write.parquet(folder)
    lines = spark.read.parquet(folder)
    days = sorted(r.landed_on for r in lines.select("landed_on").distinct().collect())
    for at in range(0, len(days), DAYS_AT_ONCE):
        some = lines.where(F.col("landed_on").between(days[at], days[at:at + DAYS_AT_ONCE][-1]))
        split_by_day(some).select(*LINE, "category", "landed_on", "split").write.mode("append").parquet(store)
    return _kept(spark, store)


def _kept(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(SCHEMA).parquet(store)
    except AnalysisException:  # no run has added lines yet
        return spark.createDataFrame([], SCHEMA)

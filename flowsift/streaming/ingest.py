"""Continuous ingestion of landed deliveries into the labelled flow table.

Each micro-batch labels the lines of the batch's latest deliveries (category and attack type
from the file name) and replaces their paths' lines in the table, so a re-delivered file
supersedes its truncated predecessor and every (file_id, line_no) appears once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowsift.functions.labels import attack_type_of, category_of
from flowsift.schema import FEATURES
from flowsift.streaming.deliveries import PathReplacingSink, delivery_stream, read_current, run_available

COLUMNS = ("file_id", "line_no", "path", "landed_at", "source_file", "category", "attack_type", *FEATURES)


def label_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_id", "line_no", "path", "landed_at", "source_file",
        category_of("source_file").alias("category"), attack_type_of("source_file").alias("attack_type"),
        *FEATURES,
    )


def ingest_deliveries(spark: SparkSession, manifests_dir: str, lines_path: str, table_dir: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Processes every landed manifest not yet committed (resuming from the checkpoint under
    ``table_dir``) and returns the labelled flow table."""
    sink = PathReplacingSink(table_dir, lines_path, label_lines)
    run_available(delivery_stream(spark, manifests_dir, files_per_trigger), sink,
                  os.path.join(table_dir, "_checkpoint"))
    return read_current(spark, sink.data_path).select(*COLUMNS)

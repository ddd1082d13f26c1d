"""Readers for the landed tables: flow lines, deliveries, prediction logs and run results.

Each reader takes the folder that holds the tables, reads one Parquet table lazily and
applies only projections, so Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.labels import attack_type_of, category_of
from flowsift.functions.numeric import nan_to_null
from flowsift.schema import FEATURES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one landed table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def clean_features(df: DataFrame, features=FEATURES) -> DataFrame:
    """Turns NaN into null in every present feature column, keeping the column order."""
    present = set(df.columns)
    return df.select(
        *[nan_to_null(c).alias(c) if c in features and c in present else F.col(c) for c in df.columns]
    )


def read_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed flow lines, repeats and every delivery included; NaN features become null."""
    return clean_features(read_table(spark, data_dir, "flow_records"))


def with_labels(df: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Adds category and attack_type, both derived from the capture file name."""
    return df.withColumns(
        {"category": category_of(source_col), "attack_type": attack_type_of(source_col)}
    )


def read_labelled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow lines with category and attack_type after the keys, then the 45 features."""
    flows = with_labels(read_flow_records(spark, data_dir))
    return flows.select("file_id", "line_no", "source_file", "category", "attack_type", *FEATURES)


def read_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capture_files")


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring log; identical repeated rows count once."""
    return read_table(spark, data_dir, "predictions").dropDuplicates(
        ["experiment_id", "run_name", "file_id", "line_no"]
    )


def read_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The epoch log of neural runs; identical repeated rows count once."""
    return read_table(spark, data_dir, "training_history").dropDuplicates(
        ["experiment_id", "run_name", "attempt", "epoch"]
    )


def read_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model comparison rows; identical repeated rows count once."""
    return read_table(spark, data_dir, "run_results").dropDuplicates(["experiment_id", "model"])

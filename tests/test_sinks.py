"""Writers and by-name unions: round trips of small tables."""

from __future__ import annotations

import os

from flowsift.sources import sinks


def test_union_by_name_fills_missing(spark):
    a = spark.createDataFrame([(1, 2.0)], "a long, b double")
    b = spark.createDataFrame([(3.0, 4)], "b double, a long")
    c = spark.createDataFrame([(5,)], "a long")
    rows = sorted(tuple(r) for r in sinks.union_captures([a, b, c]).collect())
    assert rows == [(1, 2.0), (4, 3.0), (5, None)]


def test_report_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("x", 1.5), ("y", None)], "name string, value double")
    path = str(tmp_path / "report")
    sinks.write_report(df, path, single_file=True)
    parts = [p for p in os.listdir(path) if p.endswith(".csv")]
    assert len(parts) == 1
    back = spark.read.option("header", "true").schema("name string, value double").csv(path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted([("x", 1.5), ("y", None)], key=str)


def test_numeric_columns(spark):
    df = spark.createDataFrame([(1, "a", 2.0, 1)], "file_id long, category string, rate double, Proto_6 byte")
    assert sinks.numeric_columns(df, exclude=["file_id"], exclude_prefix="Proto_") == ["rate"]

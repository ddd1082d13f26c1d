"""Published versions: a failed write leaves the last version readable, a changed input gets a
new one, and all jobs on the same captures share one preparation."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from flowsift.plans import preprocessing as pp
from flowsift.sources import versions


def test_failed_write_keeps_the_last_version(spark, tmp_path):
    source = str(tmp_path / "source.parquet")
    spark.range(5).write.parquet(source)
    state = versions.input_state(spark, source)
    assert versions.current_version(spark, "numbers", state) is None
    first = versions.publish(spark, "numbers", state, lambda path: spark.range(3).write.parquet(path))

    def fail(path):
        spark.range(4).write.parquet(path)
        raise OSError("made up")

    with pytest.raises(OSError):
        versions.publish(spark, "numbers", state, fail)
    assert versions.current_version(spark, "numbers", state) == first
    assert spark.read.parquet(first).count() == 3
    second = versions.publish(spark, "numbers", state, lambda path: spark.range(6).write.parquet(path))
    assert versions.published(spark, "numbers", state, fail) == second
    spark.range(1).write.mode("append").parquet(source)
    assert versions.current_version(spark, "numbers", versions.input_state(spark, source)) is None


def test_jobs_share_one_preparation(spark, tmp_path, monkeypatch):
    shutil.copytree(data_dir("sf0.001"), tmp_path / "landed")
    landed = str(tmp_path / "landed")
    rows = pp.preprocess_splits(spark, landed)
    monkeypatch.setattr(pp, "prepare_features", None)  # running the preparation again would fail
    splits, prep = pp.current_splits(spark, landed)
    n = spark.read.parquet(f"{landed}/flow_records.parquet").count()
    assert {r["split"]: r["rows"] for r in pp.split_sizes(spark, landed).collect()}["all"] == rows.count() == splits.count() == n
    assert [f"Proto_{code}" for code in prep.codes] == [c for c in splits.columns if c.startswith("Proto_")]
    assert set(prep.scaling) == set(pp.CLEAN_FEATURES)


def test_prepared_rows_keep_their_protocol_code(spark):
    directory = data_dir("odd")
    rows = pp.preprocess_splits(spark, directory)
    assert rows.columns == ["file_id", "line_no", "split", "category", "attack_type", "protocol_code", *pp.CLEAN_FEATURES]
    clean = pp.clean_flow_features(spark, directory)
    count = lambda df: sorted(map(tuple, df.groupBy("file_id", "line_no", "protocol_code").agg(F.count("*")).collect()), key=str)
    assert count(rows) == count(clean)

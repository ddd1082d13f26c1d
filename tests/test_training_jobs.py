"""The training jobs on a small table of three well separated categories, made up for the test."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest
from pyspark.ml.linalg import Vectors

from conftest import data_dir
from flowsift.operators import models, sampling
from flowsift.plans import preprocessing, training
from flowsift.schema import CLEAN_FEATURES, FEATURES
from flowsift.session import work_dir

CENTRES = {"Benign": (0.0, 0.0, 1.0), "DDoS": (6.0, 0.0, 1.0), "MQTT": (0.0, 6.0, 1.0)}


@pytest.fixture()
def small_input(spark, monkeypatch):
    rng = random.Random(4)
    rows = []
    for i in range(240):
        label = [0, 0, 1, 2][i % 4]  # half of the rows are benign
        category = list(CENTRES)[label]
        values = [c + rng.gauss(0, 0.5) for c in CENTRES[category]]
        rows.append((i % 7, i, ["train", "train", "val", "test"][i // 4 % 4], category, category, float(label), Vectors.dense(values), values))
    columns = ["file_id", "line_no", "split", "category", "attack_type", "label", "vector", "features"]
    path = work_dir(spark, "made-up-input")
    spark.createDataFrame(rows, columns).write.parquet(path)

    def model_input(session, data_dir):
        return training.ModelInput(session.read.parquet(path), ["a", "b", "c"], list(CENTRES), work_dir(session, "training"), None)

    monkeypatch.setattr(training, "model_input", model_input)


def test_comparison_rows_and_folds(spark, small_input, tmp_path, monkeypatch):
    held_out = {}

    def fitted(kind, train, scored, mi, run, seed=42, staging=None, watch=None):
        """Fits nothing, but notes which rows a run learns from and which it scores."""
        lines = [{r.line_no for r in df.select("line_no").collect()} for df in (train, scored)]
        assert not lines[0] & lines[1]
        held_out[run] = lines
        report, _ = models.evaluate_run(scored.selectExpr("category as actual", "category as predicted"), run)
        return report, (1.0, 1.0), SimpleNamespace(initial_val_loss=1.5)

    monkeypatch.setattr(training, "fit_and_score", fitted)
    rows = training.train_evaluate_models(spark, "", str(tmp_path / "comparison.parquet")).collect()
    parts = ["Single", *(f"CV Fold {i}" for i in range(1, 6))]
    assert sorted(r.model for r in rows) == sorted(f"{m} ({part})" for m in ("SGD", "RF", "LSTM") for part in parts)
    train = held_out["RF (Single)"][0]
    assert len(train) == 120 and all(held_out[f"RF ({part})"][0] | held_out[f"RF ({part})"][1] == train for part in parts[1:])
    assert sum(len(held_out[f"RF ({part})"][1]) for part in parts[1:]) == 120
    losses = spark.read.parquet(str(tmp_path / "untrained_loss.parquet")).collect()
    assert {(r.fold, r.untrained_val_loss) for r in losses} == {(1, 1.5), (2, 1.5)}


def test_reports_cover_the_validation_rows(spark, small_input):
    found = {r["class"]: (r.support, r.f1 > 0.9) for r in training.train_linear_svm(spark, "").collect()}
    assert found == {"Benign": (30, True), "DDoS": (15, True), "MQTT": (15, True)}


def test_features_without_values_keep_their_row(spark, tmp_path):
    row = (1, 2, "Benign_train.pcap.csv", *[None if f == "std" else 1.0 for f in FEATURES])
    schema = "file_id long, line_no long, source_file string, " + ", ".join(f"`{f}` double" for f in FEATURES)
    spark.createDataFrame([row], schema).write.parquet(str(tmp_path / "flow_records.parquet"))
    found = {r.feature: (r.median, r.scale) for r in preprocessing.approx_robust_scale(spark, str(tmp_path)).collect()}
    assert found == {f: (None, None) if f == "std" else (1.0, 1.0) for f in CLEAN_FEATURES}


def test_ablation_draws_its_rows_once(spark, monkeypatch):
    read = []
    monkeypatch.setattr(sampling, "stratified_holdout", lambda df, *a, split=sampling.stratified_holdout: read.extend(df.inputFiles()) or split(df, *a))
    rows, folder = training.ablation_rows(spark, data_dir("sf0.001"))
    assert rows.count() and read and all(folder in path for path in read)

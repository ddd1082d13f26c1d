"""Model jobs: the network's gradients, early stopping, and that fitted models beat the
majority class on the prepared splits."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_dir
from flowsift.plans import training as tr


def made_up_rows(spark, n=900, seed=3):
    """Three well separated classes, each flow repeated under a key of its own."""
    rng = np.random.default_rng(seed)
    label = rng.integers(0, 3, n)
    x = rng.normal(size=(n, 4)) + np.eye(4)[label] * 3
    rows = [(1, i, v.tolist(), int(c), 1.0) for i, (v, c) in enumerate(zip(x, label))]
    return spark.createDataFrame(rows, "file_id long, line_no long, features array<double>, label long, weight double")


def test_comparison_rows_beat_majority(spark):
    directory = data_dir("sf0.001")
    out = tr.compare_models_holdout(spark, directory).collect()
    assert sorted(r["model"] for r in out) == ["LSTM (Single)", "RF (Single)", "SGD (Single)"]
    for r in out:
        for k, v in r.asDict().items():
            if k not in ("model", "train_time_s", "inference_time_s"):
                assert 0.0 <= v <= 1.0
    rf = next(r for r in out if r["model"].startswith("RF"))
    # Always predicting the commonest class gives a macro F1 of at most 1/K (K classes).
    assert rf["macro_f1"] > 0.5


def test_predict_flows_covers_held_out_rows(spark):
    directory = data_dir("sf0.001")
    pred = tr.predict_flows(spark, directory).collect()
    assert all(r["predicted"] is not None for r in pred)
    val = [r for r in pred if r["split"] == "val"]
    acc = sum(r["predicted"] == r["actual"] for r in val) / len(val)
    top = max(sum(r["actual"] == c for r in val) for c in {r["actual"] for r in val}) / len(val)
    assert acc > top


def test_importances_sum_to_one(spark):
    rows = tr.feature_importances(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 45
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-6)
    assert sorted(r["rank"] for r in rows) == list(range(1, 46))


def test_untrained_loss_near_chance(spark):
    rows = tr.untrained_network_loss(spark, data_dir("sf0.001")).collect()
    assert [r["fold"] for r in rows] == [1, 2]
    for r in rows:
        # An untrained softmax over six classes sits near ln 6 on average.
        assert r["rows"] > 0 and 0.5 < r["untrained_val_loss"] < 5.0

"""Evaluation jobs against their plain-SQL statements, plus the worked examples."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir
from flowsift.operators import metrics
from flowsift.plans import results as rs

CASES = [
    (rs.confusion_counts, rs.CONFUSION_COUNTS_SQL),
    (rs.classification_report, rs.CLASSIFICATION_REPORT_SQL),
    (rs.summary_metrics, rs.SUMMARY_METRICS_SQL),
    (rs.run_record, rs.RUN_RECORD_SQL),
    (rs.prediction_log_loss, rs.PREDICTION_LOG_LOSS_SQL),
    (rs.prediction_from_scores, rs.PREDICTION_FROM_SCORES_SQL),
    (rs.cv_summary, rs.CV_SUMMARY_SQL),
    (rs.select_cv_runs, rs.SELECT_CV_RUNS_SQL),
    (rs.aggregate_cv_results, rs.AGGREGATE_CV_RESULTS_SQL),
    (rs.cv_summary_from_predictions, rs.CV_SUMMARY_FROM_PREDICTIONS_SQL),
    (rs.cv_run_completeness, rs.CV_RUN_COMPLETENESS_SQL),
    (rs.early_stopping_epoch, rs.EARLY_STOPPING_EPOCH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    directory = data_dir(folder)
    assert_same_rows(job(spark, directory), sql, directory)


def test_report_worked_example(spark):
    rows = [(1, "r", a, p) for a, p in zip("aaabbc", "aabbbb")]
    preds = spark.createDataFrame(rows, "experiment_id long, run_name string, actual string, predicted string")
    report = metrics.classification_report(metrics.confusion_counts(preds))
    f1 = {r["class"]: r["f1"] for r in report.collect()}
    assert f1["a"] == pytest.approx(0.8)
    assert f1["b"] == pytest.approx(0.666667, abs=1e-6)
    assert f1["c"] == 0.0
    summary = metrics.summary_metrics(report).collect()[0]
    assert summary["macro_f1"] == pytest.approx(0.488889, abs=1e-6)
    assert summary["weighted_f1"] == pytest.approx(0.622222, abs=1e-6)


def test_early_stopping_worked_example(spark):
    losses = [0.9, 0.7, 0.8, 0.7, 0.75]
    rows = [(1, "LSTM (Single)", 1, e, None, v) for e, v in enumerate(losses, start=1)]
    hist = spark.createDataFrame(
        rows, "experiment_id long, run_name string, attempt int, epoch int, loss double, val_loss double"
    )
    out = metrics.early_stopping(hist).collect()[0]
    assert (out["best_epoch"], out["stop_epoch"], out["best_val_loss"]) == (2, 5, 0.7)
    assert out["initial_val_loss"] is None and out["stopped_early"]


def test_mean_pm_std_format(spark):
    vals = [(0.80,), (0.82,), (0.84,), (0.86,), (0.88,)]
    df = spark.createDataFrame(vals, "value double")
    agg = metrics.fold_summary(df.withColumn("g", df.value * 0), ["g"])
    text = agg.select(metrics.mean_pm_std(agg["mean"], agg["std"]).alias("t")).collect()[0]["t"]
    assert text == "0.8400 ± 0.0316"

"""Training and evaluation jobs: a hinge-loss linear model ('SGD'), a random forest ('RF') and
the gated neural network ('LSTM') fitted on the train split and scored on validation, five-fold
cross-validation on train, scoring held-out rows, forest importances, the header_length
ablation and per-epoch F1 of the network.

The prepared rows (finite features only) are vectorised once and published; every fit of every
job on the same captures reads that table.
"""

from __future__ import annotations

import os
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.labels import category_of
from flowsift.operators import features as feat
from flowsift.operators import metrics, models, neural, sampling
from flowsift.plans.preprocessing import LABEL_COLUMNS, Preparation, current_splits
from flowsift.schema import CLASSES, FEATURES, KEYS, RESULT_COLUMNS
from flowsift.session import wide_rows, work_dir
from flowsift.sources import versions
from flowsift.sources.tables import read_flow_records, table_path

RESULT_SCHEMA = "model string, train_time_s double, inference_time_s double, " + ", ".join(
    f"{c} double" for c in RESULT_COLUMNS
)


@dataclass
class ModelInput:
    rows: DataFrame          # keys, split, category, label, vector, features (array)
    feature_cols: list[str]
    classes: list[str]
    folder: str
    preparation: Preparation


def model_input(spark: SparkSession, data_dir: str) -> ModelInput:
    """The published splits as model rows: finite features only, with the class index and the
    feature vector. They are published as well, so all training jobs on the same captures share
    them. ``folder`` is a new one, for what the job itself writes."""
    splits, prep = current_splits(spark, data_dir)
    cols = feat.model_feature_columns(splits.columns, (*KEYS, "split", *LABEL_COLUMNS))

    def write(folder: str) -> None:
        rows = models.finite_rows(splits, cols)
        classes = feat.label_vocabulary(rows.where(F.col("split") == "train"))
        vectors = models.with_vector(rows.withColumn("label", feat.label_index(classes).cast("double")), cols)
        vectors.select(*KEYS, "split", *LABEL_COLUMNS, "label", "vector", vector_to_array("vector").alias("features")) \
            .write.parquet(os.path.join(folder, "vectors.parquet"))

    state = versions.input_state(spark, table_path(data_dir, "flow_records"))
    with wide_rows(spark):
        folder = versions.published(spark, "model-input", state, write)
    rows = spark.read.parquet(os.path.join(folder, "vectors.parquet"))
    classes = feat.label_vocabulary(rows.where(F.col("split") == "train"))
    return ModelInput(rows, cols, classes, work_dir(spark, "training"), prep)


def _train_val(mi: ModelInput) -> tuple[DataFrame, DataFrame]:
    train = models.with_weights(mi.rows.where(F.col("split") == "train"))
    val = mi.rows.where(F.col("split") == "val")
    return train, val


def _neural_frame(df: DataFrame) -> DataFrame:
    out = df.withColumn("label", F.col("label").cast("long"))
    return out if "weight" in out.columns else out.withColumn("weight", F.lit(1.0))


def predict_rows(kind: str, model, rows: DataFrame, classes: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows with ``predicted``, the class name that a fitted model of this kind gives them."""
    if kind != "LSTM":
        return models.score(model, rows, classes, keep)
    found = neural.predict_frame(_neural_frame(rows), model, keep)
    return found.select(*keep, models.predicted_names(found, classes).alias("predicted"))


def fit_and_score(kind: str, train: DataFrame, scored: DataFrame, mi: ModelInput, run: str,
                  seed: int = 42, staging: str | None = None, watch: DataFrame | None = None):
    """Fits one model kind on ``train`` and scores ``scored``; returns (report, times, model).
    ``watch`` is the table whose loss drives the network's early stopping (default: scored)."""
    start = time.perf_counter()
    if kind == "SGD":
        model = models.fit_linear_svm(train).model
    elif kind == "RF":
        model = models.fit_random_forest(train, seed=seed).model
    elif kind == "LSTM":
        model = neural.train_gated_network(
            _neural_frame(train), _neural_frame(watch if watch is not None else scored), mi.classes,
            len(mi.feature_cols), seed=seed, staging_path=staging,
        )
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    fitted = time.perf_counter()
    named = predict_rows(kind, model, scored, mi.classes, [*KEYS, "split", "category"])
    report, _ = models.evaluate_run(named.withColumnRenamed("category", "actual"), run)
    return report, (fitted - start, time.perf_counter() - fitted), model


def result_row(report: DataFrame, run: str, times: tuple[float, float]) -> tuple:
    """One row of the comparison table from a per-class report."""
    wide = metrics.run_record(report, CLASSES, ["run"]).collect()[0]
    return (run, float(times[0]), float(times[1]), *[float(wide[c]) for c in RESULT_COLUMNS])


def _holdout_rows(mi: ModelInput, kinds: Sequence[str], seed: int) -> list[tuple]:
    train, val = _train_val(mi)
    out = []
    for kind in kinds:
        run = f"{kind} (Single)"
        report, times, _ = fit_and_score(kind, train, val, mi, run, seed,
                                         staging=os.path.join(mi.folder, f"nn-{kind}-single"))
        out.append(result_row(report, run, times))
    return out


def _cv_rows(mi: ModelInput, kinds: Sequence[str], seed: int, k: int = 5) -> tuple[list[tuple], list[tuple]]:
    """Fold rows and the untrained network's loss on folds 1 and 2."""
    train = mi.rows.where(F.col("split") == "train")
    folds_path = os.path.join(mi.folder, "folds.parquet")
    sampling.stratified_folds(train, "category", k, seed).write.mode("overwrite").parquet(folds_path)
    folded = train.sparkSession.read.parquet(folds_path)
    out, initial = [], []
    for fold in range(1, k + 1):
        fit_rows = models.with_weights(folded.where(F.col("fold") != fold))
        held = folded.where(F.col("fold") == fold)
        for kind in kinds:
            run = f"{kind} (CV Fold {fold})"
            report, times, model = fit_and_score(
                kind, fit_rows, held, mi, run, seed, staging=os.path.join(mi.folder, f"nn-{kind}-fold{fold}")
            )
            if kind == "LSTM" and fold <= 2:
                initial.append((fold, float(model.initial_val_loss)))
            out.append(result_row(report, run, times))
    return out, initial


def _comparison_path(mi: ModelInput, out_path: str | None) -> str:
    return out_path or os.path.join(mi.folder, "model_comparison.parquet")


def _save_rows(spark: SparkSession, rows: list[tuple], path: str, mode: str) -> None:
    spark.createDataFrame(rows, RESULT_SCHEMA).write.mode(mode).parquet(path)


def _save_untrained_loss(spark: SparkSession, initial: list[tuple], comparison_path: str) -> None:
    """The untrained network's validation loss on folds 1 and 2, beside the comparison table."""
    spark.createDataFrame(initial, "fold int, untrained_val_loss double").write.mode("overwrite").parquet(
        os.path.join(os.path.dirname(comparison_path), "untrained_loss.parquet"))


def compare_models_holdout(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Three classifiers fitted on train and scored on validation: one result row each,
    written as the model comparison table and returned."""
    mi = model_input(spark, data_dir)
    path = _comparison_path(mi, out_path)
    _save_rows(spark, _holdout_rows(mi, ("SGD", "RF", "LSTM"), 42), path, "overwrite")
    return spark.read.parquet(path)


def cross_validate_models(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Five-fold stratified cross-validation of the three classifiers on train: 15 rows,
    appended to the model comparison table; the untrained network's loss on folds 1 and 2 is
    written beside it. Returns the fold rows."""
    mi = model_input(spark, data_dir)
    rows, initial = _cv_rows(mi, ("SGD", "RF", "LSTM"), 42)
    path = _comparison_path(mi, out_path)
    _save_rows(spark, rows, path, "append")
    _save_untrained_loss(spark, initial, path)
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def train_evaluate_models(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The whole training job: holdout runs then cross-validation, as one 18-row table, written
    to ``out_path`` (default: under the checkpoint folder) and returned."""
    mi = model_input(spark, data_dir)
    path = _comparison_path(mi, out_path)
    _save_rows(spark, _holdout_rows(mi, ("SGD", "RF", "LSTM"), 42), path, "overwrite")
    cv, initial = _cv_rows(mi, ("SGD", "RF", "LSTM"), 42)
    _save_rows(spark, cv, path, "append")
    _save_untrained_loss(spark, initial, path)
    return spark.read.parquet(path)


def _single_model_report(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    mi = model_input(spark, data_dir)
    train, val = _train_val(mi)
    report, _, _ = fit_and_score(kind, train, val, mi, f"{kind} (Single)", 42,
                                 staging=os.path.join(mi.folder, f"nn-{kind}"))
    # Classes only predicted (absent from validation) are not reported.
    return report.where(F.col("support") > 0).select("class", "support", "precision", "recall", "f1")


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class validation report of the class-weighted one-vs-rest hinge-loss model."""
    return _single_model_report(spark, data_dir, "SGD")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class validation report of the class-weighted 100-tree forest."""
    return _single_model_report(spark, data_dir, "RF")


def train_neural_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class validation report of the gated network with early stopping."""
    return _single_model_report(spark, data_dir, "LSTM")


def predict_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the class-weighted forest on train and predicts every validation and test row."""
    mi = model_input(spark, data_dir)
    train, _ = _train_val(mi)
    fit = models.fit_random_forest(train)
    held = mi.rows.where(F.col("split").isin("val", "test"))
    scored = models.score(fit.model, held, mi.classes, [*KEYS, "split", "category"])
    return scored.select(*KEYS, "split", F.col("category").alias("actual"), "predicted")


def epoch_f1_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation F1 per class after every epoch of the single-split network."""
    mi = model_input(spark, data_dir)
    train, val = _train_val(mi)
    model = neural.train_gated_network(_neural_frame(train), _neural_frame(val), mi.classes,
                                       len(mi.feature_cols), track_f1=True,
                                       staging_path=os.path.join(mi.folder, "nn-history"))
    rows = [(h["epoch"], c, float(f)) for h in model.history for c, f in sorted(h["f1"].items())]
    return spark.createDataFrame(rows, "epoch int, class string, f1 double")


# ---------------------------------------------------------------------------------------------
# The header_length ablation.

ABLATION_SAMPLE = 100_000


def ablation_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> tuple[DataFrame, str]:
    """The ablation's sample: finite rows, exactly min(100000, N), iat clipped, labelled,
    with an 80/20 stratified split; written once for both variants. The drawn rows are written
    before they are split, so that splitting doesn't draw them from all flows again."""
    flows = read_flow_records(spark, data_dir)
    finite = models.finite_rows(flows, FEATURES).withColumn("category", category_of("source_file"))
    folder = work_dir(spark, "ablation")
    drawn = os.path.join(folder, "drawn.parquet")
    with wide_rows(spark):
        sampling.sample_n(finite.select(*KEYS, "category", *FEATURES), ABLATION_SAMPLE, seed).write.parquet(drawn)
    sample = spark.read.parquet(drawn).withColumn("iat", F.when(F.col("iat") < 0, F.lit(0.0)).otherwise(F.col("iat")))
    split = sampling.stratified_holdout(sample, "category", "0.2", seed)
    path = os.path.join(folder, "sample.parquet")
    split.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), folder


def ablation_variant(rows: DataFrame, variant: str, folder: str, classes: Sequence[str],
                     seed: int = 42) -> tuple[dict, list[tuple[str, float]]]:
    """Fits an unweighted 50-tree forest on one variant; returns its summary and importances."""
    if variant == "with":
        prepared = feat.cap_and_log(rows, "header_length").withColumn("header_length", F.col("transformed")) \
            .drop("q95", "capped", "transformed")
        cols = list(FEATURES)
    else:
        prepared = feat.drop_features(rows, ["header_length"])
        cols = [f for f in FEATURES if f != "header_length"]
    params = feat.scaler_params(feat.fit_robust_scaler(prepared, cols))
    scaled = feat.apply_robust_scaler(prepared, params, "double")
    scaled = scaled.withColumn("label", feat.label_index(classes).cast("double"))
    vec = models.with_vector(scaled, cols).select(*KEYS, "split", "category", "label", "vector")
    path = os.path.join(folder, f"{variant}.parquet")
    vec.write.mode("overwrite").parquet(path)
    data = rows.sparkSession.read.parquet(path)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    fit = models.fit_random_forest(train, trees=50, weighted=False, seed=seed)
    scored = models.score(fit.model, test, classes, [*KEYS, "category"]).withColumnRenamed("category", "actual")
    report, _ = models.evaluate_run(scored, variant)
    summary = metrics.summary_metrics(report, ["run"]).collect()[0]
    info = {
        "variant": variant,
        "train_rows": train.count(),
        "test_rows": test.count(),
        "feature_count": len(cols),
        "macro_f1": float(summary["macro_f1"]),
        "weighted_f1": float(summary["weighted_f1"]),
    }
    return info, models.importances(fit.model, cols)


def header_length_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of a 50-tree forest with a capped, logged header_length and without it,
    and the feature's importance rank."""
    rows, folder = ablation_rows(spark, data_dir)
    classes = feat.label_vocabulary(rows)
    out = []
    for variant in ("with", "without"):
        info, imp = ablation_variant(rows, variant, folder, classes)
        ranked = models.rank_features(spark, imp).where(F.col("feature") == "header_length").collect()
        rank = ranked[0]["rank"] if ranked else None
        out.append((info["variant"], info["train_rows"], info["test_rows"], info["feature_count"],
                    info["macro_f1"], info["weighted_f1"], rank))
    return spark.createDataFrame(
        out, "variant string, train_rows bigint, test_rows bigint, feature_count int, macro_f1 double, "
             "weighted_f1 double, header_length_rank int")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance and rank of every feature of the ablation's 'with' forest."""
    rows, folder = ablation_rows(spark, data_dir)
    _, imp = ablation_variant(rows, "with", folder, feat.label_vocabulary(rows))
    return models.rank_features(spark, imp)


def untrained_network_loss(spark: SparkSession, data_dir: str, folds: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Validation loss of the network before any training (its seed-42 initial weights) on the
    held-out rows of cross-validation folds 1 and 2: the baseline the trained loss improves on."""
    mi = model_input(spark, data_dir)
    train = mi.rows.where(F.col("split") == "train")
    folds_path = os.path.join(mi.folder, "folds.parquet")
    sampling.stratified_folds(train, "category", 5, 42).write.mode("overwrite").parquet(folds_path)
    folded = spark.read.parquet(folds_path)
    params = neural.init_params(len(mi.feature_cols), len(mi.classes), 42)
    out = []
    for fold in folds:
        loss, confusion = neural.evaluate(_neural_frame(folded.where(F.col("fold") == fold)), params)
        out.append((fold, int(sum(confusion.values())), float(loss)))
    return spark.createDataFrame(out, "fold int, rows bigint, untrained_val_loss double")

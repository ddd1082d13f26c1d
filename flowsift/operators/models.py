"""Classifier fitting and scoring on prepared rows: MLlib's one-vs-rest hinge-loss linear model
and a random forest, both optionally class-weighted, plus per-class evaluation.

Fitting runs on the executors; only fitted coefficients and trees reach the driver.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LinearSVC, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.operators import forest, metrics

FOREST_DEPTH = 20
FOREST_BINS = 128
SVM_ITERATIONS = 100
SVM_TOLERANCE = 1e-4
SVM_REGULARISATION = 1e-4


def finite_condition(features: Sequence[str]) -> Column:
    """True when every feature is present and finite (false, never null, otherwise)."""
    cond: Column = F.lit(True)
    for f in features:
        cond = cond & F.coalesce(~F.isnan(f) & (F.abs(F.col(f)) < float("inf")), F.lit(False))
    return cond


def finite_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows whose features are all present and finite."""
    return df.where(finite_condition(features))


def with_vector(df: DataFrame, features: Sequence[str], out: str = "vector") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def with_weights(df: DataFrame, label_col: str = "category", out: str = "weight") -> DataFrame:
    """Adds balanced class weights N / (K * n_class) computed on ``df`` itself."""
    per = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n_c"))
    tot = per.agg(F.sum("_n_c").alias("_n"), F.count(F.lit(1)).alias("_k"))
    weights = per.crossJoin(F.broadcast(tot)).select(
        label_col, (F.col("_n") / (F.col("_k") * F.col("_n_c"))).alias(out)
    )
    # One row per class: a fixed, small label set.
    return df.join(F.broadcast(weights), label_col)


@dataclass
class FitResult:
    model: object
    train_seconds: float


def fit_linear_svm(train: DataFrame, weighted: bool = True, max_iter: int = SVM_ITERATIONS,
                   reg: float = SVM_REGULARISATION, parallelism: int = 6) -> FitResult:
    """One-vs-rest linear separators with hinge loss and a small L2 penalty; the binary fits
    run concurrently."""
    svc = LinearSVC(featuresCol="vector", labelCol="label", maxIter=max_iter, regParam=reg,
                    standardization=False, tol=SVM_TOLERANCE)
    if weighted:
        svc = svc.setWeightCol("weight")
    ovr = OneVsRest(classifier=svc, featuresCol="vector", labelCol="label", parallelism=parallelism)
    if weighted:
        ovr = ovr.setWeightCol("weight")
    start = time.perf_counter()
    model = ovr.fit(train)
    return FitResult(model, time.perf_counter() - start)


def fit_random_forest(train: DataFrame, trees: int = 100, weighted: bool = True, seed: int = 42,
                      depth: int = FOREST_DEPTH, bins: int = FOREST_BINS) -> FitResult:
    """A random forest trying sqrt(feature count) features per split."""
    start = time.perf_counter()
    model = forest.fit_forest(train if weighted else train.withColumn("weight", F.lit(1.0)), trees, depth, bins, seed)
    return FitResult(model, time.perf_counter() - start)


def predicted_names(predictions: DataFrame, classes: Sequence[str], col: str = "prediction") -> Column:
    """Class name of a predicted index."""
    return F.get(F.array(*[F.lit(c) for c in classes]), F.col(col).cast("int"))


def score(model, rows: DataFrame, classes: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows with ``predicted``, the class name of the model's prediction."""
    out = model.transform(rows)
    return out.select(*keep, predicted_names(out, classes).alias("predicted"))


def evaluate_run(scored: DataFrame, run: str) -> tuple[DataFrame, float]:
    """Per-class report of a scored table (actual vs predicted) and the seconds it took."""
    start = time.perf_counter()
    confusion = metrics.confusion_counts(scored.withColumn("run", F.lit(run)), ["run"]).cache()
    confusion.count()
    elapsed = time.perf_counter() - start
    return metrics.classification_report(confusion, ["run"]), elapsed


def importances(model, features: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, impurity importance) of a fitted forest, normalised to sum 1."""
    values = model.featureImportances.toArray()
    return list(zip(features, (float(v) for v in values)))


def rank_features(spark, importances: list[tuple[str, float]]) -> DataFrame:
    """(feature, importance, rank): rank 1 is the most important; ties go to the feature name.
    One row per model feature, so the window holds a bounded table."""
    df = spark.createDataFrame(importances, "feature string, importance double")
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.select("feature", "importance", F.row_number().over(order).cast("int").alias("rank"))

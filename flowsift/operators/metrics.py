"""Classification metrics from logged predictions and saved run results.

Every metric is derived from the confusion counts of a run, (run, actual, predicted, rows),
which one aggregation over the prediction log produces; the per-class table, averages and
wide result rows are reshapes of those few rows, so no step holds a run's predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions.labels import base_model_of, fold_number_of
from flowsift.schema import CLASSES, RESULT_METRICS, SUMMARY_CLASS_ORDER, metric_column

RUN = ("experiment_id", "run_name")


def _ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_counts(predictions: DataFrame, run_cols: Sequence[str] = RUN) -> DataFrame:
    """(run..., actual, predicted, rows); a null prediction is its own group."""
    return predictions.groupBy(*run_cols, "actual", "predicted").agg(F.count(F.lit(1)).alias("rows"))


def per_class_counts(confusion: DataFrame, run_cols: Sequence[str] = RUN) -> DataFrame:
    """(run..., class, support, predicted_rows, tp) over the classes seen in actual or predicted."""
    actual_side = confusion.select(
        *run_cols,
        F.col("actual").alias("class"),
        F.col("rows").alias("support"),
        F.lit(0).cast("long").alias("predicted_rows"),
        F.when(F.col("predicted") == F.col("actual"), F.col("rows")).otherwise(0).alias("tp"),
    )
    predicted_side = confusion.where(F.col("predicted").isNotNull()).select(
        *run_cols,
        F.col("predicted").alias("class"),
        F.lit(0).cast("long").alias("support"),
        F.col("rows").alias("predicted_rows"),
        F.lit(0).cast("long").alias("tp"),
    )
    return actual_side.unionByName(predicted_side).groupBy(*run_cols, "class").agg(
        F.sum("support").alias("support"),
        F.sum("predicted_rows").alias("predicted_rows"),
        F.sum("tp").alias("tp"),
    )


def classification_report(confusion: DataFrame, run_cols: Sequence[str] = RUN) -> DataFrame:
    """(run..., class, support, precision, recall, f1); a zero denominator gives 0."""
    counts = per_class_counts(confusion, run_cols)
    p = _ratio(F.col("tp"), F.col("predicted_rows"))
    r = _ratio(F.col("tp"), F.col("support"))
    with_pr = counts.select(*run_cols, "class", "support", "tp", p.alias("precision"), r.alias("recall"))
    f1 = _ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return with_pr.select(*run_cols, "class", F.col("support").cast("long").alias("support"),
                          "precision", "recall", f1.alias("f1"), "tp")


def summary_metrics(report: DataFrame, run_cols: Sequence[str] = RUN) -> DataFrame:
    """Per run: rows, accuracy, macro and support-weighted precision, recall and F1."""
    total = F.sum("support")
    aggs = [total.cast("long").alias("rows"), _ratio(F.sum("tp"), total).alias("accuracy")]
    for m in ("precision", "recall", "f1"):
        aggs.append(F.avg(m).alias(f"macro_{m}"))
    for m in ("precision", "recall", "f1"):
        aggs.append(_ratio(F.sum(F.col(m) * F.col("support")), total).alias(f"weighted_{m}"))
    return report.groupBy(*run_cols).agg(*aggs)


def run_record(report: DataFrame, classes: Sequence[str] = CLASSES, run_cols: Sequence[str] = RUN) -> DataFrame:
    """One wide row per run: macro and weighted F1, then precision, recall and F1 per class
    (0 for a class absent from the run), in the saved comparison table's layout."""
    aggs = [
        F.avg("f1").alias("macro_f1"),
        _ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1"),
    ]
    for c in classes:
        for m in RESULT_METRICS:
            value = F.max(F.when(F.col("class") == c, F.col(m.lower())))
            aggs.append(F.coalesce(value, F.lit(0.0)).alias(metric_column(c, m)))
    return report.groupBy(*run_cols).agg(*aggs)


def class_position(actual: Column | str, classes: Sequence[str] = CLASSES) -> Column:
    """0-based position of a class name in the score vector order (null if unknown)."""
    col = F.col(actual) if isinstance(actual, str) else actual
    pos = F.array_position(F.array(*[F.lit(c) for c in classes]), col)
    return F.when(pos > 0, pos - 1)


def log_loss(predictions: DataFrame, classes: Sequence[str] = CLASSES, eps: float = 1e-7,
             run_cols: Sequence[str] = RUN) -> DataFrame:
    """Per run with scores: rows and the mean of -ln(p), p the renormalised, clipped
    probability of the true class."""
    scored = predictions.where(F.col("scores").isNotNull())
    total = F.aggregate("scores", F.lit(0.0), lambda acc, x: acc + x)
    p = F.get(F.col("scores"), class_position("actual", classes)) / total
    clipped = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return scored.groupBy(*run_cols).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(-F.log(clipped)).alias("log_loss")
    )


def argmax_class(scores: Column | str, classes: Sequence[str] = CLASSES) -> tuple[Column, Column]:
    """(index, class) of the largest score; the first one wins ties."""
    s = F.col(scores) if isinstance(scores, str) else scores
    idx = F.array_position(s, F.array_max(s)) - 1
    names = F.array(*[F.lit(c) for c in classes])
    return idx.cast("int"), F.get(names, idx.cast("int"))


def predictions_from_scores(predictions: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Per scored row: the argmax class index and name, and whether it equals the logged one."""
    idx, name = argmax_class("scores", classes)
    return predictions.where(F.col("scores").isNotNull()).select(
        *RUN, "file_id", "line_no",
        idx.alias("predicted_index"),
        name.alias("predicted_class"),
        F.coalesce(name == F.col("predicted"), F.lit(False)).alias("matches"),
    )


def per_class_metric_rows(results: DataFrame, classes: Sequence[str] = SUMMARY_CLASS_ORDER) -> DataFrame:
    """Saved result rows to (experiment_id, model, class, metric, value) rows."""
    parts = []
    for c in classes:
        for m in RESULT_METRICS:
            parts.append(f"'{c}', '{m}', `{metric_column(c, m)}`")
    expr = f"stack({len(parts)}, {', '.join(parts)}) as (class, metric, value)"
    return results.selectExpr("experiment_id", "model", expr)


def cv_runs(results: DataFrame) -> DataFrame:
    """Saved cross-validation runs: model names containing 'CV', with base model and fold."""
    return results.where(F.col("model").contains("CV")).withColumns(
        {"base_model": base_model_of("model"), "fold": fold_number_of("model")}
    )


def fold_summary(long: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Mean and sample standard deviation of ``value`` per group, with the number of folds."""
    return long.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("folds"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )


def mean_pm_std(mean: Column, std: Column) -> Column:
    """'m ± s' with four decimals each; a missing deviation prints as 'nan'."""
    return F.concat(
        F.format_number(mean, 4), F.lit(" ± "), F.coalesce(F.format_number(std, 4), F.lit("nan"))
    )


def early_stopping(history: DataFrame, patience: int = 3, max_epochs: int = 15) -> DataFrame:
    """Per run (last attempt only): the epoch early stopping restores and the stop epoch.

    An epoch improves when its val_loss is strictly below every earlier epoch's; training
    stops at the first epoch ending ``patience`` epochs in a row without improvement.
    Windows are per run, so each holds at most the run's logged epochs.
    """
    run = Window.partitionBy(*RUN)
    last = history.withColumn("_max_attempt", F.max("attempt").over(run)).where(
        F.col("attempt") == F.col("_max_attempt")
    )
    epochs = last.where(F.col("epoch") >= 1)
    ordered = run.orderBy("epoch")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    marked = epochs.withColumn("_prev_min", F.min("val_loss").over(so_far)).withColumn(
        "_improves", F.col("_prev_min").isNull() | (F.col("val_loss") < F.col("_prev_min"))
    ).withColumn("_rn", F.row_number().over(ordered))
    marked = marked.withColumn(
        "_since", F.col("_rn") - F.max(F.when(F.col("_improves"), F.col("_rn"))).over(upto)
    )
    stops = marked.groupBy(*RUN).agg(
        F.first("attempt").alias("attempt"),
        F.count(F.lit(1)).cast("int").alias("epochs_logged"),
        F.coalesce(F.min(F.when(F.col("_since") >= patience, F.col("epoch"))), F.max("epoch")).alias("stop_epoch"),
    )
    best = marked.join(stops.select(*RUN, "stop_epoch"), list(RUN)).where(
        F.col("_improves") & (F.col("epoch") <= F.col("stop_epoch"))
    ).groupBy(*RUN).agg(F.max_by(F.struct("epoch", "val_loss"), "epoch").alias("_best"))
    initial = last.where(F.col("epoch") == 0).groupBy(*RUN).agg(F.first("val_loss").alias("initial_val_loss"))
    return (
        stops.join(best, list(RUN))
        .join(initial, list(RUN), "left")
        .select(
            *RUN,
            F.col("attempt").cast("int").alias("attempt"),
            "epochs_logged",
            F.col("_best.epoch").cast("int").alias("best_epoch"),
            F.col("_best.val_loss").alias("best_val_loss"),
            F.col("stop_epoch").cast("int").alias("stop_epoch"),
            "initial_val_loss",
            (F.col("stop_epoch") < max_epochs).alias("stopped_early"),
        )
    )

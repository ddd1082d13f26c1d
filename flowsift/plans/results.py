"""Evaluation jobs over the scoring log, the saved run results and the epoch log:
confusion counts, per-class reports, summaries, wide result rows, log loss, argmax checks,
fold summaries, run completeness and early-stopping epochs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.operators import metrics
from flowsift.plans.sql_fragments import q
from flowsift.schema import CLASSES, MODEL_NAMES, RESULT_METRICS, SUMMARY_CLASS_ORDER, metric_column
from flowsift.sources.tables import read_predictions, read_run_results, read_table, read_training_history


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(metrics.confusion_counts(read_predictions(spark, data_dir)))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (run, actual, predicted) of the deduplicated scoring log."""
    return metrics.confusion_counts(read_predictions(spark, data_dir)).select(
        "experiment_id", "run_name", "actual", "predicted", "rows"
    )


_PRED_DEDUP = """p AS (SELECT DISTINCT ON (experiment_id, run_name, file_id, line_no) * FROM predictions)"""

CONFUSION_COUNTS_SQL = f"""
WITH {_PRED_DEDUP}
SELECT experiment_id, run_name, actual, predicted, count(*) AS {q('rows')}
FROM p GROUP BY ALL
"""

_REPORT_CTES = f"""{_PRED_DEDUP},
classes AS (SELECT experiment_id, run_name, actual AS class FROM p
            UNION SELECT experiment_id, run_name, predicted FROM p WHERE predicted IS NOT NULL),
c AS (SELECT k.experiment_id, k.run_name, k.class,
             count(*) FILTER (WHERE p.actual = k.class) AS support,
             count(*) FILTER (WHERE p.predicted = k.class) AS predicted_rows,
             count(*) FILTER (WHERE p.actual = k.class AND p.predicted = k.class) AS tp
      FROM classes k JOIN p ON p.experiment_id = k.experiment_id AND p.run_name = k.run_name
      GROUP BY ALL),
pr AS (SELECT *, CASE WHEN predicted_rows = 0 THEN 0.0 ELSE tp / predicted_rows END AS precision,
              CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM c),
r AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr)"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and class: support, precision, recall and F1 (0 on a zero denominator)."""
    return _report(spark, data_dir).select(
        "experiment_id", "run_name", "class", "support", "precision", "recall", "f1"
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH {_REPORT_CTES}
SELECT experiment_id, run_name, class, support, precision, recall, f1 FROM r
"""


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, accuracy, macro and support-weighted precision, recall and F1."""
    return metrics.summary_metrics(_report(spark, data_dir))


SUMMARY_METRICS_SQL = f"""
WITH {_REPORT_CTES}
SELECT experiment_id, run_name, CAST(sum(support) AS BIGINT) AS {q('rows')}, sum(tp) / sum(support) AS accuracy,
       avg(precision) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1,
       sum(precision * support) / sum(support) AS weighted_precision,
       sum(recall * support) / sum(support) AS weighted_recall,
       sum(f1 * support) / sum(support) AS weighted_f1
FROM r GROUP BY experiment_id, run_name
"""


def run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide result row per logged run, computed from its predictions (no timings)."""
    wide = metrics.run_record(_report(spark, data_dir))
    return wide.withColumnRenamed("run_name", "model")


_WIDE_COLS = ",\n       ".join(
    f"coalesce(max(CASE WHEN class = '{c}' THEN {m.lower()} END), 0.0) AS {metric_column(c, m)}"
    for c in CLASSES for m in RESULT_METRICS
)

RUN_RECORD_SQL = f"""
WITH {_REPORT_CTES}
SELECT experiment_id, run_name AS model, avg(f1) AS macro_f1, sum(f1 * support) / sum(support) AS weighted_f1,
       {_WIDE_COLS}
FROM r GROUP BY experiment_id, run_name
"""


def prediction_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run that kept probabilities: rows and mean cross-entropy of the true class."""
    return metrics.log_loss(read_predictions(spark, data_dir))


_CLASS_LIST_SQL = "[" + ", ".join(f"'{c}'" for c in CLASSES) + "]"

PREDICTION_LOG_LOSS_SQL = f"""
WITH {_PRED_DEDUP},
s AS (SELECT experiment_id, run_name,
             scores[list_position({_CLASS_LIST_SQL}, actual)] / list_sum(scores) AS p
      FROM p WHERE scores IS NOT NULL)
SELECT experiment_id, run_name, count(*) AS {q('rows')},
       avg(-ln(least(greatest(p, 1e-7), 1 - 1e-7))) AS log_loss
FROM s GROUP BY experiment_id, run_name
"""


def prediction_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored row: argmax class index and name, and whether it equals the logged one."""
    return metrics.predictions_from_scores(read_predictions(spark, data_dir))


PREDICTION_FROM_SCORES_SQL = f"""
WITH {_PRED_DEDUP},
s AS (SELECT experiment_id, run_name, file_id, line_no, predicted,
             CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS idx
      FROM p WHERE scores IS NOT NULL)
SELECT experiment_id, run_name, file_id, line_no, idx AS predicted_index,
       {_CLASS_LIST_SQL}[idx + 1] AS predicted_class,
       coalesce({_CLASS_LIST_SQL}[idx + 1] = predicted, false) AS matches
FROM s
"""


def _cv_long(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = metrics.cv_runs(read_run_results(spark, data_dir))
    return metrics.per_class_metric_rows(runs.withColumn("model", F.col("base_model")))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation across folds of every saved per-class metric."""
    return metrics.fold_summary(_cv_long(spark, data_dir), ["experiment_id", "model", "class", "metric"])


_RR_DEDUP = "rr AS (SELECT DISTINCT ON (experiment_id, model) * FROM run_results)"
_CV_LONG_SQL = " UNION ALL ".join(
    f"SELECT experiment_id, split_part(model, ' (', 1) AS model, '{c}' AS class, '{m}' AS metric, "
    f"{metric_column(c, m)} AS value FROM rr WHERE contains(model, 'CV')"
    for c in SUMMARY_CLASS_ORDER for m in RESULT_METRICS
)

CV_SUMMARY_SQL = f"""
WITH {_RR_DEDUP}, l AS ({_CV_LONG_SQL})
SELECT experiment_id, model, class, metric, count(*) AS folds, avg(value) AS mean, stddev_samp(value) AS std
FROM l GROUP BY ALL
"""


def select_cv_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved cross-validation runs with base model name, fold number and macro F1."""
    return metrics.cv_runs(read_run_results(spark, data_dir)).select(
        "experiment_id", "model", "base_model", "fold", "macro_f1"
    )


SELECT_CV_RUNS_SQL = f"""
WITH {_RR_DEDUP}
SELECT experiment_id, model, split_part(model, ' (', 1) AS base_model,
       CAST(nullif(regexp_extract(model, 'Fold ([0-9]+)', 1), '') AS INTEGER) AS fold, macro_f1
FROM rr WHERE contains(model, 'CV')
"""


def aggregate_cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, model and class: 'mean ± std' of precision, recall and F1 over folds."""
    summary = cv_summary(spark, data_dir).where(F.col("model").isin(*MODEL_NAMES))
    wide = summary.groupBy("experiment_id", "model", "class").agg(
        *[F.max(F.when(F.col("metric") == m, metrics.mean_pm_std(F.col("mean"), F.col("std")))).alias(m.lower())
          for m in RESULT_METRICS]
    )
    return wide.select("experiment_id", "model", "class", "precision", "recall", "f1")


def _pm_sql(m: str) -> str:
    return (f"max(CASE WHEN metric = '{m}' THEN printf('%.4f', mean) || ' ± ' || "
            f"coalesce(printf('%.4f', std), 'nan') END) AS {m.lower()}")


AGGREGATE_CV_RESULTS_SQL = f"""
WITH s AS ({CV_SUMMARY_SQL})
SELECT experiment_id, model, class, {", ".join(_pm_sql(m) for m in RESULT_METRICS)}
FROM s WHERE model IN ({", ".join(f"'{m}'" for m in MODEL_NAMES)})
GROUP BY experiment_id, model, class
"""


def cv_summary_report(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The fold summary job's outputs: the long table and the formatted summary table."""
    return {"long": cv_summary(spark, data_dir), "summary": aggregate_cv_results(spark, data_dir)}


def cv_summary_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold summaries computed from the logged fold predictions instead of saved results."""
    preds = read_predictions(spark, data_dir).where(F.col("run_name").contains("CV"))
    report = metrics.classification_report(metrics.confusion_counts(preds))
    long = report.select(
        "experiment_id",
        F.substring_index("run_name", " (", 1).alias("model"),
        "class",
        F.expr("stack(3, 'Precision', precision, 'Recall', recall, 'F1', f1) as (metric, value)"),
    )
    return metrics.fold_summary(long, ["experiment_id", "model", "class", "metric"])


CV_SUMMARY_FROM_PREDICTIONS_SQL = f"""
WITH {_REPORT_CTES},
l AS (SELECT experiment_id, split_part(run_name, ' (', 1) AS model, class, 'Precision' AS metric, precision AS value
      FROM r WHERE contains(run_name, 'CV')
      UNION ALL SELECT experiment_id, split_part(run_name, ' (', 1), class, 'Recall', recall
      FROM r WHERE contains(run_name, 'CV')
      UNION ALL SELECT experiment_id, split_part(run_name, ' (', 1), class, 'F1', f1
      FROM r WHERE contains(run_name, 'CV'))
SELECT experiment_id, model, class, metric, count(*) AS folds, avg(value) AS mean, stddev_samp(value) AS std
FROM l GROUP BY ALL
"""


def cv_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and model: one single run, all five folds and no repeated names."""
    results = read_table(spark, data_dir, "run_results").distinct()
    named = results.select(
        "experiment_id",
        "model",
        F.substring_index("model", " (", 1).alias("base"),
    )
    fold_no = F.regexp_extract("model", r"^(.*) \(CV Fold ([0-9]+)\)$", 2)
    fold_base = F.regexp_extract("model", r"^(.*) \(CV Fold ([0-9]+)\)$", 1)
    per_name = named.groupBy("experiment_id", "model", "base").agg(F.count(F.lit(1)).alias("copies"))
    grouped = per_name.groupBy("experiment_id", F.col("base").alias("model")).agg(
        F.sum(F.when(F.col("model") == F.concat(F.col("base"), F.lit(" (Single)")), F.col("copies")).otherwise(0))
        .cast("long").alias("single_runs"),
        F.array_sort(F.array_distinct(F.collect_list(
            F.when((fold_no != "") & (fold_base == F.col("base")), fold_no.cast("int"))
        ))).alias("folds"),
        F.count_if(F.col("copies") > 1).alias("repeated_names"),
    )
    missing = F.array_except(F.sequence(F.lit(1), F.lit(5)), F.col("folds"))
    return grouped.select(
        "experiment_id", "model", "single_runs", "folds",
        missing.alias("missing_folds"), "repeated_names",
        ((F.col("single_runs") == 1) & (F.size(missing) == 0) & (F.col("repeated_names") == 0)).alias("complete"),
    )


CV_RUN_COMPLETENESS_SQL = """
WITH rr AS (SELECT DISTINCT * FROM run_results),
n AS (SELECT experiment_id, model, split_part(model, ' (', 1) AS base, count(*) AS copies FROM rr GROUP BY ALL),
g AS (SELECT experiment_id, base AS model,
             CAST(coalesce(sum(copies) FILTER (WHERE model = base || ' (Single)'), 0) AS BIGINT) AS single_runs,
             coalesce(list_sort(list_distinct(list(TRY_CAST(regexp_extract(model, '^(.*) \\(CV Fold ([0-9]+)\\)$', 2) AS INTEGER))
               FILTER (WHERE regexp_matches(model, '^(.*) \\(CV Fold ([0-9]+)\\)$')
                       AND regexp_extract(model, '^(.*) \\(CV Fold ([0-9]+)\\)$', 1) = base))),
               CAST([] AS INTEGER[])) AS folds,
             count(*) FILTER (WHERE copies > 1) AS repeated_names
      FROM n GROUP BY experiment_id, base)
SELECT experiment_id, model, single_runs, folds,
       list_filter([1, 2, 3, 4, 5], lambda x: NOT list_contains(folds, x)) AS missing_folds,
       repeated_names,
       single_runs = 1 AND len(list_filter([1, 2, 3, 4, 5], lambda x: NOT list_contains(folds, x))) = 0
         AND repeated_names = 0 AS complete
FROM g
"""


def early_stopping_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neural run (last attempt): restored best epoch, its loss, the stop epoch and the
    untrained network's loss."""
    return metrics.early_stopping(read_training_history(spark, data_dir))


EARLY_STOPPING_EPOCH_SQL = """
WITH h AS (SELECT DISTINCT ON (experiment_id, run_name, attempt, epoch) * FROM training_history),
la AS (SELECT * FROM h WHERE attempt = (SELECT max(attempt) FROM h h2
                                        WHERE h2.experiment_id = h.experiment_id AND h2.run_name = h.run_name)),
e AS (SELECT *, row_number() OVER w AS rn,
             coalesce(val_loss < min(val_loss) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improves
      FROM la WHERE epoch >= 1
      WINDOW w AS (PARTITION BY experiment_id, run_name ORDER BY epoch)),
s AS (SELECT *, rn - max(CASE WHEN improves THEN rn END) OVER (PARTITION BY experiment_id, run_name ORDER BY epoch
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS since FROM e),
stop AS (SELECT experiment_id, run_name, any_value(attempt) AS attempt, CAST(count(*) AS INTEGER) AS epochs_logged,
                coalesce(min(epoch) FILTER (WHERE since >= 3), max(epoch)) AS stop_epoch
         FROM s GROUP BY experiment_id, run_name),
best AS (SELECT s.experiment_id, s.run_name, arg_max(s.epoch, s.epoch) AS best_epoch, arg_max(s.val_loss, s.epoch) AS best_val_loss
         FROM s JOIN stop ON s.experiment_id = stop.experiment_id AND s.run_name = stop.run_name
         WHERE s.improves AND s.epoch <= stop.stop_epoch GROUP BY ALL),
init AS (SELECT experiment_id, run_name, any_value(val_loss) AS initial_val_loss FROM la WHERE epoch = 0 GROUP BY ALL)
SELECT stop.experiment_id, stop.run_name, CAST(stop.attempt AS INTEGER) AS attempt, stop.epochs_logged,
       CAST(best.best_epoch AS INTEGER) AS best_epoch, best.best_val_loss, CAST(stop.stop_epoch AS INTEGER) AS stop_epoch,
       init.initial_val_loss, stop.stop_epoch < 15 AS stopped_early
FROM stop JOIN best ON stop.experiment_id = best.experiment_id AND stop.run_name = best.run_name
LEFT JOIN init ON stop.experiment_id = init.experiment_id AND stop.run_name = init.run_name
"""

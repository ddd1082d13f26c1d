"""Preprocessing jobs: cleaning, scaling, encoding, sampling, splitting, writing the splits and
auditing them.

``preprocess_splits`` is the end-to-end preparation job: label, drop header_length, clip iat,
round the protocol into a code, one-hot the codes, downcast, robust-scale (fitted on all rows
by default, or on train only), split 70/15/15 stratified by category and publish one Parquet
table partitioned by split. The audits and the training jobs read the published version.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.labels import attack_type_of, category_of
from flowsift.operators import features as feat
from flowsift.operators import sampling
from flowsift.operators.quantiles import approx_percentiles
from flowsift.operators.reshape import unpivot_features
from flowsift.plans.identity import with_row_ids
from flowsift.plans.sql_fragments import FLOWS_CTE, category_sql, q
from flowsift.schema import CLEAN_FEATURES, CLIPPED_FEATURE, INDICATOR_PREFIX, KEYS, PROTOCOL_FEATURE
from flowsift.session import wide_rows
from flowsift.sources import versions
from flowsift.sources.sinks import write_table
from flowsift.sources.tables import read_flow_records, table_path

LABEL_COLUMNS = ("category", "attack_type")


def clean_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows ready for modelling: protocol code, iat clipped at 0, the 43 other features as float."""
    return feat.clean_flow_features(read_flow_records(spark, data_dir))


def _clean_sql_expr(f: str) -> str:
    x = f"CASE WHEN {q(f)} < 0 THEN 0.0 ELSE {q(f)} END" if f == CLIPPED_FEATURE else q(f)
    return f"CAST({x} AS FLOAT) AS {q(f)}"


CLEAN_FLOW_FEATURES_SQL = f"""
WITH {FLOWS_CTE}
SELECT file_id, line_no, source_file, CAST(round_even({q(PROTOCOL_FEATURE)}, 0) AS BIGINT) AS protocol_code,
       {", ".join(_clean_sql_expr(f) for f in CLEAN_FEATURES)}
FROM flows
"""


def cap_log_header_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """header_length capped at its own 95th percentile, then ln(1 + x), per row."""
    flows = read_flow_records(spark, data_dir).select(*KEYS, "header_length")
    return feat.cap_and_log(flows, "header_length").select(
        *KEYS, "header_length", "q95", "capped", "transformed"
    )


CAP_LOG_HEADER_LENGTH_SQL = f"""
WITH {FLOWS_CTE},
p AS (SELECT quantile_cont(header_length, 0.95) AS q95 FROM flows WHERE header_length IS NOT NULL),
c AS (SELECT file_id, line_no, header_length, q95,
             CASE WHEN header_length > q95 THEN q95 ELSE header_length END AS capped FROM flows, p)
SELECT file_id, line_no, header_length, q95, capped, CASE WHEN capped > -1 THEN ln(1 + capped) END AS transformed
FROM c
"""


def robust_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned feature: median, quartiles and scale (IQR, or 1 when it is 0), exactly."""
    clean = feat.clean_flow_features(read_flow_records(spark, data_dir))
    return feat.fit_robust_scaler(clean, CLEAN_FEATURES)


def _robust_sql() -> str:
    parts = []
    for f in CLEAN_FEATURES:
        x = f"CAST(CAST({'CASE WHEN ' + q(f) + ' < 0 THEN 0.0 ELSE ' + q(f) + ' END' if f == CLIPPED_FEATURE else q(f)} AS FLOAT) AS DOUBLE)"
        parts.append(f"SELECT '{f}' AS feature, {x} AS value FROM flows")
    return " UNION ALL ".join(parts)


ROBUST_SCALE_FEATURES_SQL = f"""
WITH {FLOWS_CTE},
long AS ({_robust_sql()}),
p AS (SELECT feature, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.25) AS q25,
             quantile_cont(value, 0.75) AS q75 FROM long WHERE value IS NOT NULL GROUP BY feature)
SELECT feature, median, q25, q75, CASE WHEN q75 - q25 = 0 THEN 1.0 ELSE q75 - q25 END AS scale FROM p
"""


def approx_robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scaling fitted from approximate quartiles (rank error n / 10000), one pass."""
    clean = feat.clean_flow_features(read_flow_records(spark, data_dir))
    long = unpivot_features(clean, [], CLEAN_FEATURES)
    pct = approx_percentiles(long, ["feature"], "value", (0.5, 0.25, 0.75), ("median", "q25", "q75"))
    # A feature without any value keeps its row, with null statistics.
    pct = spark.createDataFrame([(f,) for f in CLEAN_FEATURES], "feature string").join(pct, "feature", "left")
    iqr = F.col("q75") - F.col("q25")
    return pct.select("feature", "median", "q25", "q75", F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("scale"))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category to class index (sorted name order) and one-hot target vector."""
    cats = read_flow_records(spark, data_dir).select(category_of("source_file").alias("category"))
    return feat.encode_labels(spark, feat.label_vocabulary(cats))


ENCODE_LABELS_SQL = f"""
WITH c AS (SELECT DISTINCT {category_sql()} AS category FROM flow_records),
k AS (SELECT count(*) AS k FROM c),
i AS (SELECT category, CAST(row_number() OVER (ORDER BY category COLLATE "binary") - 1 AS INTEGER) AS label_index FROM c)
SELECT category, label_index,
       list_transform(range(0, k), lambda j: CAST(CASE WHEN j = label_index THEN 1.0 ELSE 0.0 END AS FLOAT)) AS one_hot
FROM i, k
"""


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_flow_records(spark, data_dir).select(
        *KEYS, category_of("source_file").alias("category")
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A simple random sample of exactly min(100000, N) rows (seed 42). Rows are drawn by ids of
    their own, so that copies of a line are drawn independently."""
    rows = with_row_ids(read_flow_records(spark, data_dir)).select(*KEYS, category_of("source_file").alias("category"), "row_id")
    return sampling.sample_n(rows, 100_000, keys=["row_id"]).drop("row_id")


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly min(10000, N) rows in category proportion (seed 42)."""
    return sampling.stratified_sample(_labelled(spark, data_dir), "category", 10_000)


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """An 80/20 train/test split, exact per category (seed 42)."""
    return sampling.stratified_holdout(_labelled(spark, data_dir), "category", "0.2")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 70/15/15 train/val/test split, exact per category (seed 42)."""
    return sampling.stratified_split(_labelled(spark, data_dir), "category")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds numbered 1 to 5 that keep category proportions (seed 42)."""
    return sampling.stratified_folds(_labelled(spark, data_dir), "category")


def _largest_remainder_sql(counts: str, keep: str, out: str) -> str:
    """SQL: ``out`` rows per class for a part of ``keep`` rows, given a CTE ``counts``
    (category, n, total) - floors plus one for the largest remainders, ties by name."""
    return f"""
  SELECT category, n, fl + CASE WHEN rk <= extra THEN 1 ELSE 0 END AS {out}
  FROM (SELECT *, row_number() OVER (ORDER BY rem DESC, category) AS rk,
               k - sum(fl) OVER () AS extra
        FROM (SELECT category, n, {keep} AS k, ({keep} * n) // total AS fl, ({keep} * n) % total AS rem
              FROM {counts}))"""


_SPLIT_SIZES_CTES = f"""
cat AS (SELECT {category_sql()} AS category FROM flow_records),
c AS (SELECT category, count(*) AS n, sum(count(*)) OVER () AS total FROM cat GROUP BY category),
tr AS ({_largest_remainder_sql("c", "(total - (3 * total + 9) // 10)", "train_rows")}),
h AS (SELECT category, n - train_rows AS n, sum(n - train_rows) OVER () AS total FROM tr),
va AS ({_largest_remainder_sql("h", "(total - (total + 1) // 2)", "val_rows")}),
sizes AS (SELECT tr.category, tr.train_rows, va.val_rows, va.n - va.val_rows AS test_rows
          FROM tr JOIN va ON tr.category = va.category)"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights N / (K * rows) over the train part of the 70/15/15 split."""
    train = stratified_split(spark, data_dir).where(F.col("split") == "train")
    return feat.class_weights(train, "category")


CLASS_WEIGHTS_SQL = f"""
WITH {_SPLIT_SIZES_CTES},
present AS (SELECT category, train_rows FROM sizes WHERE train_rows > 0)
SELECT category, CAST(train_rows AS BIGINT) AS {q("rows")},
       sum(train_rows) OVER () / (count(*) OVER () * train_rows) AS weight
FROM present
"""


# ---------------------------------------------------------------------------------------------
# The preparation job and the audits of what it writes.


@dataclass
class Preparation:
    """What preparation fitted: the protocol codes and per-feature (median, scale)."""
    codes: list[int]
    scaling: dict[str, tuple[float, float]]


def label_flows(flows: DataFrame) -> DataFrame:
    """Flow rows with category and attack type after the keys."""
    return flows.select(
        *KEYS, "source_file",
        category_of("source_file").alias("category"),
        attack_type_of("source_file").alias("attack_type"),
        *[c for c in flows.columns if c not in (*KEYS, "source_file", "category", "attack_type")],
    )


def fit_preparation(clean: DataFrame) -> Preparation:
    """Fits the code list and the robust scaling on cleaned rows (two small aggregates)."""
    return Preparation(feat.protocol_vocabulary(clean),
                       feat.scaler_params(feat.fit_robust_scaler(clean, CLEAN_FEATURES)))


def apply_preparation(clean: DataFrame, prep: Preparation, keep=(*KEYS, "split", *LABEL_COLUMNS)) -> DataFrame:
    """Scales the cleaned features and one-hot encodes the code with fitted parameters."""
    encoded = feat.one_hot(feat.apply_robust_scaler(clean, prep.scaling), prep.codes)
    indicators = [feat.indicator_name(c) for c in prep.codes]
    return encoded.select(*[c for c in keep if c in encoded.columns], *CLEAN_FEATURES, *indicators)


def prepare_features(flows: DataFrame, fit_on: str = "all", seed: int = 42) -> tuple[DataFrame, Preparation]:
    """Labelled flow rows to model-ready rows with a split column (lazily), and the fit.

    ``fit_on='all'`` (the default) fits scaling and the code list on every row, so all splits
    share one scale; ``'train'`` fits them on the train split only, so held-out rows do not
    influence them.
    """
    clean = feat.clean_flow_features(label_flows(flows), keep=(*KEYS, *LABEL_COLUMNS))
    split = sampling.stratified_split(clean, "category", seed)
    # Fitting on all rows needs no split, so the fit reads the cleaned rows directly.
    prep = fit_preparation(clean if fit_on == "all" else split.where(F.col("split") == "train"))
    return apply_preparation(split, prep), prep


def write_splits(prepared: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes the prepared rows as one table partitioned by split (Parquet, or headed CSV)."""
    write_table(prepared, path, fmt, partition_by=("split",))


def read_splits(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads written splits back in table order: keys, split, labels, features, indicators."""
    if fmt == "csv":
        df = spark.read.option("header", "true").option("inferSchema", "true").csv(path)
    else:
        df = spark.read.parquet(path)
    indicators = sorted((c for c in df.columns if c.startswith(INDICATOR_PREFIX)),
                        key=lambda c: int(c[len(INDICATOR_PREFIX):]))
    return df.select(*KEYS, "split", *LABEL_COLUMNS, *CLEAN_FEATURES, *indicators)


def save_preparation(spark: SparkSession, prep: Preparation, path: str) -> None:
    """Writes the fitted codes and scaling as one small table."""
    rows = [(None, None, None, code) for code in prep.codes] + [(f, m, s, None) for f, (m, s) in prep.scaling.items()]
    write_table(spark.createDataFrame(rows, "feature string, median double, scale double, code bigint").coalesce(1), path)


def load_preparation(spark: SparkSession, path: str) -> Preparation:
    """Reads back what save_preparation wrote: a row per feature and protocol code."""
    rows = spark.read.parquet(path).collect()
    return Preparation(sorted(r["code"] for r in rows if r["feature"] is None),
                       {r["feature"]: (r["median"], r["scale"]) for r in rows if r["feature"] is not None})


def _splits_input(spark: SparkSession, data_dir: str) -> str:
    return versions.input_state(spark, table_path(data_dir, "flow_records"))


def publish_splits(spark: SparkSession, data_dir: str, fit_on: str = "all") -> str:
    """Runs the preparation job and publishes its tables for later jobs: one partition each for
    train, val and test, and what was fitted. Returns their folder."""
    def write(folder: str) -> None:
        prepared, prep = prepare_features(read_flow_records(spark, data_dir), fit_on)
        with wide_rows(spark):
            write_splits(prepared, os.path.join(folder, "splits.parquet"))
        save_preparation(spark, prep, os.path.join(folder, "preparation.parquet"))

    return versions.publish(spark, f"splits-{fit_on}", _splits_input(spark, data_dir), write)


def current_splits(spark: SparkSession, data_dir: str, fit_on: str = "all") -> tuple[DataFrame, Preparation]:
    """The published splits of the captures as they are now, and what was fitted for them. The
    preparation only runs if nobody has published it yet."""
    folder = versions.current_version(spark, f"splits-{fit_on}", _splits_input(spark, data_dir)) or publish_splits(spark, data_dir, fit_on)
    return read_splits(spark, os.path.join(folder, "splits.parquet")), load_preparation(spark, os.path.join(folder, "preparation.parquet"))


def with_protocol_code(splits: DataFrame) -> DataFrame:
    """Splits with the protocol code in place of its indicators; null where all of them are 0."""
    indicators = [c for c in splits.columns if c.startswith(INDICATOR_PREFIX)]
    codes = [F.when(F.col(c) == 1, F.lit(int(c[len(INDICATOR_PREFIX):]))) for c in indicators]
    code = F.coalesce(*codes, F.lit(None)).cast("long").alias("protocol_code")
    return splits.select(*KEYS, "split", *LABEL_COLUMNS, code, *CLEAN_FEATURES)


def preprocess_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the preparation job, publishes the train, val and test tables that later jobs read,
    and returns their rows with the protocol as one code."""
    return with_protocol_code(read_splits(spark, os.path.join(publish_splits(spark, data_dir), "splits.parquet")))


def sizes_of_splits(splits: DataFrame) -> DataFrame:
    """Rows and column count of each split and of all of them together."""
    n_cols = len(splits.columns)
    per = splits.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    total = per.agg(F.lit("all").alias("split"), F.sum("rows").alias("rows"))
    return per.unionByName(total).select("split", "rows", F.lit(n_cols).alias("columns"))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and column count of each written split and of all of them together."""
    return sizes_of_splits(current_splits(spark, data_dir)[0])


def split_column_check(train: DataFrame) -> DataFrame:
    """Kind and position of every column of a split, with the sorted distinct values of each
    protocol indicator (one aggregate over the split)."""
    spark = train.sparkSession
    indicators = [c for c in train.columns if c.startswith(INDICATOR_PREFIX)]
    if indicators:
        values = train.agg(*[F.array_sort(F.collect_set(F.col(c).cast("int"))).alias(c) for c in indicators])
        expr = ", ".join(f"'{c}', `{c}`" for c in indicators)
        distinct = values.selectExpr(f"stack({len(indicators)}, {expr}) as (column, distinct_values)")
    else:
        distinct = spark.createDataFrame([], "column string, distinct_values array<int>")

    def kind(c: str) -> str:
        if c in KEYS:
            return "key"
        if c in LABEL_COLUMNS:
            return "label"
        if c == "split":
            return "split"
        return "indicator" if c.startswith(INDICATOR_PREFIX) else "scaled"

    cols = spark.createDataFrame(
        [(c, i, kind(c)) for i, c in enumerate(train.columns, start=1)], "column string, position int, kind string"
    )
    return cols.join(F.broadcast(distinct), "column", "left").select("column", "position", "kind", "distinct_values")


SPLIT_SIZES_SQL = f"""
WITH {_SPLIT_SIZES_CTES},
codes AS (SELECT count(DISTINCT CAST(round_even(p, 0) AS BIGINT)) AS k
          FROM (SELECT CASE WHEN lower(CAST(protocol_type AS VARCHAR)) IN ('nan', '-nan') THEN NULL
                            ELSE protocol_type END AS p FROM flow_records) WHERE p IS NOT NULL),
per AS (SELECT 'train' AS split, sum(train_rows) AS n FROM sizes
        UNION ALL SELECT 'val', sum(val_rows) FROM sizes
        UNION ALL SELECT 'test', sum(test_rows) FROM sizes),
alls AS (SELECT split, n FROM per UNION ALL SELECT 'all', sum(n) FROM per)
SELECT split, CAST(n AS BIGINT) AS {q("rows")}, CAST({5 + len(CLEAN_FEATURES)} + k AS INTEGER) AS columns
FROM alls, codes WHERE n > 0 OR split = 'all'
"""


def split_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column check of the written train split: the dropped feature is gone and every protocol
    indicator holds only 0 and 1, unscaled."""
    return split_column_check(current_splits(spark, data_dir)[0].where(F.col("split") == "train"))


def label_shares(splits: DataFrame) -> DataFrame:
    """Rows and percentage (2 decimals) of each category and attack type within each split."""
    per = splits.groupBy("split", "category", "attack_type").agg(F.count(F.lit(1)).alias("rows"))
    # Both label kinds and the split sizes come from that one aggregate.
    long = per.selectExpr("split", "stack(2, 'category', category, rows, 'attack_type', attack_type, rows) "
                                   "as (label_kind, label, rows)")
    agg = long.groupBy("split", "label_kind", "label").agg(F.sum("rows").cast("long").alias("rows"))
    sizes = per.groupBy("split").agg(F.sum("rows").alias("_size"))
    return agg.join(F.broadcast(sizes), "split").select(
        "split", "label_kind", "label", "rows", F.round(F.lit(100.0) * F.col("rows") / F.col("_size"), 2).alias("pct")
    )


def verify_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and shares of each category and attack type within each written split."""
    return label_shares(current_splits(spark, data_dir)[0])


def split_audit_report(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The split audit's outputs of the published splits: shares, sizes, missing cells per
    split, the dropped-column check and the indicator values of train."""
    splits, _ = current_splits(spark, data_dir)
    return {
        "shares": label_shares(splits),
        "sizes": sizes_of_splits(splits),
        "null_cells": null_cells_of_splits(splits),
        "dropped_column_absent": spark.createDataFrame(
            [("header_length" not in splits.columns,)], "header_length_absent boolean"),
        "indicators": split_column_check(splits.where(F.col("split") == "train")).where(F.col("kind") == "indicator"),
    }


def feature_vectors(splits: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """(file_id, line_no, split, label, features): the class index and an array of the 43
    scaled features followed by the protocol indicators, in table order; nulls stay null."""
    labels = labels if labels is not None else feat.label_vocabulary(splits)
    cols = feat.model_feature_columns(splits.columns, (*KEYS, "split", *LABEL_COLUMNS))
    return splits.select(
        *KEYS, "split", feat.label_index(labels).alias("label"), feat.assemble_vector(cols).alias("features")
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared row as a label index and one feature vector."""
    return feature_vectors(current_splits(spark, data_dir)[0])


def null_cells_of_splits(splits: DataFrame) -> DataFrame:
    """(split, rows, null_cells): missing feature cells per split (null or NaN)."""
    feats = [c for c in splits.columns if c not in (*KEYS, "split", *LABEL_COLUMNS)]
    missing = sum((F.coalesce(F.col(c).isNull() | F.isnan(c), F.lit(True)).cast("long") for c in feats),
                  F.lit(0).cast("long"))
    return splits.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(missing).cast("long").alias("null_cells")
    )


def split_null_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing feature cells in each written split: rows with gaps reach the models' filter."""
    return null_cells_of_splits(current_splits(spark, data_dir)[0])

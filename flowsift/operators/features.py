"""Feature preparation: cleaning, protocol indicators, robust scaling, tail capping, label
encoding, class weights and feature vectors.

Fitting steps return small parameter tables (one row per feature, code or class); applying
them is a projection, so the flow rows are never collected. Only those bounded parameter
tables reach the driver, to build the projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions.numeric import clip_lower, clip_upper, round_half_even
from flowsift.operators.quantiles import column_percentiles, exact_percentiles
from flowsift.schema import CLEAN_FEATURES, CLIPPED_FEATURE, INDICATOR_PREFIX, PROTOCOL_FEATURE


def drop_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drops the named columns that exist; absent names are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def downcast_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Casts the named columns to float, keeping column order."""
    cast = set(columns)
    return df.select(*[F.col(c).cast("float").alias(c) if c in cast else F.col(c) for c in df.columns])


def clean_flow_features(flows: DataFrame, features: Sequence[str] = CLEAN_FEATURES,
                        keep: Sequence[str] = ("file_id", "line_no", "source_file")) -> DataFrame:
    """Drops header_length, rounds protocol_type half to even into protocol_code, clips
    negative iat to 0 and casts the other features to float."""
    cols = [F.col(c) for c in keep if c in flows.columns]
    cols.append(round_half_even(PROTOCOL_FEATURE).alias("protocol_code"))
    for f in features:
        cols.append(clip_lower(f, 0.0).alias(f) if f == CLIPPED_FEATURE else F.col(f))
    return downcast_features(flows.select(*cols), features)


def protocol_vocabulary(df: DataFrame, code_col: str = "protocol_code") -> list[int]:
    """Observed non-null codes in numeric order. Codes are 8-bit IP protocol numbers, so there
    are few of them."""
    codes = df.where(F.col(code_col).isNotNull()).select(code_col).distinct()
    return sorted(int(r[0]) for r in codes.collect())


def indicator_name(code: int) -> str:
    return f"{INDICATOR_PREFIX}{code}"


def one_hot(df: DataFrame, codes: Sequence[int], code_col: str = "protocol_code") -> DataFrame:
    """Replaces the code with one byte indicator per vocabulary code, in numeric order; a
    null code gets all zeros."""
    x = F.col(code_col)
    indicators = [F.coalesce((x == int(c)).cast("byte"), F.lit(0).cast("byte")).alias(indicator_name(c))
                  for c in codes]
    return df.select(*[c for c in df.columns if c != code_col], *indicators)


def fit_robust_scaler(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, median, q25, q75, scale) over non-null values, exactly interpolated;
    scale is q75 - q25, or 1 when that is 0."""
    found = column_percentiles(df, features, (0.5, 0.25, 0.75))
    # A feature without any value keeps its row, with null statistics.
    rows = [(f, *(found[f] or (None, None, None))) for f in features]
    iqr = F.col("q75") - F.col("q25")
    return df.sparkSession.createDataFrame(rows, "feature string, median double, q25 double, q75 double").select(
        "feature", "median", "q25", "q75",
        F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("scale"),
    )


def apply_robust_scaler(df: DataFrame, params: dict[str, tuple[float, float]],
                        out_type: str = "float") -> DataFrame:
    """x -> (x - median) / scale per fitted feature, as ``out_type``; null stays null."""
    cols = []
    for c in df.columns:
        if c in params and params[c][0] is not None:
            median, scale = params[c]
            cols.append(((F.col(c).cast("double") - F.lit(median)) / F.lit(scale)).cast(out_type).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def scaler_params(fitted: DataFrame) -> dict[str, tuple[float, float]]:
    """The fitted table as {feature: (median, scale)}; one row per feature, so bounded."""
    return {r["feature"]: (r["median"], r["scale"]) for r in fitted.collect()}


def cap_and_log(df: DataFrame, column: str, q: float = 0.95) -> DataFrame:
    """Adds q95 (the column's interpolated quantile over all rows), capped = min(x, q95) and
    transformed = ln(1 + capped); null stays null."""
    # The aggregate gives one row, with a null quantile where the column has no value at all.
    pct = exact_percentiles(df, [], column, (q,), ("q95",)).agg(F.max("q95").alias("q95"))
    capped = clip_upper(F.col(column), F.col("q95"))
    return df.crossJoin(F.broadcast(pct)).withColumn("capped", capped).withColumn(
        "transformed", F.log1p("capped")
    )


def label_vocabulary(df: DataFrame, label_col: str = "category") -> list[str]:
    """Distinct labels in sorted (binary string) order; labels come from a fixed rule set."""
    return sorted(r[0] for r in df.select(label_col).distinct().collect() if r[0] is not None)


def encode_labels(spark, labels: Sequence[str]) -> DataFrame:
    """(category, label_index, one_hot): sorted position and a one-hot float vector."""
    k = len(labels)
    rows = [(c, i, [1.0 if j == i else 0.0 for j in range(k)]) for i, c in enumerate(labels)]
    return spark.createDataFrame(rows, "category string, label_index int, one_hot array<float>")


def label_index(labels: Sequence[str], label_col: str = "category") -> F.Column:
    """The label's position in ``labels``; an unseen label raises an error at run time."""
    pos = F.array_position(F.array(*[F.lit(c) for c in labels]), F.col(label_col)).cast("int")
    return F.when(pos > 0, pos - 1).otherwise(
        F.raise_error(F.concat(F.lit("label outside the fitted vocabulary: "), F.col(label_col).cast("string")))
    ).cast("int")


def class_weights(df: DataFrame, label_col: str = "category") -> DataFrame:
    """(label, rows, weight): balanced weights N / (K * rows) over the labels present."""
    per = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    tot = per.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return per.crossJoin(F.broadcast(tot)).select(
        label_col, "rows", (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight")
    )


def assemble_vector(features: Sequence[str]) -> F.Column:
    """An array<double> of the given columns in order; nulls stay null."""
    return F.array(*[F.col(f).cast("double") for f in features])


def model_feature_columns(columns: Sequence[str], exclude: Sequence[str]) -> list[str]:
    """Feature columns of a prepared table: all but keys, split and labels, in table order."""
    skip = set(exclude)
    return [c for c in columns if c not in skip]


"""Label-leakage audit: how much a feature, read as a discrete value, gives away the capture
file or the traffic category.

Everything derives from one shared count table, (feature, value, source_file, n), built by
unpivoting the features and aggregating map-side (floods of equal values collapse before the
shuffle). Distinct counts, per-file ranges, per-category counts, mutual information and
entropies are roll-ups of that table; within one query plan Spark reuses its exchange.
Per-target totals come from a per-file row count (one row per capture file name).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions.labels import category_of
from flowsift.functions.numeric import zero_normalised
from flowsift.operators.reshape import unpivot_features
from flowsift.schema import AUDITED_FEATURES

TARGETS = ("source_file", "category")
GATE = 100


def feature_value_counts(flows: DataFrame, features: Sequence[str] = AUDITED_FEATURES) -> DataFrame:
    """(feature, value, source_file, n): rows per distinct value of each feature in each file.
    Null is its own value; -0.0 and 0.0 are one value."""
    long = unpivot_features(flows, ["source_file"], features)
    return long.select("feature", zero_normalised("value").alias("value"), "source_file").groupBy(
        "feature", "value", "source_file"
    ).agg(F.count(F.lit(1)).alias("n"))


def file_totals(flows: DataFrame) -> DataFrame:
    """(source_file, category, rows): one row per capture file name."""
    return flows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "category", category_of("source_file")
    )


def distinct_counts(counts: DataFrame) -> DataFrame:
    """(feature, distinct_values, null_rows) from the count table."""
    return counts.groupBy("feature").agg(
        F.count_distinct("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
    )


def per_file_ranges(counts: DataFrame) -> DataFrame:
    """(feature, source_file, min, max, distinct_values, constant) of non-null values."""
    return counts.groupBy("feature", "source_file").agg(
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count("value").alias("distinct_values"),
    ).withColumn("constant", F.col("distinct_values") == 1)


def constant_sources(counts: DataFrame) -> DataFrame:
    """(feature, constant_files, total_files): files holding exactly one non-null value of the
    feature, out of all files (an all-null file is not constant)."""
    return per_file_ranges(counts).groupBy("feature").agg(
        F.count_if(F.col("constant")).alias("constant_files"),
        F.count(F.lit(1)).alias("total_files"),
    )


def distinct_per_category(counts: DataFrame) -> DataFrame:
    """(feature, category, distinct_values) of non-null values."""
    return (
        counts.withColumn("category", category_of("source_file"))
        .groupBy("feature", "category")
        .agg(F.count_distinct("value").alias("distinct_values"))
    )


def label_entropy(totals: DataFrame) -> DataFrame:
    """(target, levels, entropy) for the file and category labels, in nats."""
    out = None
    for target in TARGETS:
        per_level = totals.groupBy(F.col(target).alias("level")).agg(F.sum("rows").alias("rows"))
        all_rows = per_level.agg(F.sum("rows").alias("_all"))
        p = F.col("rows") / F.col("_all")
        h = per_level.crossJoin(F.broadcast(all_rows)).select(
            F.when(F.col("rows") > 0, -p * F.log(p)).alias("h")
        ).agg(
            F.count(F.lit(1)).alias("levels"), F.coalesce(F.sum("h"), F.lit(0.0)).alias("entropy")
        )
        h = h.select(F.lit(target).alias("target"), "levels", F.abs(F.col("entropy")).alias("entropy"))
        out = h if out is None else out.unionByName(h)
    return out


def mutual_information(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """(feature, target, mi): I(X; T) in nats over empirical row shares, for both targets."""
    n_all = totals.agg(F.sum("rows").alias("n_all"))
    with_x = counts.withColumn(
        "n_x", F.sum("n").over(Window.partitionBy("feature", "value"))
    ).withColumn("category", category_of("source_file"))
    out = None
    for target in TARGETS:
        if target == "source_file":
            joint = with_x.select("feature", "value", F.col("source_file").alias("t"), "n", "n_x")
        else:
            joint = with_x.groupBy("feature", "value", F.col("category").alias("t")).agg(
                F.sum("n").alias("n"), F.first("n_x").alias("n_x")
            )
        t_totals = totals.groupBy(F.col(target).alias("t")).agg(F.sum("rows").alias("n_t"))
        terms = joint.join(t_totals, "t").crossJoin(F.broadcast(n_all)).select(
            "feature",
            (F.col("n") / F.col("n_all")
             * F.log(F.col("n") * F.col("n_all") / (F.col("n_x") * F.col("n_t")))).alias("term"),
        )
        mi = terms.groupBy("feature").agg(F.sum("term").alias("mi")).select(
            "feature", F.lit(target).alias("target"), F.greatest(F.col("mi"), F.lit(0.0)).alias("mi")
        )
        out = mi if out is None else out.unionByName(mi)
    return out


def features_near_gate(flows: DataFrame, features: Sequence[str], gate: int = GATE) -> list[str]:
    """Features that may have fewer than ``gate`` distinct values. A sketch clears the others,
    which are estimated at twice the gate or more, many times the sketch's error away from it,
    so their values need not be counted. One row per feature reaches the driver."""
    sketched = approx_feature_cardinality(flows, features, gate=2 * gate)
    near = {r["feature"] for r in sketched.where("under_gate").select("feature").collect()}
    return [f for f in features if f in near]


def leakage_scores(counts: DataFrame, totals: DataFrame, gate: int = GATE) -> DataFrame:
    """(feature, target, gated, score): I(X; T) / H(T), or 0 when H(T) is 0; null when the
    feature has ``gate`` or more distinct non-null values (then no mutual information is built)."""
    distinct = distinct_counts(counts).select("feature", (F.col("distinct_values") >= gate).alias("gated"))
    ungated = counts.join(distinct.where(~F.col("gated")).select("feature"), "feature", "left_semi")
    mi = mutual_information(ungated, totals)
    h = label_entropy(totals).select("target", "entropy")
    targets = distinct.crossJoin(F.broadcast(h))
    scored = targets.join(mi, ["feature", "target"], "left")
    score = F.when(F.col("gated"), F.lit(None).cast("double")).when(
        F.col("entropy") <= 0, F.lit(0.0)
    ).otherwise(F.least(F.coalesce(F.col("mi"), F.lit(0.0)) / F.col("entropy"), F.lit(1.0)))
    return scored.select("feature", "target", "gated", score.alias("score"))


def leakage_audit(counts: DataFrame, totals: DataFrame, gate: int = GATE) -> DataFrame:
    """Per feature: distinct values, files holding exactly one value, all files, and the
    leakage scores against the file and the category (null when gated)."""
    distinct = distinct_counts(counts).select("feature", "distinct_values")
    constant = constant_sources(counts).select("feature", "constant_files")
    n_files = totals.agg(F.count_distinct("source_file").alias("total_files"))
    scores = leakage_scores(counts, totals, gate)
    wide = scores.groupBy("feature").agg(
        F.max(F.when(F.col("target") == "source_file", F.col("score"))).alias("file_score"),
        F.max(F.when(F.col("target") == "category", F.col("score"))).alias("category_score"),
    )
    return (
        distinct.join(constant, "feature")
        .crossJoin(F.broadcast(n_files))
        .join(wide, "feature")
        .select("feature", "distinct_values", "constant_files", "total_files", "file_score", "category_score")
    )


def feature_cardinality(flows: DataFrame, features: Sequence[str], gate: int = GATE) -> DataFrame:
    """(feature, distinct_values, null_rows, under_gate): exact distinct non-null values per
    feature from (feature, value) counts combined map-side."""
    long = unpivot_features(flows, [], features)
    per_value = long.select("feature", zero_normalised("value").alias("value")).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = per_value.groupBy("feature").agg(
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
    )
    return out.withColumn("under_gate", F.col("distinct_values") < gate)


def approx_feature_cardinality(flows: DataFrame, features: Sequence[str], rsd: float = 0.01,
                               gate: int = GATE) -> DataFrame:
    """(feature, approx_distinct, null_rows, under_gate) from HyperLogLog++ sketches (relative
    standard deviation ``rsd``) per feature and exact null counts, in one pass. Sketches are
    merged map-side, so no values are shuffled; grouping the unpivoted rows by feature keeps
    each aggregation buffer to one sketch."""
    long = unpivot_features(flows, [], features)
    out = long.groupBy("feature").agg(
        F.approx_count_distinct(zero_normalised("value"), rsd).alias("approx_distinct"),
        F.count_if(F.col("value").isNull()).alias("null_rows"),
    )
    return out.select(
        "feature",
        F.col("approx_distinct").cast("long").alias("approx_distinct"),
        F.col("null_rows").cast("long").alias("null_rows"),
        (F.col("approx_distinct") < gate).alias("under_gate"),
    )

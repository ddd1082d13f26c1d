"""Label-leakage jobs: per-file ranges, per-category distinct counts, mutual information,
label entropies and leakage scores of features against the capture file and the category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import leakage
from flowsift.plans.sql_fragments import FLOWS_CTE, category_sql, q, unpivot_with_nulls_sql, zero_norm
from flowsift.schema import AUDITED_FEATURES, FEATURES
from flowsift.session import checkpointed
from flowsift.sources.tables import read_flow_records


def _inputs(spark: SparkSession, data_dir: str, features=AUDITED_FEATURES, shared: bool = True):
    """The count table and per-file totals. When several roll-ups read the count table it is
    checkpointed once (to the shared checkpoint folder) rather than recomputed by each."""
    flows = read_flow_records(spark, data_dir).select("source_file", *features)
    counts = leakage.feature_value_counts(flows, features)
    totals = leakage.file_totals(flows)
    if shared:
        counts = checkpointed(counts)
        totals = checkpointed(totals)
    return counts, totals


def per_file_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and distinct count of each audited feature within each capture file."""
    counts, _ = _inputs(spark, data_dir, shared=False)
    return leakage.per_file_ranges(counts).select(
        "feature", "source_file", "min", "max", "distinct_values", "constant"
    )


def _long_sql(features) -> str:
    return (
        f"long AS (SELECT source_file, {category_sql()} AS category, feature, {zero_norm('value')} AS value "
        f"FROM {unpivot_with_nulls_sql('flows', features)})"
    )


PER_FILE_RANGES_SQL = f"""
WITH {FLOWS_CTE}, {_long_sql(AUDITED_FEATURES)}
SELECT feature, source_file, min(value) AS {q('min')}, max(value) AS {q('max')},
       count(DISTINCT value) AS distinct_values, count(DISTINCT value) = 1 AS constant
FROM long GROUP BY feature, source_file
"""


def distinct_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count of each audited feature within each traffic category."""
    counts, _ = _inputs(spark, data_dir, shared=False)
    return leakage.distinct_per_category(counts).select("feature", "category", "distinct_values")


DISTINCT_PER_CATEGORY_SQL = f"""
WITH {FLOWS_CTE}, {_long_sql(AUDITED_FEATURES)}
SELECT feature, category, count(DISTINCT value) AS distinct_values FROM long GROUP BY feature, category
"""


def feature_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """I(X; T) in nats of each audited feature against the file and the category labels."""
    counts, totals = _inputs(spark, data_dir)
    return leakage.mutual_information(counts, totals).select("feature", "target", "mi")


def _mi_sql(target: str, features) -> str:
    return f"""
SELECT j.feature, '{target}' AS target, greatest(sum(n / total * ln(n * total / (n_x * n_t))), 0.0) AS mi
FROM (SELECT feature, value, {target} AS t, count(*) AS n FROM long GROUP BY ALL) j
JOIN (SELECT feature, value, count(*) AS n_x FROM long GROUP BY ALL) x
  ON j.feature = x.feature AND j.value IS NOT DISTINCT FROM x.value
JOIN (SELECT {target} AS t, count(*) AS n_t FROM flows2 GROUP BY ALL) tt USING (t)
CROSS JOIN (SELECT count(*) AS total FROM flows2) a
GROUP BY j.feature"""


FEATURE_MUTUAL_INFORMATION_SQL = f"""
WITH {FLOWS_CTE}, {_long_sql(AUDITED_FEATURES)},
flows2 AS (SELECT source_file, {category_sql()} AS category FROM flows)
{_mi_sql('source_file', AUDITED_FEATURES)}
UNION ALL
{_mi_sql('category', AUDITED_FEATURES)}
"""


def label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels and entropy (nats) of the file and category labels."""
    totals = leakage.file_totals(read_flow_records(spark, data_dir).select("source_file"))
    return leakage.label_entropy(totals).select("target", "levels", "entropy")


def _entropy_sql(target: str) -> str:
    return f"""
SELECT '{target}' AS target, count(*) AS levels, abs(coalesce(sum(-n / total * ln(n / total)), 0.0)) AS entropy
FROM (SELECT {target} AS t, count(*) AS n FROM flows2 GROUP BY ALL) g
CROSS JOIN (SELECT count(*) AS total FROM flows2) a"""


LABEL_ENTROPY_SQL = f"""
WITH flows2 AS (SELECT source_file, {category_sql()} AS category FROM flow_records)
{_entropy_sql('source_file')}
UNION ALL
{_entropy_sql('category')}
"""


def leakage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """I(X; T) / H(T) of all 45 features against file and category, gated at 100 values."""
    flows = read_flow_records(spark, data_dir).select("source_file", *FEATURES)
    near = leakage.features_near_gate(flows, FEATURES)
    cleared = spark.createDataFrame(
        [(f, target, True, None) for f in FEATURES if f not in near for target in leakage.TARGETS],
        "feature string, target string, gated boolean, score double")
    if not near:
        return cleared
    counts, totals = _inputs(spark, data_dir, near)
    return leakage.leakage_scores(counts, totals).select("feature", "target", "gated", "score").unionByName(cleared)


def _scores_ctes(features) -> str:
    return f"""
WITH {FLOWS_CTE}, {_long_sql(features)},
flows2 AS (SELECT source_file, {category_sql()} AS category FROM flows),
card AS (SELECT feature, count(DISTINCT value) AS distinct_values FROM long GROUP BY feature),
mi AS ({_mi_sql('source_file', features)} UNION ALL {_mi_sql('category', features)}),
h AS ({_entropy_sql('source_file')} UNION ALL {_entropy_sql('category')}),
s AS (SELECT c.feature, h.target, c.distinct_values >= 100 AS gated,
             CASE WHEN c.distinct_values >= 100 THEN NULL WHEN h.entropy <= 0 THEN 0.0
                  ELSE least(mi.mi / h.entropy, 1.0) END AS score,
             c.distinct_values
      FROM card c CROSS JOIN h JOIN mi ON mi.feature = c.feature AND mi.target = h.target)"""


LEAKAGE_SCORES_SQL = f"{_scores_ctes(FEATURES)}\nSELECT feature, target, gated, score FROM s"


def audit_feature_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per audited feature: distinct values, constant files, files, and both leakage scores."""
    counts, totals = _inputs(spark, data_dir)
    return leakage.leakage_audit(counts, totals)


AUDIT_FEATURE_LEAKAGE_SQL = f"""{_scores_ctes(AUDITED_FEATURES)},
pf AS (SELECT feature, source_file, count(DISTINCT value) AS d FROM long GROUP BY ALL),
cf AS (SELECT feature, count(*) FILTER (WHERE d = 1) AS constant_files, count(*) AS total_files
       FROM pf GROUP BY feature)
SELECT s.feature, any_value(s.distinct_values) AS distinct_values,
       any_value(cf.constant_files) AS constant_files, any_value(cf.total_files) AS total_files,
       max(CASE WHEN target = 'source_file' THEN score END) AS file_score,
       max(CASE WHEN target = 'category' THEN score END) AS category_score
FROM s JOIN cf ON s.feature = cf.feature
GROUP BY s.feature
"""


def leakage_report(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The leakage job's outputs: the audit, per-file ranges and per-category distinct counts."""
    return {
        "audit": audit_feature_leakage(spark, data_dir),
        "per_file_ranges": per_file_ranges(spark, data_dir),
        "distinct_per_category": distinct_per_category(spark, data_dir),
    }

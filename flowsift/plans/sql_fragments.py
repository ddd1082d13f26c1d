"""SQL fragments shared by the plain-SQL statements of the jobs.

The jobs carry plain SQL (DuckDB dialect) that states what each result holds, over the landed
tables registered as views under their own names. The tests run those statements next to the
Spark jobs and compare the results.
"""

from __future__ import annotations

from flowsift.schema import CAPTURE_SUFFIX, CATEGORY_RULES, FEATURES, UNKNOWN_CATEGORY


def q(name: str) -> str:
    """A quoted SQL identifier."""
    return f'"{name}"'


def is_nan_sql(expr: str) -> str:
    """NaN test by text: DuckDB's isnan() is folded to false from Parquet statistics that omit NaN."""
    return f"lower(CAST({expr} AS VARCHAR)) IN ('nan', '-nan')"


def nan_null(col: str) -> str:
    return f"CASE WHEN {is_nan_sql(q(col))} THEN NULL ELSE {q(col)} END"


def zero_norm(expr: str) -> str:
    return f"CASE WHEN ({expr}) = 0 THEN 0.0 ELSE ({expr}) END"


def category_sql(col: str = "source_file") -> str:
    whens = " ".join(f"WHEN strpos({col}, '{label}') > 0 THEN '{label}'" for label in CATEGORY_RULES)
    return f"CASE {whens} ELSE '{UNKNOWN_CATEGORY}' END"


def attack_type_sql(col: str = "source_file") -> str:
    return f"replace({col}, '{CAPTURE_SUFFIX}', '')"


FEATURE_LIST = ", ".join(q(f) for f in FEATURES)

# Flow lines with NaN turned into null.
FLOWS_CTE = (
    "flows AS (SELECT file_id, line_no, source_file, "
    + ", ".join(f"{nan_null(f)} AS {q(f)}" for f in FEATURES)
    + " FROM flow_records)"
)


def unpivot_sql(source: str, features=FEATURES, ids: str = "source_file") -> str:
    """Long (ids, feature, value) rows of the given features, nulls kept."""
    cols = ", ".join(q(f) for f in features)
    return f"(UNPIVOT (SELECT {ids}, {cols} FROM {source}) ON {cols} INTO NAME feature VALUE value)"


def unpivot_with_nulls_sql(source: str, features=FEATURES, ids: str = "source_file") -> str:
    """Long (ids, feature, value) rows of the given features, one per input row and feature."""
    parts = [f"SELECT {ids}, '{f}' AS feature, CAST({q(f)} AS DOUBLE) AS value FROM {source}" for f in features]
    return "(" + " UNION ALL ".join(parts) + ")"

"""Wide-to-long reshaping of feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def unpivot_features(df: DataFrame, ids: Sequence[str], features: Sequence[str],
                     value_type: str = "double") -> DataFrame:
    """One (ids..., feature, value) row per input row and feature; nulls are kept."""
    cols = [df[f].cast(value_type).alias(f) for f in features]
    return df.select(*ids, *cols).unpivot(list(ids), list(features), "feature", "value")


def stack_expr(features: Sequence[str], fields: Sequence[str], out_names: Sequence[str],
               name_col: str = "feature") -> str:
    """A ``stack`` expression turning per-feature prefixed aggregate columns into long rows.

    Column ``<field>__<feature>`` is read for every field; the output is
    (name_col, *out_names).
    """
    parts = []
    for f in features:
        parts.append(f"'{f}'")
        parts.extend(f"`{field}__{f}`" for field in fields)
    return f"stack({len(features)}, {', '.join(parts)}) as ({name_col}, {', '.join(out_names)})"

"""Validation and leakage jobs against their plain-SQL statements."""

from __future__ import annotations

import pytest

from conftest import data_dir
from flowsift.operators import leakage as op


def test_gate_keeps_features_below_100_values(spark):
    rows = spark.range(2_000).selectExpr("'a' AS source_file", *[f"CAST(id % {n} AS double) AS v{n}" for n in (99, 100, 101, 1999)])
    features = ["v99", "v100", "v101", "v1999"]
    near = op.features_near_gate(rows, features)
    assert near == ["v99", "v100", "v101"]
    scores = op.leakage_scores(op.feature_value_counts(rows, near), op.file_totals(rows))
    assert {r.feature: r.gated for r in scores.collect()} == {"v99": False, "v100": True, "v101": True}

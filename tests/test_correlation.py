"""Correlations of all feature pairs against pandas, pair by pair."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from flowsift.operators.correlation import correlations


def expected(values: pd.DataFrame, a: str, b: str):
    both = values[[a, b]].replace([np.inf, -np.inf], np.nan).dropna()
    constant = len(both) < 2 or both[a].nunique() < 2 or both[b].nunique() < 2
    return len(both), None if constant else float(np.corrcoef(both[a], both[b])[0, 1])


def test_examples(spark):
    rows = [(1.0, 2.0, 1e9 + 1, 5.0), (2.0, 4.0, 1e9 + 2, 5.0), (3.0, 5.0, 1e9 + 3, 5.0), (None, 9.0, None, float("inf"))]
    found = {(r.feature_a, r.feature_b): (r.n, r.correlation) for r in correlations(spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(3), "abcd").collect()}
    assert found["a", "b"] == (3, 0.981981) and found["a", "c"] == (3, 1.0) and found["b", "d"] == (3, None)

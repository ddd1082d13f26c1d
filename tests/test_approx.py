"""Approximate percentile jobs against the rank-error bound they state, checked by brute force
over the sorted values."""

from __future__ import annotations

import bisect
import math

import pyarrow.parquet as pq

from conftest import data_dir
from flowsift.plans import preprocessing as pp
from flowsift.schema import CLEAN_FEATURES

QS = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def _clean(values):
    return sorted(v for v in values if v is not None and not math.isnan(v))


def _within_bound(sorted_vals, value, q):
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    if hi < lo:
        return False
    # Some 1-based rank r of an equal value satisfies |r - q n| <= 0.001 n + 1.
    target = q * n
    best = min(abs(r - target) for r in (lo, hi, min(max(round(target), lo), hi)))
    return best <= 0.001 * n + 1


def test_approx_robust_scale_bound(spark):
    directory = data_dir("sf0.01")
    clean = pp.clean_flow_features(spark, directory).toPandas()
    rows = {r["feature"]: r for r in pp.approx_robust_scale(spark, directory).collect()}
    assert set(rows) == set(CLEAN_FEATURES)
    for f in CLEAN_FEATURES:
        vals = _clean([float(v) for v in clean[f].tolist() if v is not None])
        r = rows[f]
        for name, q in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            assert _within_bound(vals, r[name], q), (f, name)
        assert r["q25"] <= r["median"] <= r["q75"]
        assert r["scale"] == (r["q75"] - r["q25"] if r["q75"] != r["q25"] else 1.0)

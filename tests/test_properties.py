"""Property tests against brute-force versions: the size rule, exact percentiles against
NumPy's linear quantiles, and exact stratified splits for random class sizes."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowsift.operators import sampling
from flowsift.operators.quantiles import column_percentiles, exact_percentiles

classes = st.dictionaries(st.sampled_from(["a", "b", "c", "d", "e", "f"]), st.integers(1, 500), min_size=1)


@given(classes, st.floats(0, 1))
def test_largest_remainder_shares_exactly(counts, share):
    n = sum(counts.values())
    k = int(n * share)
    out = sampling.largest_remainder(counts, k)
    assert sum(out.values()) == k
    for c, v in counts.items():
        assert (k * v) // n <= out[c] <= (k * v) // n + 1
    # A class that got an extra row never has a smaller remainder than one that did not.
    got = [c for c in counts if out[c] > (k * counts[c]) // n]
    missed = [c for c in counts if out[c] == (k * counts[c]) // n]
    for g in got:
        for m in missed:
            rg, rm = (k * counts[g]) % n, (k * counts[m]) % n
            assert rg > rm or (rg == rm and g < m)


values = st.lists(st.sampled_from([-3.0, -0.0, 0.0, 0.5, 1.0, 2.0, 2.0, 7.25, 1e9]) | st.floats(-1e6, 1e6),
                  min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(values, min_size=1, max_size=3))
def test_exact_percentiles_match_numpy(spark, groups):
    rows = [(g, float(v)) for g, vs in enumerate(groups) for v in vs] + [(0, None)]
    df = spark.createDataFrame(rows, "g int, x double")
    qs = (0.0, 0.01, 0.25, 0.5, 0.95, 1.0)
    out = {r["g"]: r for r in exact_percentiles(df, ["g"], "x", qs).collect()}
    for g, vs in enumerate(groups):
        expected = np.quantile(np.array(vs, dtype=float), qs, method="linear")
        got = [out[g][f"q{i}"] for i in range(len(qs))]
        assert got == pytest.approx(list(expected), rel=1e-9, abs=1e-9)
        assert out[g]["n"] == len(vs)


def test_percentile_with_infinity(spark):
    df = spark.createDataFrame([(0, v) for v in (1.0, 2.0, 3.0, float("inf"))], "g int, x double")
    r = exact_percentiles(df, ["g"], "x", (0.5, 0.9, 1.0)).collect()[0]
    assert (r["q0"], r["q1"], r["q2"]) == (2.5, float("inf"), float("inf"))


@pytest.mark.parametrize("kind", ["float", "double"])
def test_column_percentiles_match_numpy(spark, kind):
    rng = np.random.default_rng(5)
    near_equal = np.float32(1) + rng.integers(0, 50, 500) * np.float32(2**-23)
    columns = {"a": rng.normal(size=500).astype(np.float32), "b": near_equal, "c": rng.choice([-2.0, -0.0, 0.0, 1e30], 500), "d": np.full(500, 7.0)}
    rows = [tuple(float(v) for v in row) + (None,) for row in zip(*columns.values())] + [(None,) * 5]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {kind}" for c in "abcde")).repartition(3)
    qs = (0.0, 0.01, 0.25, 0.5, 0.95, 1.0)
    found = column_percentiles(df, list("abcde"), qs)
    assert found.pop("e") is None
    for c, values in columns.items():
        assert found[c] == pytest.approx(np.quantile(values.astype(np.float32 if kind == "float" else float).astype(float), qs).tolist(), rel=1e-12)


def test_column_percentile_with_infinity(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, float("inf"))], "x double")
    assert column_percentiles(df, ["x"], (0.5, 0.9, 1.0)) == {"x": [2.5, float("inf"), float("inf")]}


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from(["Benign", "DDoS", "Recon"]), st.integers(2, 300), min_size=1))
def test_split_sizes_exact(spark, counts):
    # Made-up keys: line numbers wrap at 97, so larger classes repeat keys, as copies do.
    rows = [(i, j % 97, c) for c, n in counts.items() for j in range(n) for i in [hash(c) % 1000]]
    df = spark.createDataFrame(rows, "file_id long, line_no long, category string")
    out = sampling.stratified_split(df, "category")
    got = {}
    for r in out.collect():
        got[(r["category"], r["split"])] = got.get((r["category"], r["split"]), 0) + 1
    for c, (t, v, s) in sampling.three_way_sizes(counts).items():
        assert (got.get((c, "train"), 0), got.get((c, "val"), 0), got.get((c, "test"), 0)) == (t, v, s)

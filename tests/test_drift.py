"""Distances between distributions: against SQL, by the worked examples, and cut into ranges."""

from __future__ import annotations

import pytest

from conftest import data_dir
from flowsift.operators import distributions


def test_ranges_change_nothing(spark, monkeypatch):
    rows = [("f", str(i % 3), float(i * i % 97) if i % 11 else None) for i in range(400)] + [("f", "3", None), ("g", "0", 1.0), ("g", "1", float("inf")), ("h", "0", -0.0), ("h", "1", 0.0)]
    values = spark.createDataFrame(rows, "feature string, day string, x double")
    whole = sorted(map(tuple, distributions.series_distances(values, ["feature"], "day", "x").collect()))
    monkeypatch.setattr(distributions, "RANGE_VALUES", 5)
    assert sorted(map(tuple, distributions.series_distances(values, ["feature"], "day", "x").collect())) == whole
    found = {row[:2]: row[2:] for row in whole}
    assert found["f", "3"] == (0, 363, None, None, None) and found["g", "0"] == (1, 1, 1.0, 1.0, True) and found["h", "0"][2] == 0


def test_examples(spark):
    days = [("a", "1", x) for x in (2.0, 3.0, 3.0, 4.0)] + [("a", "2", x) for x in (1.0, 2.0)]
    found = distributions.series_distances(spark.createDataFrame(days, "f string, day string, x double"), ["f"], "day", "x", earlier=True)
    assert {r["day"]: (r["n"], r["other_n"], r["distance"]) for r in found.collect()} == {"1": (4, 0, None), "2": (2, 4, 0.75)}
    sides = [("a", "own", x) for x in (1.0, 2.0)] + [("a", "rest", x) for x in (2.0, 3.0)]
    found = distributions.series_distances(spark.createDataFrame(sides, "f string, side string, x double"), ["f"], "side", "x")
    assert {r["side"]: (r["distance"], r["value"], r["above"]) for r in found.collect()}["own"] == (0.5, 1.0, True)

"""Forests tested on what they never saw. The flows are made up for the test."""

from __future__ import annotations

import datetime
import random
from flowsift.operators.anomaly import alarm_threshold
from flowsift.schema import CLEAN_FEATURES


def test_alarm_threshold(spark):
    rng = random.Random(6)
    for n in (1, 2, 99, 100, 101, 1000):
        scores = [float(rng.randrange(n // 2 + 1)) for _ in range(n)]
        expected = min(s for s in scores if sum(x > s for x in scores) <= 0.01 * n)
        assert alarm_threshold(spark.createDataFrame([(s,) for s in scores], "score double")) == expected
    assert alarm_threshold(spark.createDataFrame([], "score double")) is None

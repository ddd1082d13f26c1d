"""The forest, on made-up rows of three classes that overlap a little."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from flowsift.operators import models


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    label = rng.integers(0, 3, 3000)
    x = np.append(rng.normal(size=(3000, 4)) + np.eye(4)[label] * 3, rng.integers(0, 2, (3000, 1)), axis=1)
    made_up = [(v.tolist(), float(c), float(1 + c)) for v, c in zip(x, label)]
    return spark.createDataFrame(made_up, "features array<double>, label double, weight double").repartition(3).select("label", "weight", array_to_vector("features").alias("vector"))


def test_work_does_not_grow_with_the_nodes(spark, rows):
    """A deep forest takes as many Spark jobs as a shallow one."""
    def jobs(depth: int) -> int:
        group = f"forest-{depth}"
        spark.sparkContext.setJobGroup(group, group)
        models.fit_random_forest(rows, trees=4, depth=depth)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    try:
        assert jobs(16) == jobs(2)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

"""How far rows lie from normal ones, learned from normal rows only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.operators.quantiles import exact_percentiles

#: Added to every variance, so that a direction in which normal rows never vary counts strongly,
#: but rounding errors in it don't.
LEAST_VARIANCE = 1e-3


def _damped(features: str) -> Column:
    """Heavy tails would hide every other direction, so values beyond 1 grow by their logarithm."""
    return array_to_vector(F.transform(features, lambda x: F.signum(x) * F.log1p(F.abs(x))))


@dataclass
class NormalRows:
    """The directions in which normal rows vary, with their mean and variance along each."""
    directions: PCAModel
    mean: list[float]
    variance: list[float]

    def with_score(self, rows: DataFrame, features: str = "features", out: str = "score") -> DataFrame:
        """Adds the squared distance from the mean, each direction measured by its own variance.
        It depends on the row's features alone, so equal rows have equal scores."""
        placed = self.directions.transform(rows.withColumn("_damped", _damped(features))).withColumn("_along", vector_to_array("_placed"))
        known = F.array(*[F.struct(F.lit(m).alias("mean"), F.lit(v + LEAST_VARIANCE).alias("variance")) for m, v in zip(self.mean, self.variance)])
        parts = F.zip_with("_along", known, lambda x, k: (x - k["mean"]) * (x - k["mean"]) / k["variance"])
        return placed.withColumn(out, F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)).drop("_damped", "_placed", "_along")


def fit_normal(rows: DataFrame, features: str = "features") -> NormalRows:
    """Learns from rows whose ``features`` (an array of finite numbers) are normal. Only matrices
    of features by features reach the driver. At least two rows are needed."""
    damped = rows.select(_damped(features).alias("_damped"))
    directions = PCA(k=len(rows.select(features).first()[0]), inputCol="_damped", outputCol="_placed").fit(damped)
    found = directions.transform(damped).select(Summarizer.metrics("mean", "variance").summary(F.col("_placed")).alias("s")).select("s.*").first()
    return NormalRows(directions, found["mean"].toArray().tolist(), found["variance"].toArray().tolist())


def alarm_threshold(scored: DataFrame, alarms: float = 0.01, score: str = "score") -> float | None:
    """The smallest score of ``scored`` that at most the share ``alarms`` of its rows exceed."""
    n = scored.count()
    if not n:
        return None
    place = n - 1 - int(n * alarms)
    # A quantile a little beyond the wanted row's lies below the next score; the largest score up
    # to there is the row's own.
    near = exact_percentiles(scored, [], score, (min((place + 0.25) / max(n - 1, 1), 1.0),), ("near",)).first()["near"]
    return scored.where(F.col(score) <= near).agg(F.max(score)).first()[0]

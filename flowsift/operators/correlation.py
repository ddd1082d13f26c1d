"""Linear correlations of many columns in one pass, each pair over the rows that hold both.

Tasks sum up products of the values' distances from a common centre, with a mask for missing
values, as matrix products. The sums of all tasks add up, and thanks to the centre they stay
exact enough for columns whose mean is large against their spread.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.session import ship_by_value

ship_by_value(sys.modules[__name__])

#: Rows multiplied at once.
BLOCK_ROWS = 10_000
SUMS = ("n", "sum_a", "sum_b", "square_a", "square_b", "product")
ENDS = ("low_a", "high_a", "low_b", "high_b")


def _emit_sums(columns: Sequence[str], centres: Sequence[float]):
    left, right = np.triu_indices(len(columns), 1)

    def ends(x: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and largest value of every column (rows) where another one is known."""
        low, high = (np.where(known, x, fill) for fill in (np.inf, -np.inf))
        all_low, all_high = np.repeat(low.min(0)[:, None], len(columns), 1), np.repeat(high.max(0)[:, None], len(columns), 1)
        for other in np.flatnonzero(~known.all(0)):
            rows = known[:, other]
            all_low[:, other], all_high[:, other] = low[rows].min(0, initial=np.inf), high[rows].max(0, initial=-np.inf)
        return all_low, all_high

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, lows, highs = np.zeros((4, len(columns), len(columns))), np.inf, -np.inf
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                x = np.column_stack([part.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns])
                known = np.isfinite(x)
                low, high = ends(x, known)
                lows, highs = np.minimum(lows, low), np.maximum(highs, high)
                x, mask = np.where(known, x - centres, 0), known.astype(float)
                total += [mask.T @ mask, x.T @ mask, (x * x).T @ mask, x.T @ x]
        if np.ndim(lows):
            n, sums, squares, products = total
            found = [n[left, right].astype(np.int64), sums[left, right], sums[right, left], squares[left, right], squares[right, left], products[left, right],
                     lows[left, right], highs[left, right], lows[right, left], highs[right, left]]
            yield pa.RecordBatch.from_arrays([pa.array(left.astype(np.int32)), pa.array(right.astype(np.int32)), *map(pa.array, found)], names=["a", "b", *SUMS, *ENDS])

    return emit


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature_a, feature_b, n, correlation) for every pair of numeric columns: Pearson's
    coefficient over the n rows in which both are finite; null if n is below 2 or one of the
    two is constant there. An empty table has no pairs."""
    columns = list(columns)
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    finite = lambda c: F.when(F.abs(c) < float("inf"), F.col(c))  # NaN is larger than any number
    means = values.agg(*[F.avg(finite(c)).alias(c) for c in columns]).first()
    centres = np.array([means[c] or 0.0 for c in columns])
    schema = "a int, b int, n long, " + ", ".join(f"{c} double" for c in (*SUMS[1:], *ENDS))
    sums = values.mapInArrow(_emit_sums(columns, centres), schema).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in SUMS], *[(F.min if c.startswith("low") else F.max)(c).alias(c) for c in ENDS])
    n = F.col("n")
    spread = lambda side: F.col(f"square_{side}") - F.col(f"sum_{side}") * F.col(f"sum_{side}") / n
    found = (F.col("product") - F.col("sum_a") * F.col("sum_b") / n) / F.sqrt(spread("a")) / F.sqrt(spread("b"))
    varied = (n > 1) & (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    name = lambda side: F.get(F.array(*map(F.lit, columns)), F.col(side))
    return sums.select(name("a").alias("feature_a"), name("b").alias("feature_b"), "n", F.when(varied, F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)), 6)).alias("correlation"))

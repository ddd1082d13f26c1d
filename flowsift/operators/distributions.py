"""The largest distance between distribution functions, for many features and many series (days,
categories) at once.

Values are counted per series, so floods of equal values collapse before the shuffle, and cut
into ranges of values. What lies below a range comes from running sums over a small table of
counts per range; inside a range one task turns the counts of all series into running shares.
No task holds all values of a feature.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsift.operators.quantiles import with_value_ranges
from flowsift.session import checkpointed, ship_by_value

ship_by_value(sys.modules[__name__])

#: Distinct values of a group in one task, and the largest number of ranges.
RANGE_VALUES = 100_000
MAX_RANGES = 1024


def _range_distances(groups: Sequence[str], series: str, earlier: bool):
    """Per series, the largest distance at any value of one range and the smallest such value.
    Shares are compared by cross-multiplied counts, so equal distances are recognised exactly."""

    def distances(counts: pd.DataFrame, below: pd.DataFrame) -> pd.DataFrame:
        below = below.sort_values(series).reset_index(drop=True)
        values, row = np.unique(counts["v"].to_numpy(), return_inverse=True)
        total = below["total"].to_numpy()
        # Whole numbers beyond 64 bits need Python's own.
        kind = np.int64 if float(total.sum()) ** 2 < 2**62 else object
        own = np.zeros((len(values), len(below)), np.int64)
        own[row, np.searchsorted(below[series].to_numpy(), counts[series].to_numpy())] = counts["c"].to_numpy()
        own = (own.cumsum(axis=0) + below["below"].to_numpy()).astype(kind)
        total = total.astype(kind)
        others = own.cumsum(axis=1) if earlier else own.sum(axis=1, keepdims=True)
        other_total = total.cumsum() if earlier else total.sum()
        others, other_total = others - own, other_total - total
        signed = own * other_total - others * total
        best = np.abs(signed).argmax(axis=0)
        each = np.arange(len(below))
        scale = np.maximum((total * other_total).astype(float), 1)
        return pd.DataFrame({**{g: below[g] for g in groups}, series: below[series], "other_n": other_total.astype(np.int64), "margin": [str(abs(x)) for x in signed[best, each]],
                             "distance": np.abs(signed[best, each]).astype(float) / scale, "value": values[best], "above": signed[best, each] > 0})

    return distances


def series_distances(values: DataFrame, groups: Sequence[str], series: str, value: str, earlier: bool = False) -> DataFrame:
    """(groups..., series, n, other_n, distance, value, above): for each series of a group, the
    largest absolute difference over all x between its share of values <= x and that of all
    other series together (or of all earlier ones). ``value`` is the smallest x that reaches it
    and ``above`` whether the series' own share is the larger one there.

    Null values don't count, but a series that has rows keeps its row here: n and other_n count
    values, and the rest is null where either is 0. Series are text, in their sort order."""
    groups = list(groups)
    cell = values.groupBy(*groups, series, F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    cell = checkpointed(cell)
    present = cell.groupBy(*groups, series).agg(F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("c"))), F.lit(0)).alias("total"))
    counts = cell.where(F.col("v").isNotNull())
    ranged = with_value_ranges(counts, groups, MAX_RANGES, RANGE_VALUES)
    in_range = ranged.groupBy(*groups, series, "b").agg(F.sum("c").alias("c"))
    # Every series gets a row in every range of its group, also where it has no value.
    grid = ranged.select(*groups, "b").distinct().join(present, groups).join(in_range, [*groups, series, "b"], "left")
    running = Window.partitionBy(*groups, series).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    below = grid.withColumn("below", F.coalesce(F.sum("c").over(running), F.lit(0))).drop("c")
    types = {f.name: f.dataType.simpleString() for f in values.schema.fields}
    schema = ", ".join(f"`{g}` {types[g]}" for g in groups) + f", `{series}` string, other_n long, margin string, distance double, value double, above boolean"
    # Both sides come from one table; new column identities tell them apart.
    ranged, below = (df.toDF(*df.columns) for df in (ranged, below))
    found = ranged.groupBy(*groups, "b").cogroup(below.groupBy(*groups, "b")).applyInPandas(_range_distances(groups, series, earlier), schema)
    # Margins of one series share their scale, so the longer and then the larger text wins.
    best = F.min_by(F.struct("other_n", "distance", "value", "above"), F.struct(-F.length("margin"), F.translate("margin", "0123456789", "9876543210"), "value")).alias("best")
    joined = present.join(found.groupBy(*groups, series).agg(best), [*groups, series], "left")
    some = (F.col("total") > 0) & (F.col("best.other_n") > 0)
    return joined.select(*groups, series, F.col("total").cast("long").alias("n"), F.coalesce("best.other_n", F.lit(0)).cast("long").alias("other_n"),
                         *[F.when(some, F.col(f"best.{c}")).alias(c) for c in ("distance", "value", "above")])

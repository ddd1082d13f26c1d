"""Exact and approximate percentiles per group, without holding a whole group in one buffer.

Spark's exact ``percentile`` keeps every value of a group in a single aggregation buffer, which
breaks when one capture file holds a third of all rows. ``exact_percentiles`` instead:

1. counts rows per distinct (group, value), combining map-side, so floods of equal values
   collapse; the count table is checkpointed once, as three branches read it;
2. cuts each group's distinct values into ranges at approximate splitters (``percentile_approx``
   over the distinct values, a small per-group array); a group gets one range per
   ``bucket_rows`` distinct values (a power of two, up to ``max_buckets``), decided from its own
   size at run time;
3. turns per-(group, range) row totals into running offsets (a tiny table);
4. ranks values inside each (group, range) with a window, so no task sorts more than about
   ``bucket_rows`` distinct values of a group;
5. picks the two order statistics around (n - 1) * q and interpolates linearly between them.

The result equals linear interpolation over the sorted non-null values (pandas' default).

``column_percentiles`` gives the same quantiles for whole columns. It moves no values: it counts
them by their leading bits, then looks closer only where the wanted ranks lie.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.session import checkpointed, ship_by_value

ship_by_value(sys.modules[__name__])

_INF = float("inf")
# Splitters only balance the ranges, so a coarse sketch (about 1% rank error) suffices.
SPLITTER_ACCURACY = 100


def _interpolate(lo: Column, hi: Column, frac: Column) -> Column:
    """lo + (hi - lo) * frac, where an infinite end point reached by the interpolation wins."""
    return (
        F.when(lo.isNull(), F.lit(None).cast("double"))
        .when((frac == 0) | (lo == hi), lo)
        .when(F.abs(lo) == _INF, lo)
        .when(F.abs(hi) == _INF, hi)
        .otherwise(lo + (hi - lo) * frac)
    )


def with_value_ranges(counts: DataFrame, group_cols: Sequence[str], max_buckets: int, bucket_rows: int, *totals: Column) -> DataFrame:
    """Adds ``b``, the range that each value ``v`` of a table with a row per distinct value falls
    in, and ``totals`` over its group. Ranges hold about ``bucket_rows`` distinct values."""
    fractions = [i / max_buckets for i in range(1, max_buckets)]
    splitters = counts.groupBy(*group_cols).agg(
        F.percentile_approx("v", fractions, SPLITTER_ACCURACY).alias("splits"),
        F.count(F.lit(1)).alias("_distinct"),
        *totals,
    )
    wanted = F.least(F.lit(max_buckets), F.ceil(F.col("_distinct") / F.lit(bucket_rows)))
    used = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(wanted, F.lit(1))))).cast("int")
    step = (F.lit(max_buckets) / used).cast("int")
    splitters = splitters.withColumn("splits", F.filter("splits", lambda x, i: (i + 1) % step == 0))
    return counts.join(splitters.drop("_distinct"), list(group_cols)).withColumn(
        "b", F.size(F.filter("splits", lambda s: s < F.col("v")))
    ).drop("splits")


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    names: Sequence[str] | None = None,
    max_buckets: int = 1024,
    bucket_rows: int = 1_000_000,
) -> DataFrame:
    """Per group: n (non-null values), mean, min, max and each quantile, linearly interpolated.

    Null values are ignored; infinities sort beyond every number. Groups with no non-null
    value are absent. ``names`` names the quantile columns (default ``q0``, ``q1``, ...).
    """
    if not group_cols:
        # One group over all rows: a constant key keeps the same plan shape.
        whole = exact_percentiles(df.withColumn("_all", F.lit(0)), ["_all"], value_col, quantiles, names,
                                  max_buckets, bucket_rows)
        return whole.drop("_all")
    group_cols = list(group_cols)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(quantiles))]
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("v")).where(
        F.col("v").isNotNull()
    )
    # -0.0 and 0.0 are one value; Spark normalises them in grouping keys.
    counts = checkpointed(values.groupBy(*group_cols, "v").agg(F.count(F.lit(1)).alias("c")))

    bucketed = with_value_ranges(counts, group_cols, max_buckets, bucket_rows, F.sum("c").alias("n"))
    totals = bucketed.groupBy(*group_cols, "b").agg(F.sum("c").alias("bucket_rows"))
    offsets = totals.withColumn(
        "offset",
        F.sum("bucket_rows").over(
            Window.partitionBy(*group_cols).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*group_cols, "b", F.coalesce("offset", F.lit(0)).alias("offset"))

    ranked = bucketed.join(offsets, [*group_cols, "b"]).withColumn(
        "cum",
        F.col("offset")
        + F.sum("c").over(
            Window.partitionBy(*group_cols, "b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    # A row covers the 0-based ranks [cum - c, cum - 1].
    first_rank = F.col("cum") - F.col("c")
    last_rank = F.col("cum") - 1
    aggs = [F.min("v").alias("min"), F.max("v").alias("max"), F.first("n").alias("n"),
            (F.sum(F.col("v") * F.col("c")) / F.first("n")).alias("mean")]
    for i, q in enumerate(quantiles):
        pos = (F.col("n") - 1) * F.lit(float(q))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs.append(F.max(F.when((first_rank <= lo) & (lo <= last_rank), F.col("v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((first_rank <= hi) & (hi <= last_rank), F.col("v"))).alias(f"_hi{i}"))
    picked = ranked.groupBy(*group_cols).agg(*aggs)
    out = [*group_cols, "n", "mean", "min", "max"]
    for i, (q, name) in enumerate(zip(quantiles, names)):
        pos = (F.col("n") - 1) * F.lit(float(q))
        frac = pos - F.floor(pos)
        out.append(_interpolate(F.col(f"_lo{i}"), F.col(f"_hi{i}"), frac).alias(name))
    return picked.select(*out)


def _turned(bits: np.ndarray) -> np.ndarray:
    """The bits of floating-point numbers as integers in the same order, and back."""
    return bits ^ ((bits >> (8 * bits.itemsize - 1)) & np.iinfo(bits.dtype).max)


def _between(lo: float, hi: float, part: float) -> float:
    """_interpolate() for two numbers."""
    if part == 0 or lo == hi or math.isinf(lo):
        return lo
    return hi if math.isinf(hi) else lo + (hi - lo) * part


def column_percentiles(df: DataFrame, columns: Sequence[str], quantiles: Sequence[float]) -> dict[str, list[float] | None]:
    """Each quantile of each column, linearly interpolated; None for a column without values.

    Each pass over the rows counts the values by their next 16 bits, among those that share the
    bits found so far with a wanted rank: two passes for floats, four for doubles. Tasks send on
    at most 65,536 counts per column and rank.
    """
    single = all(df.schema[c].dataType.typeName() == "float" for c in columns)
    number, whole = (np.float32, np.int32) if single else (np.float64, np.int64)
    values = df.select(*[F.col(c).cast("float" if single else "double").alias(str(i)) for i, c in enumerate(columns)])
    # Per column the places in order, two for each quantile: (leading bits, rank among these values).
    sizes, places = {}, {}
    for shift in range(8 * whole().itemsize - 16, -1, -16):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = {}
            for batch in batches:
                for i, column in enumerate(batch.columns):
                    x = column.drop_null().to_numpy(zero_copy_only=False)
                    # Adding 0 turns -0.0 into 0.0.
                    cell = _turned((np.where(np.isnan(x), number(np.nan), x) + number(0)).view(whole)).astype(np.int64) >> shift
                    for start in {at for at, _ in places.get(i, ())} if places else (None,):
                        low = -(1 << 15) if start is None else start << 16
                        inside = cell if start is None else cell[cell >> 16 == start]
                        if len(inside):
                            held[i, low] = held.get((i, low), 0) + np.bincount(inside - low, minlength=1 << 16)
            for (i, low), rows in held.items():
                used = np.flatnonzero(rows)
                yield pa.RecordBatch.from_pydict({"column": pa.array(np.full(len(used), i, np.int32)), "cell": used + low, "rows": rows[used]})

        def narrow(cells: pd.DataFrame) -> pd.DataFrame:
            i, cells = int(cells["column"].iloc[0]), cells.sort_values("cell")
            n, found = int(cells["rows"].sum()), []
            ranks = [(None, f((n - 1) * q)) for q in quantiles for f in (math.floor, math.ceil)]
            for place, (start, rank) in enumerate(places.get(i, ranks)):
                inside = cells if start is None else cells[cells["cell"].to_numpy() >> 16 == start]
                upto = inside["rows"].cumsum().to_numpy()
                at = int(np.searchsorted(upto, rank, side="right"))
                found.append((i, place, int(inside["cell"].iloc[at]), rank - int(upto[at - 1] if at else 0), n))
            return pd.DataFrame(found, columns=["column", "place", "cell", "rank", "n"])

        cells = values.mapInArrow(count, "column int, cell long, rows long").groupBy("column", "cell").agg(F.sum("rows").alias("rows"))
        found = sorted(tuple(r) for r in cells.groupBy("column").applyInPandas(narrow, "column int, place int, cell long, rank long, n long").collect())
        sizes = sizes or {i: n for i, _, _, _, n in found}
        places = {i: [(cell, rank) for j, _, cell, rank, _ in found if j == i] for i in sizes}
        if not places:
            break
    out = dict.fromkeys(columns)
    for i, ends in places.items():
        ends = _turned(np.array([cell for cell, _ in ends], whole)).view(number).astype(float).tolist()
        out[columns[i]] = [_between(lo, hi, (sizes[i] - 1) * q % 1) for lo, hi, q in zip(ends[::2], ends[1::2], quantiles)]
    return out


def approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: n, exact min and max, and approximate quantiles in one streaming aggregate.

    Each quantile is a value of the group whose rank is within n / accuracy of q * n
    (Greenwald-Khanna summaries, merged across partitions).
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(quantiles))]
    v = F.col(value_col).cast("double")
    agg = (
        df.where(v.isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count(v).alias("n"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
            F.percentile_approx(v, list(quantiles), accuracy).alias("_qs"),
        )
    )
    return agg.select(
        *group_cols, "n", "min",
        *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)], "max",
    )

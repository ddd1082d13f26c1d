"""Exact, repeatable sampling and stratified splitting.

Rows get a pseudo-random order from a seeded hash of their key. Within each stratum the hash
also picks one of ``buckets`` buckets; per-(stratum, bucket) counts (a small table) give every
bucket its range of ranks [offset + 1, offset + count]. A bucket whose whole range falls on one
side of every cut point is assigned by a broadcast join alone; only the few buckets that straddle
a cut are shuffled and ranked with a window, so no task ranks a whole stratum and a class holding
a third of all rows costs no more than any other. Sizes are exact under any partitioning.

Part sizes follow the largest-remainder rule in integer arithmetic: a part of K of N rows gives
class c floor(K * n_c / N) rows, plus one for each of the K - sum(floors) classes with the
largest remainders (ties to the earlier class name).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.schema import DEFAULT_SEED

ALL_ROWS = "all"
# Hash ranges in which a stratum is ranked. The number is fixed, so the rows drawn never depend
# on how many there are; a stratum of 4 billion rows has a million in each.
BUCKETS = 4096


def largest_remainder(counts: dict[str, int], k: int) -> dict[str, int]:
    """Shares k rows out among classes in proportion to counts, exactly."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (k * v) // n for c, v in counts.items()}
    rem = {c: (k * v) % n for c, v in counts.items()}
    extra = k - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:extra]:
        base[c] += 1
    return base


def ceil_fraction(n: int, fraction: float | str | Fraction) -> int:
    """ceil(n * fraction) in exact decimal arithmetic (ceil(0.3 * 10) is 3, not 4)."""
    return math.ceil(n * Fraction(str(fraction)))


def row_hash(seed: int, salt: str, keys: Sequence[str]) -> Column:
    """A seeded 64-bit hash of the row key; different salts give independent orders."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *[F.col(k) for k in keys])


def stratum_counts(df: DataFrame, strata: str) -> dict[str, int]:
    """Rows per stratum. Strata are labels from a fixed rule set, so the result is small."""
    return {r[0]: r[1] for r in df.groupBy(strata).count().collect()}


def assign_by_rank(
    df: DataFrame,
    strata: str | None,
    cuts: dict,
    labels: Sequence,
    out_col: str,
    seed: int = DEFAULT_SEED,
    salt: str = "split",
    keys: Sequence[str] = ("file_id", "line_no"),
    counts: dict | None = None,
) -> DataFrame:
    """Labels each row by its 1-based hash rank r within its stratum: ``labels[i]`` for the
    first i with r <= cuts[stratum][i]; the last cut of a stratum must be its row count.

    ``strata=None`` treats all rows as one stratum (key ``None`` in ``cuts``).
    """
    spark = df.sparkSession
    if strata is None:
        work, s_col = df.withColumn("_stratum", F.lit(ALL_ROWS)), "_stratum"
        cuts = {ALL_ROWS: cuts[None]}
        counts = {ALL_ROWS: counts[None]} if counts is not None else None
    else:
        work, s_col = df, strata
    counts = counts if counts is not None else stratum_counts(work, s_col)
    buckets = BUCKETS
    h = row_hash(seed, salt, keys)
    hashed = work.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)).cast("int"))

    per_bucket = hashed.groupBy(s_col, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = per_bucket.withColumn(
        "_off",
        F.coalesce(F.sum("_cnt").over(Window.partitionBy(s_col).orderBy("_b")
                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    cut_rows = [(k, [int(x) for x in v]) for k, v in cuts.items()]
    cut_df = spark.createDataFrame(cut_rows, f"{s_col} string, _cuts array<bigint>")
    label_arr = F.array(*[F.lit(x) for x in labels])

    def label_for(rank: Column) -> Column:
        idx = F.size(F.filter("_cuts", lambda c: c < rank))
        return F.get(label_arr, idx)

    lo = F.col("_off") + 1
    hi = F.col("_off") + F.col("_cnt")
    info = offsets.join(cut_df, s_col, "left").select(
        s_col, "_b", "_off", "_cuts",
        F.when(label_for(lo) == label_for(hi), label_for(lo)).alias("_whole"),
    )
    # One row per (stratum, bucket): bounded by the strata count times ``buckets``.
    joined = hashed.join(F.broadcast(info), [s_col, "_b"])
    whole = joined.where(F.col("_whole").isNotNull()).withColumn(out_col, F.col("_whole"))
    edge = joined.where(F.col("_whole").isNull())
    rank = F.col("_off") + F.row_number().over(
        Window.partitionBy(s_col, "_b").orderBy("_h", *keys)
    )
    edge = edge.withColumn("_r", rank).withColumn(out_col, label_for(F.col("_r")))
    cols = [*df.columns, out_col]
    return whole.select(*cols).unionByName(edge.select(*cols))


def rank_in_strata(df: DataFrame, strata: str, seed: int = DEFAULT_SEED, salt: str = "rank",
                   keys: Sequence[str] = ("file_id", "line_no"), counts: dict | None = None) -> DataFrame:
    """Adds ``_rank``: each row's 1-based position in its stratum's seeded hash order.
    Every row is ranked, with windows over (stratum, hash bucket) partitions only."""
    counts = counts if counts is not None else stratum_counts(df, strata)
    buckets = BUCKETS
    hashed = df.withColumn("_h", row_hash(seed, salt, keys)).withColumn(
        "_b", F.pmod(F.col("_h"), F.lit(buckets)).cast("int")
    )
    per_bucket = hashed.groupBy(strata, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = per_bucket.select(
        strata, "_b",
        F.coalesce(F.sum("_cnt").over(Window.partitionBy(strata).orderBy("_b")
                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    joined = hashed.join(F.broadcast(offsets), [strata, "_b"])
    ranked = joined.withColumn(
        "_rank", F.col("_off") + F.row_number().over(Window.partitionBy(strata, "_b").orderBy("_h", *keys))
    )
    return ranked.drop("_h", "_b", "_off")


def _check_min_rows(counts: dict[str, int], minimum: int, what: str) -> None:
    small = sorted(c for c, n in counts.items() if n < minimum)
    if small:
        raise ValueError(f"{what} needs at least {minimum} rows per class; too few in: {', '.join(map(str, small))}")


def sample_n(df: DataFrame, n: int, seed: int = DEFAULT_SEED, keys: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """Exactly min(n, N) rows without replacement, each occurrence a separate row."""
    total = df.count()
    take = min(n, total)
    labelled = assign_by_rank(df, None, {None: [take, total]}, [True, False], "_keep", seed, "sample", keys,
                              counts={None: total})
    return labelled.where("_keep").drop("_keep")


def stratified_sample(df: DataFrame, strata: str, n: int, seed: int = DEFAULT_SEED,
                      keys: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """Exactly min(n, N) rows in class proportion (the unsampled part is shared out exactly)."""
    counts = stratum_counts(df, strata)
    _check_min_rows(counts, 2, "stratified sampling")
    total = sum(counts.values())
    rest = largest_remainder(counts, total - min(n, total))
    cuts = {c: [counts[c] - rest[c], counts[c]] for c in counts}
    labelled = assign_by_rank(df, strata, cuts, [True, False], "_keep", seed, "stratified-sample", keys, counts)
    return labelled.where("_keep").drop("_keep")


def holdout_sizes(counts: dict[str, int], test_fraction) -> dict[str, int]:
    total = sum(counts.values())
    return largest_remainder(counts, total - ceil_fraction(total, test_fraction))


def stratified_holdout(df: DataFrame, strata: str, test_fraction=0.2, seed: int = DEFAULT_SEED,
                       keys: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """Adds split 'train' or 'test': test holds ceil(fraction * N) rows, shared out by class."""
    counts = stratum_counts(df, strata)
    _check_min_rows(counts, 2, "a stratified split")
    train = holdout_sizes(counts, test_fraction)
    cuts = {c: [train[c], counts[c]] for c in counts}
    return assign_by_rank(df, strata, cuts, ["train", "test"], "split", seed, "holdout", keys, counts)


def three_way_sizes(counts: dict[str, int], held_fraction=0.3, test_share=0.5) -> dict[str, tuple[int, int, int]]:
    """(train, val, test) per class: held-out ceil(0.3 N) first, then test ceil(0.5 M) of it."""
    train = holdout_sizes(counts, held_fraction)
    held = {c: counts[c] - train[c] for c in counts}
    m = sum(held.values())
    val = largest_remainder(held, m - ceil_fraction(m, test_share))
    return {c: (train[c], val[c], held[c] - val[c]) for c in counts}


def stratified_split(df: DataFrame, strata: str, seed: int = DEFAULT_SEED, keys: Sequence[str] = ("file_id", "line_no"),
                     counts: dict | None = None, minimum: int = 2) -> DataFrame:
    """Adds split 'train', 'val' or 'test' in 70/15/15 proportions, exact per class. Classes need
    ``minimum`` rows; a class of one row is in one split only."""
    counts = counts if counts is not None else stratum_counts(df, strata)
    _check_min_rows(counts, minimum, "a stratified split")
    sizes = three_way_sizes(counts)
    cuts = {c: [t, t + v, t + v + s] for c, (t, v, s) in sizes.items()}
    return assign_by_rank(df, strata, cuts, ["train", "val", "test"], "split", seed, "split", keys, counts)


def stratified_folds(df: DataFrame, strata: str, k: int = 5, seed: int = DEFAULT_SEED,
                     keys: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """Adds fold 1..k; per class fold sizes differ by at most 1, and each class starts where
    the previous one (by name) stopped, so overall sizes differ by at most 1 as well."""
    counts = stratum_counts(df, strata)
    _check_min_rows(counts, k, f"{k}-fold assignment")
    offsets, running = {}, 0
    for c in sorted(counts):
        offsets[c] = running % k
        running += counts[c]
    off_df = df.sparkSession.createDataFrame(list(offsets.items()), f"{strata} string, _class_off int")
    ranked = rank_in_strata(df, strata, seed, "folds", keys, counts).join(F.broadcast(off_df), strata)
    fold = (F.pmod(F.col("_class_off") + F.col("_rank") - 1, F.lit(k)) + 1).cast("int")
    return ranked.withColumn("fold", fold).select(*df.columns, "fold")

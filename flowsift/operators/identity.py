"""Identities for rows of a table without a key, from their content alone.

Rows of equal content get one 128-bit fingerprint. Copies are numbered in the order of their
delivery: a window numbers them inside one stretch of lines of one file, and running sums over
counts per stretch continue the numbers from file to file. No task gathers all copies of a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lines of a file whose copies one window numbers.
STRETCH_LINES = 100_000


def content_fingerprint(columns: Sequence[str]) -> Column:
    """128 bits as hex text, equal for rows that are equal in all columns. Nulls are equal, and
    so are -0.0 and 0.0. A hash passes over nulls, so a text of their places goes in with it."""
    places = F.concat(*[F.when(F.col(c).isNull(), "n").otherwise("v") for c in columns])
    return F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(seed), places, *columns)), 16, "0") for seed in ("first", "second")])


def with_copy_numbers(rows: DataFrame, content: str, file: str = "file_id", line: str = "line_no", stretch_lines: int = STRETCH_LINES) -> DataFrame:
    """Adds copy: 1, 2, ... among the rows of equal content, by file and then line. Rows that
    are equal in both get successive numbers."""
    rows = rows.withColumn("_stretch", F.floor(F.col(line) / stretch_lines))
    stretch = [content, file, "_stretch"]
    before = Window.partitionBy(content).orderBy(file, "_stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*stretch).agg(F.count(F.lit(1)).alias("_n"))
    # Most contents occur in one stretch only; their numbers start at 1 without a lookup.
    continued = counts.withColumn("_before", F.sum("_n").over(before)).where("_before is not null").drop("_n")
    inside = F.row_number().over(Window.partitionBy(*stretch).orderBy(line))
    numbered = rows.withColumn("_inside", inside).join(continued, stretch, "left")
    return numbered.withColumn("copy", (F.coalesce("_before", F.lit(0)) + F.col("_inside")).cast("long")).drop("_stretch", "_inside", "_before")

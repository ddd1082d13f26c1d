"""Null-safe numeric column expressions for dirty flow features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; infinities and ordinary values are kept."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def zero_normalised(c: Column | str) -> Column:
    """Maps -0.0 to 0.0 so both compare and group as one value."""
    x = _col(c)
    return F.when(x == 0, F.lit(0.0)).otherwise(x)


def is_missing(c: Column | str) -> Column:
    """True for null or NaN."""
    x = _col(c)
    return x.isNull() | F.isnan(x)


def is_infinite(c: Column | str) -> Column:
    """True for +Infinity or -Infinity; false for null."""
    x = _col(c)
    return F.coalesce(F.abs(x) == F.lit(float("inf")), F.lit(False))


def clip_lower(c: Column | str, lower: float) -> Column:
    """Raises values below `lower` to `lower`; null stays null."""
    x = _col(c)
    return F.when(x < lower, F.lit(float(lower))).otherwise(x)


def clip_upper(c: Column | str, upper: Column) -> Column:
    """Lowers values above `upper` to it; null stays null."""
    x = _col(c)
    return F.when(x > upper, upper).otherwise(x)


def round_half_even(c: Column | str) -> Column:
    """Rounds half to even (2.5 -> 2, 3.5 -> 4) and casts to a long; null stays null, and NaN
    and infinities become null."""
    x = _col(c)
    return F.when(~F.isnan(x) & ~is_infinite(x), F.bround(x, 0)).cast("long")


def is_whole(c: Column | str) -> Column:
    """True for finite values with no fractional part; false for null, NaN and infinities."""
    x = _col(c)
    return F.coalesce((x % 1 == 0) & ~is_infinite(x), F.lit(False))


def is_fractional_value(c: Column | str) -> Column:
    """True for non-null values with a fractional part (null gives false)."""
    x = _col(c)
    return x.isNotNull() & ~is_whole(x)

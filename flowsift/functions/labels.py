"""Column expressions that derive labels and run names from strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsift.schema import CAPTURE_SUFFIX, CATEGORY_RULES, UNKNOWN_CATEGORY

_DAY_FOLDERS = r"(?:^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+/[^/]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_of(source_file: Column | str) -> Column:
    """Traffic category of a capture file name: the first rule name it contains (case-sensitive)."""
    name = _col(source_file)
    expr = None
    for label in CATEGORY_RULES:
        cond = name.contains(label)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_CATEGORY))


def attack_type_of(source_file: Column | str) -> Column:
    """Attack type of a capture file name: the name with every literal capture suffix removed."""
    return F.replace(_col(source_file), F.lit(CAPTURE_SUFFIX), F.lit(""))


def base_name_of(path: Column | str) -> Column:
    """Last '/'-separated segment of a path."""
    return F.substring_index(_col(path), "/", -1)


def base_model_of(run_name: Column | str) -> Column:
    """Model name of a run name: the text before the first ' (' (the whole name if absent)."""
    return F.substring_index(_col(run_name), " (", 1)


def fold_number_of(run_name: Column | str) -> Column:
    """Fold number of a cross-validation run name ('RF (CV Fold 3)' -> 3), else null."""
    digits = F.regexp_extract(_col(run_name), r"Fold ([0-9]+)", 1)
    return F.when(digits != "", digits.cast("int"))


def capture_date(path: Column | str) -> Column:
    """Date from the yyyy/mm/dd folders just before the run folder, or null."""
    p = _col(path)
    parts = [F.regexp_extract(p, _DAY_FOLDERS, i) for i in (1, 2, 3)]
    text = F.concat_ws("-", *parts)
    return F.when(parts[0] != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))

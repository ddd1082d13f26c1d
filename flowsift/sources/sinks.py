"""Writers for results: split tables and small report tables, plus by-name unions of
capture tables whose columns differ."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, NumericType, StructType


def _csv_ready(df: DataFrame) -> DataFrame:
    """Array, map and struct columns as JSON text, which CSV can hold."""
    complex_types = (ArrayType, MapType, StructType)
    return df.select(*[F.to_json(f.name).alias(f.name) if isinstance(f.dataType, complex_types) else F.col(f.name)
                       for f in df.schema.fields])


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Writes a result table, overwriting; CSV gets one header row per file and JSON text for
    nested columns."""
    if fmt == "csv":
        df = _csv_ready(df)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.format(fmt).save(path)


def write_report(df: DataFrame, path: str, fmt: str = "csv", single_file: bool = False) -> None:
    """Writes a report table; ``single_file`` is for reports of bounded size (statistics, top-k
    rows, model comparison), which one task then writes."""
    write_table(df.coalesce(1) if single_file else df, path, fmt)


def union_captures(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column absent from a frame is null there; repeats stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = (), exclude_prefix: str | None = None) -> list[str]:
    """Numeric columns in table order, leaving out named columns and a name prefix."""
    skip = set(exclude)
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in skip
        and not (exclude_prefix and f.name.startswith(exclude_prefix))
    ]


def write_reports(reports: dict[str, DataFrame], folder: str, fmt: str = "csv") -> None:
    """Writes every table of a job's report under ``folder``, one sub-folder per name."""
    for name, df in reports.items():
        write_report(df, f"{folder.rstrip('/')}/{name}", fmt)

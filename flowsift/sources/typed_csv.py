"""Reading headed CSV files with any columns: types are inferred from all cells, and files are
united by column name.

Every cell is missing, a whole number, another number or a text. Counts of these kinds per file
and column add up on the executors, so the type of a column in one file, in all files or after
more files have landed follows from the same sums. Cells are separated by commas, without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.sources.captures_csv import MISSING_TOKENS

CSV_GLOB = "*.csv"
_WHOLE = r"^-?[0-9]{1,18}$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = r"^[+-]?[iI]nf(inity)?$"


def _files(spark: SparkSession, folder: str, pattern: str) -> tuple[DataFrame, DataFrame]:
    """Per file its column names (file_path, names), and its data lines (file_path, cells)."""
    lines = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").text(folder).select(
        "value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"))
    # A header is the first line of its file's first block.
    heads = lines.where("block = 0").groupBy("file_path").agg(F.min(F.struct("id", "value")).alias("head"))
    heads = heads.select("file_path", F.col("head.id").alias("head_id"), F.split("head.value", ",", -1).alias("names"))
    data = lines.join(heads.select("file_path", "head_id"), "file_path").where("block > 0 or id <> head_id")
    return heads.drop("head_id"), data.select("file_path", F.split("value", ",", -1).alias("cells"))


def _type(text: Column, other: Column) -> Column:
    """The narrowest type that holds cells of which some are texts or not whole numbers."""
    return F.when(text, "string").when(other, "double").otherwise("bigint")


def column_types(spark: SparkSession, folder: str, pattern: str = CSV_GLOB) -> DataFrame:
    """One row per file and column: file_path, position (from 1), column, rows, missing_cells,
    text_cells (neither missing nor a number), type in this file and table_type over all files
    that have a column of this name. Files that hold only a header are included; a column
    without a filled cell is a double."""
    heads, data = _files(spark, folder, pattern)
    named = heads.select("file_path", F.posexplode("names").alias("at", "column"))
    # A line that ends early lacks its last cells.
    width = heads.select("file_path", F.size("names").alias("width"))
    cells = data.join(width, "file_path").select("file_path", "cells", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("at"))
    cell = F.coalesce(F.get("cells", "at"), F.lit(""))
    missing, number = cell.isin(*MISSING_TOKENS), cell.rlike(_NUMBER) | cell.rlike(_INFINITY)
    counts = cells.groupBy("file_path", "at").agg(F.count("*").alias("rows"), F.count_if(missing).alias("missing_cells"), F.count_if(~missing & ~number).alias("text_cells"),
                                                  F.count_if(cell.rlike(_WHOLE)).alias("whole"))
    found = named.join(counts, ["file_path", "at"], "left").fillna(0, ["rows", "missing_cells", "text_cells", "whole"])
    kinds = found.groupBy("column").agg(*[F.sum(c).alias(f"all_{c}") for c in ("rows", "missing_cells", "text_cells", "whole")])

    def type_of(prefix: str) -> Column:
        filled = F.col(f"{prefix}rows") - F.col(f"{prefix}missing_cells")
        return _type(F.col(f"{prefix}text_cells") > 0, (filled == 0) | (F.col(f"{prefix}whole") < filled))

    return found.join(kinds, "column").select("file_path", (F.col("at") + 1).cast("int").alias("position"), "column", "rows", "missing_cells", "text_cells",
                                              type_of("").alias("type"), type_of("all_").alias("table_type"))


def _value(cell: Column, kind: str) -> Column:
    filled = F.when(~cell.isin(*MISSING_TOKENS), cell)
    if kind != "double":
        return filled.try_cast(kind)
    infinity = F.when(filled.startswith("-"), float("-inf")).otherwise(float("inf"))
    return F.when(filled.rlike(_INFINITY), infinity).otherwise(filled.try_cast("double"))


def read_typed_csv(spark: SparkSession, folder: str, pattern: str = CSV_GLOB, types: DataFrame | None = None) -> DataFrame:
    """The rows of all files as one table: _file_path, then every column that any file names, by
    exact name, in its type over all files. Columns that a file lacks are null in its rows; of
    equal names in one header the first counts. ``types`` takes column_types() if known."""
    types = column_types(spark, folder, pattern) if types is None else types
    # One entry per column name, as many as the table has columns.
    kinds = types.groupBy("column").agg(F.first("table_type").alias("kind"), F.min("position").alias("position")).orderBy("position", "column").collect()
    heads, data = _files(spark, folder, pattern)
    places = heads.select("file_path", F.array(*[F.array_position("names", F.lit(k["column"])).cast("int") for k in kinds]).alias("places"))
    rows = data.join(places, "file_path")

    def cell(i: int) -> Column:
        at = F.get("places", F.lit(i))
        return F.when(at > 0, F.get("cells", at - 1))

    return rows.select(F.col("file_path").alias("_file_path"), *[_value(cell(i), k["kind"]).alias(k["column"]) for i, k in enumerate(kinds)])

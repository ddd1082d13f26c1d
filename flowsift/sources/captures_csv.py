"""Reading headed capture CSV files whose headers differ in order and content.

A plain multi-file CSV read binds columns by position, so a file headed ``b,a`` would be read
swapped. Here every file is read as text lines with its path; each file's header is its
first line (the smallest row id in the file's first block); line numbers come from per-block
row counts turned into running offsets (one small row per block); and every feature column is
taken from the cell at the position its name has in that file's own header. Files of any size
are split into blocks and read in parallel; no file passes through one task or the driver.

Missing-value tokens (empty, NA, NaN, nan) become null; inf and -inf become infinities. A
column absent from a file's header is null there, and names that are not features are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsift.schema import FEATURES

CAPTURE_GLOB = "*_train.pcap.csv"
MISSING_TOKENS = ("", "NA", "NaN", "nan")


def _file_name(path: Column) -> Column:
    """Base name of a file URI, percent-decoded with a literal '+' kept."""
    raw = F.substring_index(path, "/", -1)
    return F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))


def with_source_file(df: DataFrame) -> DataFrame:
    """Adds source_file, the base name of the file each row was read from (file sources only)."""
    return df.withColumn("source_file", _file_name(F.col("_metadata.file_path")))


def _lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return (
        spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").text(folder)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )


def capture_headers(spark: SparkSession, folder: str, pattern: str = CAPTURE_GLOB) -> DataFrame:
    """One row per capture file, header-only files included: file_path, file_id (the parent
    folder's name when numeric), source_file and header (the first line, verbatim)."""
    first_block = _lines(spark, folder, pattern).where(F.col("block") == 0)
    heads = first_block.groupBy("file_path").agg(F.min_by("value", "_id").alias("header"))
    parent = F.regexp_extract("file_path", r"/([0-9]+)/[^/]+$", 1)
    return heads.select(
        "file_path",
        F.when(parent != "", parent.cast("long")).alias("file_id"),
        _file_name(F.col("file_path")).alias("source_file"),
        "header",
    )


def header_columns(header: Column) -> Column:
    """The column names of a header's names: lower case, other character runs as '_'."""
    return F.transform(F.split(header, ",", -1), lambda n: F.regexp_replace(F.lower(n), "[^a-z0-9]+", "_"))


def extra_header_names(headers: DataFrame) -> DataFrame:
    """(file_path, extra): header names that name no feature column, per file."""
    names = F.split(F.col("header"), ",", -1)
    extra = F.filter(names, lambda n: ~F.regexp_replace(F.lower(n), "[^a-z0-9]+", "_").isin(*FEATURES))
    return headers.select("file_path", "source_file", extra.alias("extra"))


def read_capture_csv(spark: SparkSession, folder: str, pattern: str = CAPTURE_GLOB) -> DataFrame:
    """Data lines of every capture file under ``folder``: file_id, line_no (line within the
    file, the header being line 1), source_file and the 45 features aligned by name."""
    lines = _lines(spark, folder, pattern)
    blocks = lines.groupBy("file_path", "block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    offsets = blocks.select(
        "file_path", "block", "_first",
        F.coalesce(F.sum("_n").over(Window.partitionBy("file_path").orderBy("block")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    headers = capture_headers(spark, folder, pattern)
    positions = headers.select(
        "file_path", "file_id", "source_file",
        *[F.array_position(header_columns(F.col("header")), f).cast("int").alias(f"_pos_{f}") for f in FEATURES],
    )
    numbered = lines.join(offsets, ["file_path", "block"]).withColumn(
        "line_no", F.col("_offset") + F.col("_id") - F.col("_first") + 1
    ).where(F.col("line_no") > 1)
    # One row per block and one per file: small next to the lines they label.
    cells = numbered.join(positions, "file_path").withColumn("_cells", F.split("value", ",", -1))
    return cells.select("file_id", "line_no", "source_file", *[_parse_at(f) for f in FEATURES])


def _parse_at(feature: str) -> Column:
    """The feature's cell in this file's own column order, parsed; null when absent."""
    pos = F.col(f"_pos_{feature}")
    cell = F.when(pos > 0, F.try_element_at(F.col("_cells"), pos))
    trimmed = F.trim(cell)
    value = (
        F.when(cell.isNull() | trimmed.isin(*MISSING_TOKENS), F.lit(None).cast("double"))
        .when(F.lower(trimmed).isin("inf", "+inf", "infinity"), F.lit(float("inf")))
        .when(F.lower(trimmed).isin("-inf", "-infinity"), F.lit(float("-inf")))
        .otherwise(F.nanvl(trimmed.try_cast("double"), F.lit(None).cast("double")))
    )
    return value.alias(feature)

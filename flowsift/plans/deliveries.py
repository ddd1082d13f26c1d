"""Delivery jobs: manifest line counts, merging re-delivered files into the keyed flow table,
and quarantining invalid rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.operators import deliveries as dl
from flowsift.plans.sql_fragments import FLOWS_CTE, q
from flowsift.schema import FEATURES
from flowsift.session import work_dir
from flowsift.sources.tables import read_capture_files, read_flow_records


def manifest_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: declared versus actual lines, repeats, status and supersession."""
    return dl.manifest_check(read_capture_files(spark, data_dir), read_flow_records(spark, data_dir))


_LATEST_CTE = """lt AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1
                    AS is_latest FROM capture_files)"""

MANIFEST_ROW_COUNT_CHECK_SQL = f"""
WITH {_LATEST_CTE},
pf AS (SELECT file_id, count(DISTINCT line_no) AS actual, count(*) AS n FROM flow_records GROUP BY file_id)
SELECT lt.file_id, lt.path, lt.row_count AS declared, coalesce(pf.actual, 0) AS actual,
       coalesce(pf.n, 0) - coalesce(pf.actual, 0) AS repeated_lines,
       CASE WHEN lt.row_count IS NULL THEN 'undeclared' WHEN coalesce(pf.actual, 0) < lt.row_count THEN 'truncated'
            WHEN coalesce(pf.actual, 0) > lt.row_count THEN 'excess' ELSE 'complete' END AS status,
       NOT lt.is_latest AS superseded
FROM lt LEFT JOIN pf ON lt.file_id = pf.file_id
"""


def delivered_lines(deliveries: DataFrame, flows: DataFrame) -> DataFrame:
    """Flow lines of known deliveries with their path and landing time (the merge input)."""
    return flows.join(deliveries.select("file_id", "path", "landed_at"), "file_id").select(
        "path", "line_no", "file_id", "landed_at", "source_file", *FEATURES
    )


def apply_deliveries(spark: SparkSession, table_path: str, flows: DataFrame,
                     batches: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Merges batches of deliveries into the keyed table at ``table_path`` in turn. A batch is
    the deliveries that landed with it and all that landed so far; their lines are in ``flows``.
    Every merge writes a new version folder and reads it back, so lineage stays short and a
    failed merge leaves the previous version intact. Returns the last version."""
    state = None
    for version, (new, so_far) in enumerate(batches, start=1):
        merged = dl.merge_deliveries(state, delivered_lines(new, flows), so_far)
        out = os.path.join(table_path, f"version={version:06d}")
        merged.write.mode("overwrite").parquet(out)
        state = spark.read.parquet(out)
    return state


def upsert_redelivered_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies deliveries in landing order to the (path, line_no) table, in two batches, then
    applies the whole input again (a no-op), and returns the final table."""
    deliveries = read_capture_files(spark, data_dir)
    cut = deliveries.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5).alias("m")).first()["m"]
    early = deliveries.where(F.unix_micros("landed_at") <= F.lit(cut))
    late = deliveries.where(F.unix_micros("landed_at") > F.lit(cut))
    table = apply_deliveries(spark, work_dir(spark, "flow-table"), read_flow_records(spark, data_dir),
                             [(early, early), (late, deliveries), (deliveries, deliveries)])
    return table.select("path", "line_no", "file_id", "landed_at", "source_file", *FEATURES)


UPSERT_REDELIVERED_CAPTURES_SQL = f"""
WITH {FLOWS_CTE}, {_LATEST_CTE},
d AS (SELECT DISTINCT ON (file_id, line_no) * FROM flows)
SELECT lt.path, d.line_no, d.file_id, lt.landed_at AT TIME ZONE 'UTC' AS landed_at, d.source_file, {", ".join("d." + q(f) for f in FEATURES)}
FROM d JOIN lt ON d.file_id = lt.file_id WHERE lt.is_latest
"""


def quarantine_invalid_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow row as clean or quarantined with the first rule it fails."""
    out = dl.quarantine(read_capture_files(spark, data_dir), read_flow_records(spark, data_dir))
    return out.select("file_id", "line_no", "copy", "status", "reason")


def write_quarantine(spark: SparkSession, data_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Writes clean rows to the clean flow table and quarantined rows with their reason."""
    out = dl.quarantine(read_capture_files(spark, data_dir), read_flow_records(spark, data_dir)).cache()
    out.where("status = 'clean'").drop("status", "reason").write.mode("overwrite").parquet(clean_path)
    out.where("status = 'quarantined'").write.mode("overwrite").parquet(quarantine_path)
    out.unpersist()


_PRESENT = "list_transform(string_split(header, ','), lambda n: regexp_replace(lower(n), '[^a-z0-9]+', '_', 'g'))"
_MISSING = " OR ".join(f"(list_contains(present, '{f}') AND {q(f)} IS NULL)" for f in FEATURES)
_NON_FINITE = " OR ".join(f"coalesce(isinf({q(f)}), false)" for f in FEATURES)

QUARANTINE_INVALID_FLOWS_SQL = f"""
WITH {FLOWS_CTE}, {_LATEST_CTE},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_id, line_no) AS INTEGER) AS copy FROM flows),
j AS (SELECT r.*, lt.file_id IS NOT NULL AS known, lt.is_latest, {_PRESENT} AS present
      FROM r LEFT JOIN lt ON r.file_id = lt.file_id),
c AS (SELECT file_id, line_no, copy,
             CASE WHEN NOT known THEN 'unknown_file' WHEN NOT is_latest THEN 'superseded'
                  WHEN copy > 1 THEN 'repeated_line' WHEN {_MISSING} THEN 'missing_value'
                  WHEN {_NON_FINITE} THEN 'non_finite' END AS reason
      FROM j)
SELECT file_id, line_no, copy, CASE WHEN reason IS NULL THEN 'clean' ELSE 'quarantined' END AS status, reason FROM c
"""

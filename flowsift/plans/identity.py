"""Jobs that tell flows apart by what they hold: stable row ids for the combined capture table,
and splits in which no flow occurs twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.labels import category_of
from flowsift.operators import features as feat
from flowsift.operators import sampling
from flowsift.operators.identity import content_fingerprint, with_copy_numbers
from flowsift.plans.sql_fragments import FLOWS_CTE, category_sql, q
from flowsift.schema import CLEAN_FEATURES, CLIPPED_FEATURE, FEATURES, KEYS, PROTOCOL_FEATURE
from flowsift.sources.tables import read_flow_records


def with_row_ids(flows: DataFrame) -> DataFrame:
    """Keys, source_file, copy and row_id of every row. The id is made of the row's content and
    its copy number, so neither new deliveries nor renumbered ones change the ids there are."""
    rows = flows.select(*KEYS, "source_file", content_fingerprint(("source_file", *FEATURES)).alias("_content"))
    numbered = with_copy_numbers(rows, "_content")
    return numbered.select(*KEYS, "source_file", "copy", F.concat_ws("-", "_content", "copy").alias("row_id"))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable id for every row of the combined capture table, copies included."""
    return with_row_ids(read_flow_records(spark, data_dir)).select(*KEYS, "copy", "row_id")


_CONTENT_SQL = ", ".join(["source_file", *map(q, FEATURES)])

ROW_COPIES_SQL = f"""
WITH {FLOWS_CTE}
SELECT file_id, line_no, row_number() OVER (PARTITION BY {_CONTENT_SQL} ORDER BY file_id, line_no) AS copy FROM flows
"""


def distinct_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flow that is distinct after cleaning: its first occurrence, the number of rows
    that are this flow, and the first and last category among them."""
    clean = feat.clean_flow_features(read_flow_records(spark, data_dir))
    rows = clean.select(F.struct(*KEYS).alias("first"), category_of("source_file").alias("category"), content_fingerprint(("protocol_code", *CLEAN_FEATURES)).alias("flow"))
    return rows.groupBy("flow").agg(F.min("first").alias("first"), F.min("category").alias("category"), F.max("category").alias("other_category"),
                                    F.count(F.lit(1)).alias("occurrences"))


def split_distinct_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct flow once, split 70/15/15 by category, so that no test row is a copy of a
    training row. Flows found in more than one category are left out."""
    flows = distinct_flows(spark, data_dir).where("category = other_category").select("first.*", "category", "occurrences")
    return sampling.stratified_split(flows, "category", minimum=1)


_CLEAN_SQL = ", ".join(
    [f"CAST(round_even(CASE WHEN isinf({q(PROTOCOL_FEATURE)}) THEN NULL ELSE {q(PROTOCOL_FEATURE)} END, 0) AS BIGINT) AS protocol_code"]
    + [f"CAST(CASE WHEN {q(f)} < 0 AND '{f}' = '{CLIPPED_FEATURE}' THEN 0 ELSE {q(f)} END AS FLOAT) AS {q(f)}" for f in CLEAN_FEATURES])

DISTINCT_FLOWS_SQL = f"""
WITH {FLOWS_CTE},
clean AS (SELECT file_id, line_no, {category_sql()} AS category, {_CLEAN_SQL} FROM flows)
SELECT min(struct_pack(file_id := file_id, line_no := line_no)).file_id AS file_id, min(struct_pack(file_id := file_id, line_no := line_no)).line_no AS line_no,
       min(category) AS category, count(*) AS occurrences
FROM clean GROUP BY protocol_code, {", ".join(map(q, CLEAN_FEATURES))} HAVING count(DISTINCT category) = 1
"""


def contradictory_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the split of distinct flows leaves out: (category, flows, rows), the flows that occur
    in this and another category and their rows in this one."""
    clean = feat.clean_flow_features(read_flow_records(spark, data_dir))
    rows = clean.select(category_of("source_file").alias("category"), content_fingerprint(("protocol_code", *CLEAN_FEATURES)).alias("flow"))
    each = rows.groupBy("flow", "category").agg(F.count(F.lit(1)).alias("rows"))
    # At most one entry per category, of which there are seven.
    found = each.groupBy("flow").agg(F.collect_list(F.struct("category", "rows")).alias("found")).where(F.size("found") > 1)
    return found.select(F.inline("found")).groupBy("category").agg(F.count(F.lit(1)).alias("flows"), F.sum("rows").alias("rows"))


def distinct_split_report(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The split of distinct flows and the flows that it leaves out."""
    return {"flows": split_distinct_flows(spark, data_dir), "left_out": contradictory_flows(spark, data_dir)}

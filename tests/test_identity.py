"""Row ids and splits of distinct flows: against SQL, and their laws."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from flowsift.operators import sampling
from flowsift.operators.identity import content_fingerprint, with_copy_numbers
from flowsift.plans import identity
from flowsift.sources.tables import read_flow_records


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_copies_match_sql(spark, folder):
    ids = identity.assign_row_ids(spark, data_dir(folder))
    assert_same_rows(ids.drop("row_id"), identity.ROW_COPIES_SQL, data_dir(folder))
    assert ids.select("row_id").distinct().count() == ids.count()


def test_ids_outlive_new_and_renumbered_deliveries(spark):
    flows = read_flow_records(spark, data_dir("odd"))
    ids = lambda rows: Counter(r["row_id"] for r in identity.with_row_ids(rows).collect())
    before = ids(flows)
    assert ids(flows.withColumn("file_id", F.col("file_id") * 7 % 1_000_003).repartition(5)) == before
    later = flows.unionByName(flows.limit(50).withColumn("file_id", F.col("file_id") + 10**9))
    assert before <= ids(later)


def test_copies_continue_between_stretches(spark):
    rows = [(f, n) for f in (3, 1, 2) for n in range(40)] + [(1, 5)] * 2
    numbered = with_copy_numbers(spark.createDataFrame(rows, "file_id long, line_no long").withColumn("content", F.lit("same")), "content", stretch_lines=7)
    assert [r["copy"] for r in numbered.orderBy("file_id", "line_no", "copy").collect()] == list(range(1, 123))


def test_fingerprint_knows_where_nulls_are(spark):
    rows = spark.createDataFrame([(None, 5.0), (5.0, None), (0.0, 1.0), (-0.0, 1.0)], "a double, b double")
    found = [r[0] for r in rows.select(content_fingerprint(["a", "b"])).collect()]
    assert found[0] != found[1] and found[2] == found[3] and len(found[0]) == 32


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_flows_match_sql(spark, folder):
    split = identity.split_distinct_flows(spark, data_dir(folder))
    assert_same_rows(split.drop("split"), identity.DISTINCT_FLOWS_SQL, data_dir(folder))
    rows = split.collect()
    counts = Counter(r["category"] for r in rows)
    sizes = Counter((r["category"], r["split"]) for r in rows)
    for category, expected in sampling.three_way_sizes(dict(counts)).items():
        assert tuple(sizes[category, s] for s in ("train", "val", "test")) == expected


def test_repeated_rows_only_change_occurrences(spark, tmp_path):
    flows = spark.read.parquet(f"{data_dir('sf0.001')}/flow_records.parquet")
    flows.unionByName(flows.where("line_no % 3 = 0")).write.parquet(str(tmp_path / "flow_records.parquet"))
    before, after = ({(r["file_id"], r["line_no"]): (r["category"], r["split"]) for r in identity.split_distinct_flows(spark, d).collect()} for d in (data_dir("sf0.001"), str(tmp_path)))
    assert before == after
    left_out = identity.contradictory_flows(spark, str(tmp_path)).collect()
    kept = identity.split_distinct_flows(spark, str(tmp_path)).agg(F.sum("occurrences")).first()[0]
    assert kept + sum(r["rows"] for r in left_out) == spark.read.parquet(str(tmp_path / "flow_records.parquet")).count()

"""Preparation jobs: cleaning, scaling and label statements in SQL; exact split sizes and
repeatability as properties; the worked examples of each rule."""

from __future__ import annotations

import struct
from collections import Counter

import pytest

from conftest import assert_same_rows, data_dir
from flowsift.operators import features as feat
from flowsift.operators import sampling
from flowsift.plans import preprocessing as pp

CASES = [
    (pp.clean_flow_features, pp.CLEAN_FLOW_FEATURES_SQL),
    (pp.cap_log_header_length, pp.CAP_LOG_HEADER_LENGTH_SQL),
    (pp.robust_scale_features, pp.ROBUST_SCALE_FEATURES_SQL),
    (pp.encode_labels, pp.ENCODE_LABELS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    directory = data_dir(folder)
    assert_same_rows(job(spark, directory), sql, directory)


def test_largest_remainder_rule():
    assert sampling.largest_remainder({"a": 5, "b": 3, "c": 2}, 7) == {"a": 4, "b": 2, "c": 1}
    assert sampling.ceil_fraction(10, "0.3") == 3
    sizes = sampling.three_way_sizes({"Benign": 1200, "DDoS": 4000, "DoS": 2400, "MQTT": 1600,
                                      "Recon": 600, "Spoofing": 200})
    assert sizes["Benign"] == (840, 180, 180) and sizes["Spoofing"] == (140, 30, 30)


def test_cap_at_quantile_example(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "x double")
    out = sorted(r["capped"] for r in feat.cap_and_log(df, "x").collect())
    assert out == pytest.approx([1, 2, 3, 8.95])


def test_robust_scale_examples(spark):
    df = spark.createDataFrame([(float(v), 0.0 if i else 1.0) for i, v in enumerate((1, 2, 3, 4, 10, 11, 12, 20))],
                               "x double, flag double")
    fitted = {r["feature"]: r for r in feat.fit_robust_scaler(df, ["x", "flag"]).collect()}
    assert fitted["x"]["median"] == 7 and fitted["x"]["scale"] == 8.5
    assert fitted["flag"]["median"] == 0 and fitted["flag"]["scale"] == 1
    scaled = feat.apply_robust_scaler(df, feat.scaler_params(feat.fit_robust_scaler(df, ["x", "flag"])), "double")
    assert max(r["x"] for r in scaled.collect()) == pytest.approx(1.529412, abs=1e-6)
    assert sorted(r["flag"] for r in scaled.collect()) == [0.0] * 7 + [1.0]


def test_one_hot_numeric_order(spark):
    df = spark.createDataFrame([(10,), (2,), (1,), (None,)], "protocol_code long")
    codes = feat.protocol_vocabulary(df)
    out = feat.one_hot(df, codes)
    assert out.columns == ["Proto_1", "Proto_2", "Proto_10"]
    assert sorted(tuple(r) for r in out.collect()) == [(0, 0, 0), (0, 0, 1), (0, 1, 0), (1, 0, 0)]


def _sizes(df, col):
    return Counter((r["category"], r[col]) for r in df.collect())


def test_split_is_exact_and_repeatable(spark):
    directory = data_dir("odd")
    a = pp.stratified_split(spark, directory)
    rows = a.collect()
    n = len(rows)
    counts = Counter(r["category"] for r in rows)
    expected = sampling.three_way_sizes(dict(counts))
    got = _sizes(a, "split")
    for c, (t, v, s) in expected.items():
        assert (got[(c, "train")], got[(c, "val")], got[(c, "test")]) == (t, v, s)
    assert n == spark.read.parquet(f"{directory}/flow_records.parquet").count()
    b = pp.stratified_split(spark, directory).repartition(7)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))


def test_holdout_and_sample_sizes(spark):
    directory = data_dir("odd")
    hold = pp.stratified_holdout(spark, directory)
    counts = Counter(r["category"] for r in hold.collect())
    n = sum(counts.values())
    train = sampling.largest_remainder(dict(counts), n - sampling.ceil_fraction(n, "0.2"))
    got = _sizes(hold, "split")
    assert all(got[(c, "train")] == train[c] for c in counts)
    sample = pp.stratified_sample(spark, directory)
    assert sample.count() == min(10000, n)
    simple = pp.sample_rows(spark, directory)
    assert simple.count() == min(100000, n)


def test_folds_balanced(spark):
    folds = pp.stratified_folds(spark, data_dir("odd"))
    per = _sizes(folds, "fold")
    for c in {k[0] for k in per}:
        sizes = [per[(c, f)] for f in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1
    overall = Counter(r["fold"] for r in folds.collect())
    assert max(overall.values()) - min(overall.values()) <= 1


def test_sample_n_small_input(spark):
    # Made-up keys with repeated occurrences, to check each copy is drawn at most once.
    rows = [(1, i % 7) for i in range(50)]
    df = spark.createDataFrame(rows, "file_id long, line_no long")
    assert sampling.sample_n(df, 20).count() == 20
    assert sampling.sample_n(df, 500).count() == 50


def test_class_weights_law(spark):
    w = pp.class_weights(spark, data_dir("sf0.01")).collect()
    n = sum(r["rows"] for r in w)
    assert sum(r["weight"] * r["rows"] for r in w) == pytest.approx(n)


def test_written_splits_audits(spark):
    directory = data_dir("sf0.001")
    splits, _ = pp.current_splits(spark, directory)
    n = spark.read.parquet(f"{directory}/flow_records.parquet").count()
    sizes = {r["split"]: r for r in pp.sizes_of_splits(splits).collect()}
    assert sizes["all"]["rows"] == n
    assert sizes["train"]["rows"] + sizes["val"]["rows"] + sizes["test"]["rows"] == n
    contract = pp.split_column_check(splits.where("split = 'train'")).collect()
    names = [r["column"] for r in contract]
    assert "header_length" not in names and "protocol_type" not in names
    for r in contract:
        if r["kind"] == "indicator":
            assert set(r["distinct_values"]) <= {0, 1}
    shares = pp.label_shares(splits).collect()
    for s in ("train", "val", "test"):
        cat = [r for r in shares if r["split"] == s and r["label_kind"] == "category"]
        assert sum(r["rows"] for r in cat) == sizes[s]["rows"]
        assert abs(sum(r["pct"] for r in cat) - 100) < 0.1
    nulls = {r["split"]: r for r in pp.null_cells_of_splits(splits).collect()}
    assert sum(r["rows"] for r in nulls.values()) == n and all(r["null_cells"] >= 0 for r in nulls.values())
    vectors = pp.feature_vectors(splits)
    row = vectors.first()
    assert len(row["features"]) == len(splits.columns) - 5
    assert vectors.count() == n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sizes_and_weights_match_sql(spark, folder):
    directory = data_dir(folder)
    assert_same_rows(pp.class_weights(spark, directory), pp.CLASS_WEIGHTS_SQL, directory)
    assert_same_rows(pp.split_sizes(spark, directory), pp.SPLIT_SIZES_SQL, directory)


def test_drop_and_downcast_features(spark):
    df = spark.createDataFrame([(1, 0.1, None, "a")], "line_no long, rate double, iat double, name string")
    assert feat.drop_features(df, ["iat", "absent"]).columns == ["line_no", "rate", "name"]
    cast = feat.downcast_features(df, ["iat", "rate"])
    assert cast.dtypes == [("line_no", "bigint"), ("rate", "float"), ("iat", "float"), ("name", "string")]
    assert tuple(cast.first()) == (1, struct.unpack("f", struct.pack("f", 0.1))[0], None, "a")

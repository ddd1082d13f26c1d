"""Typed reading of CSV files with unknown columns. The files are made up for the test."""

from __future__ import annotations

from flowsift.sources.typed_csv import column_types, read_typed_csv


def test_types_and_union_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,what,gone\n1,1.5,tcp,\n-2,inf,7,NA\n,3,1d,nan\n")
    (tmp_path / "b.csv").write_text("x,n,More\n4,5.0,1\n-inf,6\n")
    (tmp_path / "c.csv").write_text("n,only\n")
    types = column_types(spark, str(tmp_path))
    found = {(r.file_path[-5], r.column): tuple(r)[3:] for r in types.collect()}
    assert found == {
        ("a", "n"): (3, 1, 0, "bigint", "double"), ("a", "x"): (3, 0, 0, "double", "double"), ("a", "what"): (3, 0, 2, "string", "string"),
        ("a", "gone"): (3, 3, 0, "double", "double"), ("b", "x"): (2, 0, 0, "double", "double"), ("b", "n"): (2, 0, 0, "double", "double"),
        ("b", "More"): (2, 1, 0, "bigint", "bigint"), ("c", "n"): (0, 0, 0, "double", "double"), ("c", "only"): (0, 0, 0, "double", "double")}
    table = read_typed_csv(spark, str(tmp_path))
    assert dict(table.dtypes) == {"_file_path": "string", "n": "double", "x": "double", "what": "string", "gone": "double", "More": "bigint", "only": "double"}
    rows = {(r._file_path[-5], r.n, r.x, r.what, r.gone, r.More, r.only) for r in table.collect()}
    inf = float("inf")
    assert rows == {("a", 1, 1.5, "tcp", None, None, None), ("a", -2, inf, "7", None, None, None), ("a", None, 3, "1d", None, None, None),
                    ("b", 5, 4, None, None, 1, None), ("b", 6, -inf, None, None, None, None)}

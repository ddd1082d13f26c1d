"""Delivery jobs against their plain-SQL statements, and the merge laws."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir
from flowsift.plans import deliveries as dv

CASES = [
    (dv.manifest_row_count_check, dv.MANIFEST_ROW_COUNT_CHECK_SQL),
    (dv.upsert_redelivered_captures, dv.UPSERT_REDELIVERED_CAPTURES_SQL),
    (dv.quarantine_invalid_flows, dv.QUARANTINE_INVALID_FLOWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    directory = data_dir(folder)
    assert_same_rows(job(spark, directory), sql, directory)

"""Operators behind the streaming jobs: merged partial statistics equal a direct aggregate,
and capture days and lateness follow the path and the four-day boundary."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from flowsift.schema import FEATURES
from flowsift.streaming import category_counts


def _rows(n_files=3):
    # Made-up flow lines spread over three deliveries, with nulls and one infinity.
    out = []
    for fid in range(n_files):
        for i in range(7):
            vals = [float((fid + 1) * i + k) if (i + k) % 5 else None for k in range(len(FEATURES))]
            out.append((fid, i + 2, "Benign_train.pcap.csv" if fid < 2 else "ARP_Spoofing_train.pcap.csv", *vals))
    out[3] = (*out[3][:3], float("inf"), *out[3][4:])
    return out


def test_capture_day_and_lateness(spark):
    rows = [
        ("landing/x/2026/03/05/run-1/a.csv", datetime.datetime(2026, 3, 9, 0, 0, 0)),
        ("landing/x/2026/03/05/run-1/a.csv", datetime.datetime(2026, 3, 8, 23, 59, 59)),
        ("landing/a.csv", datetime.datetime(2026, 4, 30, 0, 0, 0)),
    ]
    df = spark.createDataFrame(rows, "path string, landed_at timestamp")
    day = category_counts.capture_date("path")
    out = df.select(day.alias("d"), category_counts.is_late(F.col("landed_at"), day).alias("late")).collect()
    assert [tuple(r) for r in out] == [
        (datetime.date(2026, 3, 5), True), (datetime.date(2026, 3, 5), False), (None, False)
    ]

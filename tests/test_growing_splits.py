"""Splits that grow with the landings: sizes per day, and assignments that never change."""

from __future__ import annotations

import collections
import os

import pandas as pd

from conftest import data_dir
from flowsift.operators.sampling import three_way_sizes
from flowsift.plans.growing_splits import grow_splits


def landed(folder: str, deliveries: pd.DataFrame, flows: pd.DataFrame) -> str:
    os.makedirs(folder)
    deliveries.to_parquet(os.path.join(folder, "capture_files.parquet"))
    flows.to_parquet(os.path.join(folder, "flow_records.parquet"))
    return folder


def test_later_landings_change_nothing(spark, tmp_path):
    deliveries = pd.read_parquet(os.path.join(data_dir("odd"), "capture_files.parquet"))[["file_id", "path", "landed_at"]]
    deliveries["landed_at"] = pd.to_datetime(deliveries["landed_at"], utc=True).astype("datetime64[us, UTC]")
    flows = pd.read_parquet(os.path.join(data_dir("odd"), "flow_records.parquet"))[["file_id", "line_no"]]
    end = deliveries["landed_at"].dt.normalize().sort_values().iloc[len(deliveries) // 2]
    first = landed(str(tmp_path / "first"), deliveries[deliveries["landed_at"] < end], flows)
    whole = landed(str(tmp_path / "whole"), deliveries, flows)
    store = str(tmp_path / "store.parquet")
    early = set(map(tuple, grow_splits(spark, first, store).collect()))
    grown = list(map(tuple, grow_splits(spark, whole, store).collect()))
    assert early and early < set(grown) and len(set(grown)) == len(grown)
    assert sorted(grown) == sorted(map(tuple, grow_splits(spark, whole).collect()))

    known = flows.merge(deliveries, on="file_id").groupby(["path", "line_no"])["landed_at"].min()
    assert {(path, line): day for path, line, _, day, _ in grown} == {key: at.date() for key, at in known.items()}
    sizes = collections.defaultdict(collections.Counter)
    for _, _, category, day, split in grown:
        sizes[day][category, split] += 1
    for found in sizes.values():
        counts = collections.Counter()
        for (category, _), n in found.items():
            counts[category] += n
        assert {c: tuple(found[c, s] for s in ("train", "val", "test")) for c in counts} == three_way_sizes(dict(counts))

"""Interrupted writes leave nothing behind that a later run would count."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from marketlens.functions.columns import wall_time
from marketlens.plans.layers import LayerStore
from marketlens.plans.loading import SnapshotLoader
from marketlens.sources.tables import read_table


def test_part_of_an_append_is_not_read(spark, scratch_dir):
    store = LayerStore(spark, scratch_dir)
    store.append("t", spark.range(3))
    store.append("t", spark.range(3, 5))
    # an append that was stopped before its commit
    spark.range(100).write.parquet(f"{scratch_dir}/t/v000000.a000002")
    os.remove(f"{scratch_dir}/t/v000000.a000002/_SUCCESS")
    assert sorted(row.id for row in store.read("t").collect()) == [0, 1, 2, 3, 4]
    store.append("t", spark.range(5, 6))
    assert sorted(row.id for row in store.read("t").collect()) == [0, 1, 2, 3, 4, 5]


def test_merge_after_an_interrupted_append_loses_no_rows(spark, small_dir, scratch_dir):
    files, lines = (read_table(spark, small_dir, name) for name in ("snapshot_files", "snapshot_lines"))
    when = dt.datetime(2024, 5, 1, 12)
    names = sorted(row.file_name for row in files.collect())
    early = files.where(files.file_name <= names[len(names) // 2])

    def merged(folder: str, interrupted: bool) -> list:
        store = LayerStore(spark, f"{scratch_dir}/{folder}")
        loader = SnapshotLoader(store)
        loader.merge_batches(early, lines, when)
        if interrupted:
            # half of some later file's rows, without the commit marker
            half = f"{store.path('raw')}.a000777"
            store.read("raw").limit(20).write.parquet(half)
            os.remove(f"{half}/_SUCCESS")
        loader.merge_batches(files, lines, when)
        return sorted(map(tuple, store.read("raw").collect()), key=str)

    assert merged("stopped", True) == merged("whole", False)


@pytest.fixture
def new_york(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_load_time_ignores_the_host_time_zone(spark, new_york):
    noon = dt.datetime(2024, 5, 1, 12)
    row = spark.range(1).select(wall_time(noon).cast("string").alias("t"), wall_time(None).alias("n")).first()
    assert row.t == "2024-05-01 12:00:00" and row.n is None

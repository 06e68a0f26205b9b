"""Snapshot checks, loads and end-to-end runs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketlens.plans import landing as L
from marketlens.plans.layers import LayerStore
from marketlens.plans.loading import SnapshotLoader, SnapshotLoadError, _repeating_visits
from marketlens.plans.transform import PERFORMANCE_MART_SQL
from tests.helpers import assert_frames_match, assert_matches_sql, duck

CASES = [
    ("latest_snapshot", None),
    ("snapshot_validation", ["file_name"]),
    ("duplicate_count", ["file_name"]),
    ("snapshot_price_revisions", ["symbol", "timestamp"]),
    ("snapshot_scan", ["file_name", "line_no"]),
    ("load_history", ["position"]),
]

RAW_NO_CLOCK = ["id", "symbol", "timestamp", "price", "volume", "market_cap", "extracted_at"]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, key):
    data_dir = request.getfixturevalue(folder)
    job = getattr(L, f"{name}_job")
    assert_matches_sql(job(spark, data_dir), getattr(L, f"{name.upper()}_SQL"), data_dir, key)


def test_load_latest_snapshot(spark, small_dir):
    raw = L.load_latest_snapshot_job(spark, small_dir)
    assert_matches_sql(raw.select(*RAW_NO_CLOCK), L.LOAD_LATEST_SNAPSHOT_ROWS_SQL, small_dir, ["id"])
    stamps = raw.select("loaded_at").distinct().collect()
    assert len(stamps) == 1 and stamps[0][0].microsecond == 0


def test_failed_load_leaves_raw_unchanged(spark, small_dir, odd_dir, scratch_dir):
    store = LayerStore(spark, scratch_dir)
    loader = SnapshotLoader(store)
    files = spark.read.parquet(f"{small_dir}/snapshot_files.parquet")
    lines = spark.read.parquet(f"{small_dir}/snapshot_lines.parquet")
    before = loader.replace_with_latest(files, lines).count()
    # the odd copy's newest file carries unparseable times
    odd_files = spark.read.parquet(f"{odd_dir}/snapshot_files.parquet")
    odd_lines = spark.read.parquet(f"{odd_dir}/snapshot_lines.parquet")
    with pytest.raises(SnapshotLoadError, match="invalid time"):
        loader.replace_with_latest(odd_files, odd_lines)
    assert loader.raw().count() == before
    assert store.read("load_log").count() == 1


def test_missing_column_is_named(spark, small_dir, scratch_dir):
    files = spark.read.parquet(f"{small_dir}/snapshot_files.parquet")
    lines = spark.read.parquet(f"{small_dir}/snapshot_lines.parquet")
    newest = files.orderBy(F.col("modified_at").desc()).first().file_name
    broken = files.withColumn(
        "header", F.when(F.col("file_name") == newest, F.lit("symbol,timestamp,price,extracted_at"))
        .otherwise(F.col("header"))
    )
    with pytest.raises(SnapshotLoadError, match="volume"):
        SnapshotLoader(LayerStore(spark, scratch_dir)).replace_with_latest(broken, lines)


def test_merge_matches_sql_and_restart(spark, mid_dir, scratch_dir):
    files = spark.read.parquet(f"{mid_dir}/snapshot_files.parquet")
    lines = spark.read.parquet(f"{mid_dir}/snapshot_lines.parquet")
    loader = SnapshotLoader(LayerStore(spark, scratch_dir))
    ordered = files.orderBy("modified_at", "file_name").collect()
    # first run sees only the older half of the files, as if stopped midway
    half = {r.file_name for r in ordered[: len(ordered) // 2]}
    loader.merge_batches(files.where(F.col("file_name").isin(half)), lines, dt.datetime(2025, 1, 1))
    raw = loader.merge_batches(files, lines, dt.datetime(2025, 1, 2))
    expected = duck(mid_dir).execute(L.MERGE_SNAPSHOT_BATCHES_ROWS_SQL).df()
    assert_frames_match(raw.select(*RAW_NO_CLOCK).toPandas(), expected, ["id"])
    again = loader.merge_batches(files, lines, dt.datetime(2025, 1, 3))
    assert again.count() == raw.count()


def test_append_rejects_stored_keys(spark, small_dir, scratch_dir):
    files = spark.read.parquet(f"{small_dir}/snapshot_files.parquet")
    lines = spark.read.parquet(f"{small_dir}/snapshot_lines.parquet")
    store = LayerStore(spark, scratch_dir)
    raw = SnapshotLoader(store).append_batches(files, lines, dt.datetime(2025, 1, 1))
    keys = raw.groupBy("symbol", "timestamp").count()
    assert keys.where("count > 1").count() == 0
    ids = [r.id for r in raw.orderBy("id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    audited = store.read("load_log").collect()
    rejected = store.read("rejected_files").collect()
    assert len(audited) + len(rejected) == files.count()
    assert sum(a.records_loaded for a in audited) == len(ids)
    # a restart does nothing new
    again = SnapshotLoader(store).append_batches(files, lines, dt.datetime(2025, 1, 2))
    assert again.count() == len(ids)


def mart_over(data_dir: str, raw_sql: str):
    """The mart that DuckDB computes when ``raw_sql`` gives the raw table."""
    con = duck(data_dir)
    con.execute(f"CREATE TABLE loaded AS {raw_sql}")
    con.execute("CREATE OR REPLACE VIEW raw_prices AS SELECT * FROM loaded")
    return con.execute(PERFORMANCE_MART_SQL).df()


def test_landing_to_mart(spark, mid_dir):
    found = L.landing_to_mart_job(spark, mid_dir).toPandas()
    assert_frames_match(found, mart_over(mid_dir, L.LOAD_LATEST_SNAPSHOT_ROWS_SQL), ["symbol"])


def test_files_that_repeat_keys(spark):
    rng = random.Random(4)
    for _ in range(6):
        held = [{rng.randrange(40) for _ in range(rng.randrange(5))} for _ in range(14)]
        stored, repeating = {3, 4}, set()
        for visit, keys in enumerate(held):
            if keys & stored:
                repeating.add(visit)
            else:
                stored |= keys
        rows = [(visit, str(key), 0) for visit, keys in enumerate(held) for key in keys] + [(-1, "3", 0), (-1, "4", 0)]
        assert _repeating_visits(spark.createDataFrame(rows, "visit int, symbol string, timestamp int")) == repeating


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_load_audit_summary(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(L.load_audit_summary_job(spark, data_dir), L.LOAD_AUDIT_SUMMARY_SQL, data_dir,
                       ["filename"])

"""Daily runs: what each does to the raw table, and stops between their steps."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.plans import daily_runs
from marketlens.plans.layers import LayerStore
from marketlens.plans.loading import SnapshotLoader
from tests.helpers import assert_matches_sql

POINT = 1_714_521_600_000


def response(number, day, prices, status=200):
    """An invented response; ``prices`` are those of consecutive hours."""
    points = ",".join(f"[{POINT + n * 3_600_000},{'null' if p is None else p}]" for n, p in enumerate(prices))
    return (number, "ab-coin", 7, dt.datetime(2024, 5, day, 9, number), status, f'{{"prices":[{points}]}}')


RESPONSES = [
    response(1, 2, [1.5, 2.5]), response(2, 2, [9.0, 9.5, 3.5]),  # overlap: the first row of a point counts
    response(3, 3, [], 200), response(4, 3, [5.0], 500),  # nothing usable
    response(5, 4, [7.0, 7.0, 7.0, None, 7.0]),  # a price is missing: the whole file is rejected
    response(6, 5, [8.0, 8.0]),  # nothing new
    response(7, 6, [8.0, 8.0, 8.0, 4.5]),
]
EXPECTED = [
    (2, 2, 5, "loaded", 3, 3), (3, 2, 0, "empty", 0, 3), (4, 1, 5, "failed", 0, 3), (5, 1, 2, "loaded", 0, 3),
    (6, 1, 4, "loaded", 1, 4),
]


@pytest.fixture(scope="module")
def coins(spark):
    return spark.createDataFrame([("ab-coin", "AB")], "coin_id string, symbol string")


def payloads(spark, rows):
    return spark.createDataFrame(rows, "response_id long, coin_id string, requested_days int, fetched_at timestamp_ntz, "
                                       "http_status int, body string")


def check(store, runs):
    assert sorted((r.run_date.day, *r[1:]) for r in runs.select(*daily_runs.RUN_COLUMNS).collect()) == EXPECTED
    raw = SnapshotLoader(store).raw().orderBy("id").collect()
    assert [(r.id, r.price) for r in raw] == [(1, 1.5), (2, 2.5), (3, 3.5), (4, 4.5)]
    # one audit row per loaded run
    audits = [(r.filename[-6:-4], r.records_loaded) for r in store.read("load_log").orderBy("filename").collect()]
    assert audits == [("02", 3), ("05", 0), ("06", 1)]


def test_all_days_at_once(spark, coins, scratch_dir):
    store = LayerStore(spark, scratch_dir)
    check(store, daily_runs.run_pending_days(store, payloads(spark, RESPONSES), coins))
    # finished runs aren't repeated
    check(store, daily_runs.run_pending_days(store, payloads(spark, RESPONSES), coins))


def test_day_by_day(spark, coins, scratch_dir):
    store = LayerStore(spark, scratch_dir)
    for day in range(2, 7):
        runs = daily_runs.run_pending_days(store, payloads(spark, [r for r in RESPONSES if r[3].day <= day]), coins)
    check(store, runs)


@pytest.mark.parametrize("table", ["rejected_files", "raw", "load_log", "runs"])
def test_stop_before_each_write(spark, coins, scratch_dir, monkeypatch, table):
    store = LayerStore(spark, scratch_dir)
    append = store.append

    def stopping(name, df):
        if name == table:
            raise KeyboardInterrupt
        return append(name, df)

    with monkeypatch.context() as patch:
        patch.setattr(store, "append", stopping)
        with pytest.raises(KeyboardInterrupt):
            daily_runs.run_pending_days(store, payloads(spark, RESPONSES), coins)
    check(store, daily_runs.run_pending_days(store, payloads(spark, RESPONSES), coins))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    runs = daily_runs.daily_refresh_runs_job(spark, data_dir)
    assert_matches_sql(runs, daily_runs.DAILY_REFRESH_RUNS_SQL, data_dir, ["run_date"])


def test_nothing_landed(spark, coins, scratch_dir):
    runs = daily_runs.run_pending_days(LayerStore(spark, scratch_dir), payloads(spark, []), coins)
    assert runs.count() == 0 and runs.columns == daily_runs.RUN_COLUMNS

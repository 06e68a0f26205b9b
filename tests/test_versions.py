"""The version table of price points: revisions, late files and restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.operators.versions import known_prices, known_returns
from marketlens.plans import versions
from marketlens.plans.layers import LayerStore
from tests.helpers import assert_matches_sql

HEADER = "symbol,timestamp,price,volume,market_cap,extracted_at"


def landed(spark, prices: dict[str, tuple[int, list[tuple[str, str]]]]):
    """Invented snapshot files: name -> (day modified, [(symbol, price)])."""
    files = [(name, dt.datetime(2024, 5, day), HEADER, 1) for name, (day, _) in prices.items()]
    time = "2024-04-01 00:00:00"
    lines = [
        (name, n, symbol, time, price, "1", "1", time)
        for name, (_, rows) in prices.items() for n, (symbol, price) in enumerate(rows, 1)
    ]
    return (
        spark.createDataFrame(files, "file_name string, modified_at timestamp_ntz, header string, size_bytes long"),
        spark.createDataFrame(lines, "file_name string, line_no long, symbol string, timestamp string, price string, "
                                     "volume string, market_cap string, extracted_at string"),
    )


ALL = {
    "a.csv": (1, [("AB", "5"), (" ab ", "6")]),
    "b.csv": (2, [("AB", "5.0")]),
    "c.csv": (3, [("ab", "7"), ("CD", "0")]),
    "d.csv": (4, [("AB", "5")]),
}
EXPECTED = [
    ("AB", 1, 5.0, "a.csv", 1, 3), ("AB", 2, 7.0, "c.csv", 3, 4), ("AB", 3, 5.0, "d.csv", 4, None),
    ("CD", 1, 0.0, "c.csv", 3, None),
]


def rows_of(table):
    return sorted(
        (r.symbol, r.version, r.price, r.file_name, r.valid_from.day, r.valid_to and r.valid_to.day)
        for r in table.collect()
    )


# files that arrive together; the last two orders bring an older file late
@pytest.mark.parametrize("arrivals", ["abcd", "a b c d", "ab cd", "abd c", "bcd a"])
def test_arrivals(spark, scratch_dir, arrivals):
    store, seen = LayerStore(spark, scratch_dir), {}
    for group in arrivals.split():
        seen |= {f"{name}.csv": ALL[f"{name}.csv"] for name in group}
        table = versions.update_price_versions(store, *landed(spark, seen))
    assert rows_of(table) == EXPECTED
    # nothing new: nothing is written
    before = store.path("price_versions")
    assert rows_of(versions.update_price_versions(store, *landed(spark, seen))) == EXPECTED
    assert store.path("price_versions") == before


def test_stop_before_the_table_is_written(spark, scratch_dir, monkeypatch):
    store = LayerStore(spark, scratch_dir)
    first = {name: ALL[name] for name in ("a.csv", "b.csv")}
    versions.update_price_versions(store, *landed(spark, first))
    with monkeypatch.context() as patch:
        patch.setattr(store, "write", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            versions.update_price_versions(store, *landed(spark, ALL))
    assert rows_of(versions.update_price_versions(store, *landed(spark, ALL))) == EXPECTED


def test_modified_again(spark, scratch_dir):
    store = LayerStore(spark, scratch_dir)
    versions.update_price_versions(store, *landed(spark, ALL))
    table = versions.update_price_versions(store, *landed(spark, ALL | {"a.csv": (9, [("AB", "5")])}))
    assert rows_of(table)[:2] == [("AB", 1, 5.0, "b.csv", 2, 3), ("AB", 2, 7.0, "c.csv", 3, 4)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    table = versions.price_history_versions_job(spark, data_dir)
    assert_matches_sql(table, versions.PRICE_HISTORY_VERSIONS_SQL, data_dir, ["symbol", "timestamp", "version"])


def test_mart_history_by_hand(spark):
    # made-up files: May's lacks a point that April's reported, July's revises one
    header = "symbol,timestamp,price,volume,market_cap,extracted_at"
    files = spark.createDataFrame(
        [("a.csv", dt.datetime(2024, 4, 30, 23), header, 1), ("b.csv", dt.datetime(2024, 7, 1), header, 1)],
        "file_name string, modified_at timestamp_ntz, header string, size_bytes long",
    )
    prices = [("a.csv", "ab ", 1, 10.0), ("a.csv", "AB", 2, 20.0), ("b.csv", "AB", 1, 0.0), ("b.csv", "AB", 3, 30.0)]
    scanned = spark.createDataFrame(
        [(name, n, symbol, dt.datetime(2024, 1, day), price, 1.0) for n, (name, symbol, day, price) in enumerate(prices)],
        "file_name string, line_no long, symbol string, timestamp timestamp_ntz, price double, volume double",
    )
    known = known_prices(scanned, files)
    found = sorted((r.month.month, r.timestamp.day, r.price) for r in known.collect())
    assert found == [(month, day, 10.0 * day) for month in (4, 5, 6) for day in (1, 2)] + [(7, 2, 20.0), (7, 3, 30.0)]
    assert known_returns(known).count() == 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mart_history(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(versions.mart_history_job(spark, data_dir), versions.MART_HISTORY_SQL, data_dir, ["month", "symbol"])

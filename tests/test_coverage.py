"""Missing dates, quote staleness, the market index and peer groups."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import clusters, coverage, market
from marketlens.operators.series import greatest_until
from marketlens.plans import markets as jobs
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name, key", [
    ("cap_weighted_index", ["day"]), ("backfill_requests", ["coin_id", "first_missing"]),
    ("quote_staleness", ["quote_id", "coin_id"]), ("gap_recovery", ["symbol", "timestamp"]),
])
def test_matches_sql(spark, request, folder, name, key):
    data_dir = request.getfixturevalue(folder)
    found = getattr(jobs, f"{name}_job")(spark, data_dir)
    assert_matches_sql(found, getattr(jobs, f"{name.upper()}_SQL"), data_dir, key)


def prices(spark, rows):
    """Invented staged prices: (symbol, day of May, price, market cap)."""
    rows = [(n, s, dt.datetime(2024, 5, d, 12), float(p), float(c)) for n, (s, d, p, c) in enumerate(rows)]
    return spark.createDataFrame(rows, "id long, symbol string, price_timestamp timestamp_ntz, price_usd double, market_cap_usd double")


def test_missing_ranges(spark):
    staged = prices(spark, [("A", d, 1, 1) for d in (1, 2, 5, 9)] + [("B", 5, 1, 1), ("Z", 10, 1, 1)])
    coins = spark.createDataFrame([("a", "A"), ("a2", "A"), ("b", "B"), ("none", "C")], "coin_id string, symbol string")
    found = sorted((r.coin_id, r.first_missing.day, r.last_missing.day, r.missing_days)
                   for r in coverage.missing_ranges(staged, coins).collect())
    of_a = [(3, 4, 2), (6, 8, 3), (10, 10, 1)]
    assert found == [("a", *r) for r in of_a] + [("a2", *r) for r in of_a] + [("b", 1, 4, 4), ("b", 6, 10, 5), ("none", 1, 10, 10)]
    assert coverage.missing_ranges(staged.limit(0), coins).count() == 0


def test_recovered_prices(spark):
    known = prices(spark, [("A", 1, 1, 1), ("A", 5, 1, 1)])
    missing = coverage.missing_ranges(known, spark.createDataFrame([("a", "A"), ("a2", "A")], "coin_id string, symbol string"))

    def at(day, hour=0):
        return dt.datetime(2024, 5, day, hour)

    # invented candidates on known and missing days, with equal and different times of extraction
    extracted = spark.createDataFrame(
        [(1, 0, "A", at(2), 2.0, 1.0, at(9)), (2, 0, "A", at(2), 3.0, 1.0, at(9)), (2, 1, "A", at(5), 9.0, 1.0, at(9)),
         (2, 2, "A", at(3), None, 1.0, at(9)), (2, 3, "A", at(3, 1), 4.0, -1.0, at(9)), (2, 4, "B", at(3), 4.0, 1.0, at(9))],
        "response_id long, point_index int, symbol string, timestamp timestamp_ntz, price double, volume double, extracted_at timestamp_ntz",
    ).withColumn("market_cap", F.lit(0.0))
    scanned = spark.createDataFrame(
        [("f", 1, " a", at(2), 5.0, None, at(9)), ("f", 2, "a", at(4), 6.0, None, at(8)), ("g", 1, "A", at(4), 7.0, 0.0, at(9))],
        "file_name string, line_no long, symbol string, timestamp timestamp_ntz, price double, volume double, extracted_at timestamp_ntz",
    ).withColumn("market_cap", F.lit(0.0))
    found = coverage.recovered_prices(missing, extracted, scanned).orderBy("timestamp").collect()
    assert [(row.timestamp.day, row.price, row.source) for row in found] == [(2, 2.0, "response"), (4, 7.0, "file")]


def test_greatest_until_across_slices(spark):
    rng = np.random.default_rng(1)
    left = [(n, "k" if n % 5 else "other", int(t)) for n, t in enumerate(rng.integers(0, 100, 200))]
    right = [("k", int(t), int(v)) for t, v in rng.integers(0, 100, (300, 2))]
    found = greatest_until(
        spark.createDataFrame(left, "n int, key string, at int"), spark.createDataFrame(right, "key string, since int, value int"),
        "key", "at", "since", "value", slices=7,
    ).collect()
    assert len(found) == len(left)
    for row in found:
        assert row.value == max((v for key, t, v in right if key == row.key and t <= row.at), default=None)


def test_index_by_hand(spark):
    staged = prices(spark, [("A", 1, 10, 300), ("B", 1, 5, 100), ("C", 1, 1, 0), ("A", 2, 11, 1), ("B", 2, 4, 1), ("C", 2, 9, 1),
                            ("A", 4, 50, 1)])
    found = market.cap_weighted_index(staged).orderBy("day").collect()
    assert [row.members for row in found] == [0, 2, 0]
    assert [row.index_level for row in found] == pytest.approx([100, 102.5, 102.5])
    assert found[1].return_pct == pytest.approx(2.5) and found[2].return_pct is None


def returns(spark, points):
    """Invented returns: one or two rows per symbol give its mean, deviation and drawdown."""
    rows = [(f"S{n}", mean + sign * spread, down) for n, (mean, spread, down) in enumerate(points) for sign in (-1, 1)]
    return spark.createDataFrame(rows, "symbol string, log_return double, max_drawdown_pct double")


@pytest.mark.parametrize("case", ["spread", "outliers", "few", "equal"])
def test_peer_groups(spark, case):
    rng = np.random.default_rng(8)
    points = {
        "spread": rng.normal(0, 1, (120, 3)), "outliers": np.r_[rng.normal(0, 0.01, (60, 3)), [[90, 0, 0], [0, 90, 0]]],
        "few": np.repeat(rng.normal(0, 1, (3, 3)), 10, axis=0), "equal": np.ones((4, 3)),
    }[case]
    points[:, 1] = np.abs(points[:, 1])
    found = clusters.asset_clusters(returns(spark, points.tolist())).toPandas()
    traits = found[clusters.TRAITS].to_numpy()
    deviation = traits.std(axis=0)
    scaled = np.where(deviation > 1e-9, (traits - traits.mean(axis=0)) / np.where(deviation > 1e-9, deviation, 1), 0)
    distinct = len(np.unique(scaled.round(9), axis=0))
    groups = sorted(found.peer_group.unique())
    assert groups == list(range(1, min(5, distinct) + 1))
    means = np.array([scaled[found.peer_group == g].mean(axis=0) for g in groups])
    distance = np.linalg.norm(scaled[:, None] - means[None], axis=2)
    own = distance[np.arange(len(found)), found.peer_group - 1]
    assert (own <= 1.01 * distance.min(axis=1) + 1e-9).all()


def test_no_symbols(spark):
    assert clusters.asset_clusters(returns(spark, [])).count() == 0

"""Payload decoding, extract summaries and market views against DuckDB statements."""

from __future__ import annotations

from datetime import datetime

import pytest
from marketlens.plans import markets as M
from tests.helpers import assert_matches_sql, duck


def test_daily_symbols_close_to_exact(spark, mid_dir):
    got = {r.day: r for r in M.approx_daily_symbols_job(spark, mid_dir).collect()}
    exact = duck(mid_dir).execute(
        "SELECT CAST(date_trunc('second', \"timestamp\") AS DATE) AS day, count(*) AS points, "
        "count(DISTINCT upper(trim(symbol, ' '))) AS symbols FROM raw_prices "
        "WHERE NOT coalesce(price <= 0, false) AND NOT coalesce(volume < 0, false) GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, points, symbols in exact:
        assert got[day].points == points
        assert abs(got[day].symbols - symbols) <= 0.05 * symbols


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir", "small_dir"])
@pytest.mark.parametrize("name,key", [("market_beta", ["symbol"]), ("stale_symbols", ["symbol"])])
def test_market_views_match_sql(spark, request, folder, name, key):
    data_dir = request.getfixturevalue(folder)
    job = getattr(M, f"{name}_job")
    assert_matches_sql(job(spark, data_dir), getattr(M, f"{name.upper()}_SQL"), data_dir, key,
                       rtol=1e-7, atol=1e-9)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_drawdown_episodes_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(M.drawdown_episodes_job(spark, data_dir), M.DRAWDOWN_EPISODES_SQL, data_dir,
                       None)


def test_sliced_drawdown_episodes_match_sql(spark, mid_dir):
    from marketlens.operators.market import drawdown_episodes
    from marketlens.plans.transform import staged

    df = drawdown_episodes(staged(spark, mid_dir), slices=20)
    assert_matches_sql(df, M.DRAWDOWN_EPISODES_SQL, mid_dir, None)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_rolling_beta_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(M.rolling_beta_job(spark, data_dir), M.ROLLING_BETA_SQL, data_dir,
                       ["symbol", "day"], rtol=1e-6, atol=1e-7)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_intraday_volatility_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(M.intraday_volatility_job(spark, data_dir), M.INTRADAY_VOLATILITY_SQL, data_dir,
                       ["symbol", "day"])


def test_sliced_intraday_volatility_matches_sql(spark, mid_dir):
    from marketlens.operators.market import intraday_volatility
    from marketlens.plans.transform import staged

    assert_matches_sql(intraday_volatility(staged(spark, mid_dir), slices=20), M.INTRADAY_VOLATILITY_SQL,
                       mid_dir, ["symbol", "day"])


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_volume_weighted_price_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(M.volume_weighted_price_job(spark, data_dir), M.VOLUME_WEIGHTED_PRICE_SQL, data_dir,
                       ["symbol", "day"])

"""Cross-asset correlation, minimum-variance weights and the return forecast."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from marketlens.operators.portfolio import _block_pair_sums, return_correlation
from marketlens.plans import markets as M
from marketlens.plans.transform import staged
from marketlens.operators.market import daily_close
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_correlation_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(M.return_correlation_job(spark, data_dir), M.RETURN_CORRELATION_SQL, data_dir,
                       ["symbol_a", "symbol_b"], rtol=1e-7, atol=1e-9)


def test_block_sums_brute_force():
    rng = np.random.default_rng(7)
    rows = [(s, d, rng.normal()) for s in ["A", "B", "C"] for d in range(10) if rng.random() < 0.8]
    block = pd.DataFrame(rows, columns=["symbol", "day", "r"])
    got = _block_pair_sums(block).set_index(["symbol_a", "symbol_b"])
    for (a, b), row in got.iterrows():
        common = block[block.symbol == a].merge(block[block.symbol == b], on="day")
        assert row.n == len(common)
        assert np.isclose(row.sum_ab, (common.r_x * common.r_y).sum())
        assert np.isclose(row.sum_a, common.r_x.sum()) and np.isclose(row.sum_bb, (common.r_y**2).sum())


def test_constant_series_has_null_correlation(spark):
    # made-up closes: X doubles every day (constant log return), Y moves randomly
    rng = np.random.default_rng(3)
    days = pd.date_range("2024-01-01", periods=40, freq="D").date
    rows = [("X", d, 100.0 * 2 ** i, 0) for i, d in enumerate(days)]
    rows += [("Y", d, float(100 + rng.normal()), 0) for d in days]
    daily = spark.createDataFrame(rows, "symbol string, day date, close_price double, points int")
    out = return_correlation(daily).collect()
    assert len(out) == 1 and out[0].days == 39 and out[0].correlation is None


def test_min_variance_beats_equal_weights(spark, mid_dir):
    weights = M.min_variance_portfolio_job(spark, mid_dir).toPandas().set_index("symbol")
    assert abs(weights.weight.sum() - 1) < 1e-9
    daily = daily_close(staged(spark, mid_dir)).toPandas()
    wide = daily.pivot(index="day", columns="symbol", values="close_price").sort_index()
    rets = np.log(wide / wide.shift(1))[weights.index].dropna()
    port = rets.to_numpy() @ weights.weight.to_numpy()
    equal = rets.to_numpy().mean(axis=1)
    assert port.var() <= equal.var()


def test_forecast_reports_holdout(spark, mid_dir):
    out = M.return_forecast_job(spark, mid_dir).toPandas()
    with_returns = M.returns(spark, mid_dir).where("log_return IS NOT NULL").select("symbol").distinct()
    assert sorted(out.symbol) == sorted(row.symbol for row in with_returns.collect())
    assert (out.holdout_rows > 0).all() and np.isfinite(out.holdout_rmse).all()
    # the model may not beat the naive forecast, but it must be in its range
    assert (out.holdout_rmse < 2 * out.baseline_rmse).all()

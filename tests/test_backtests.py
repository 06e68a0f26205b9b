"""Walk-forward forecasts, value-at-risk calibration and the trend signal's backtest."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from marketlens.operators import backtests
from marketlens.operators.returns import returns_with_previous
from marketlens.plans import backtests as jobs
from marketlens.plans.transform import staged
from marketlens.session import cut_lineage
from tests.helpers import assert_matches_sql


@pytest.fixture(scope="module")
def returns(spark, mid_dir):
    return cut_lineage(returns_with_previous(staged(spark, mid_dir)))


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_counts_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(jobs.var_calibration_job(spark, data_dir), jobs.VAR_CALIBRATION_SQL, data_dir, ["confidence_level"])
    assert_matches_sql(jobs.signal_backtest_job(spark, data_dir), jobs.SIGNAL_BACKTEST_SQL, data_dir, ["symbol"])


def test_forecasts(spark, returns):
    features = backtests.forecast_features(returns).toPandas()
    table = spark.createDataFrame(features)
    found = backtests.walk_forward_forecasts(table).toPandas().set_index("id")
    months = sorted(features.month.unique())
    assert set(found.index) == set(features[features.month > months[0]].id)
    # later months don't matter
    cut = months[len(months) // 2]
    early = backtests.walk_forward_forecasts(table.where(table.month <= cut)).toPandas().set_index("id")
    assert np.allclose(early.forecast, found.forecast[early.index], atol=1e-12)
    error = ((found.forecast - found.log_return) ** 2).sum()
    assert error <= 1.1 * (found.log_return**2).sum()
    errors = backtests.forecast_errors(spark.createDataFrame(found.reset_index())).toPandas().set_index("month")
    one = found[found.month == cut]
    assert errors.model_rmse[cut] == pytest.approx(((one.forecast - one.log_return) ** 2).mean() ** 0.5)
    assert errors.forecasts[cut] == len(one)


def test_known_pattern_is_forecast(spark):
    # invented returns that alternate in sign, so the last one tells the next
    rows = []
    for n in range(240):
        rows.append((n, dt.date(2024, 1 + n // 60, 1), 0.01 * (-1) ** n, 1.0, -0.01 * (-1) ** n if n else 0.0))
    features = spark.createDataFrame(rows, "id long, month date, log_return double, constant double, last_return double")
    for name in ("mean_return", "trend_gap", "strength", "zscore", "surprise"):
        features = features.selectExpr("*", f"0D AS {name}")
    for month in backtests.forecast_errors(backtests.walk_forward_forecasts(features)).collect():
        assert month.model_rmse < 0.1 * month.zero_rmse


def test_one_month_has_no_forecast(spark, returns):
    features = backtests.forecast_features(returns).where("month = '2024-01-01'")
    assert backtests.walk_forward_forecasts(features).count() == 0
    assert backtests.walk_forward_forecasts(features.limit(0)).count() == 0


def test_levels_agree(spark, returns):
    rows = backtests.var_calibration(returns, [0.6, 0.9, 0.95, 0.999]).orderBy("confidence_level").collect()
    assert len({row.tested for row in rows}) == 1
    assert [row.breaches for row in rows] == sorted((row.breaches for row in rows), reverse=True)
    none = backtests.var_calibration(returns.limit(0)).collect()
    assert len(none) == 5 and all(row.tested == 0 and row.breach_rate is None for row in none)

"""Monthly portfolios: the weights are the best ones, and the returns are those of plain pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from marketlens.operators.rebalancing import held_returns, long_only_weights, monthly_weights


@pytest.mark.parametrize("symbols", [1, 2, 40, 150])
def test_weights_are_optimal(symbols):
    rng = np.random.default_rng(symbols)
    returns = rng.normal(0, rng.uniform(0.001, 0.1, (symbols, 1)), (symbols, 90)) + 0.02 * rng.normal(size=90)
    weights = long_only_weights(returns)
    covariance = np.atleast_2d(np.cov(returns, bias=True))
    covariance = (covariance + np.diag(np.diag(covariance))) / 2
    slope = covariance @ weights
    assert weights.min() >= 0 and np.isclose(weights.sum(), 1)
    # no weight can be moved to another symbol with gain
    assert np.allclose(slope[weights > 0], weights @ slope, rtol=1e-6)
    assert slope.min() >= weights @ slope * (1 - 1e-6)


def test_constant_prices_take_all():
    returns = np.vstack([np.zeros(90), np.random.default_rng(1).normal(size=90), np.zeros(90)])
    assert long_only_weights(returns).tolist() == [0.5, 0, 0.5]


def test_months(spark):
    # invented closes: C starts too late for the first months, B has gaps while it is held
    days = pd.date_range("2023-11-01", "2024-05-10")
    rng = np.random.default_rng(5)
    prices = pd.DataFrame({s: np.exp(rng.normal(0, 0.05, len(days)).cumsum()) for s in "ABC"}, index=days)
    prices.loc[:"2024-01-15", "C"] = np.nan
    prices.loc["2024-05-03":"2024-05-05", "B"] = np.nan
    rows = [(s, day.date(), float(p)) for s in "ABC" for day, p in prices[s].dropna().items()]
    daily = spark.createDataFrame(rows, "symbol string, day date, close_price double")
    weights = monthly_weights(daily)
    chosen = weights.toPandas().pivot(index="month", columns="symbol", values="weight")
    found = held_returns(daily, weights).toPandas().set_index("month").sort_index()
    assert [str(m) for m in found.index] == ["2024-02-01", "2024-03-01", "2024-04-01", "2024-05-01"]
    assert found.symbols.tolist() == [2, 2, 2, 3]
    changes = prices.ffill().pct_change()
    for month, row in found.iterrows():
        own = chosen.loc[month].dropna()
        held = changes.loc[str(month)[:7], own.index]
        for name, series in (("optimized", held @ own), ("equal", held.mean(axis=1))):
            assert np.isclose(row[f"{name}_return_pct"], ((1 + series).prod() - 1) * 100)
            assert np.isclose(row[f"{name}_volatility_pct"], series.std(ddof=0) * 100)
    # later months change nothing
    early = daily.where("day < '2024-04-01'")
    again = held_returns(early, monthly_weights(early)).toPandas().set_index("month").sort_index()
    assert np.allclose(again, found.iloc[:2])

"""Backtest jobs over a data folder; each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import backtests, rebalancing
from marketlens.operators.market import daily_close
from marketlens.operators.returns import returns_with_previous
from marketlens.plans.layers import LayerStore
from marketlens.plans.transform import RETURNS_CTE_SQL, staged
from marketlens.session import cut_lineage, new_run_folder


def forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the return forecast on every month but the first; the forecasts are written aside."""
    features = cut_lineage(backtests.forecast_features(returns_with_previous(staged(spark, data_dir))))
    store = LayerStore(spark, new_run_folder(spark, "forecast_backtest"))
    return backtests.forecast_errors(store.write("forecasts", backtests.walk_forward_forecasts(features)))


def var_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtests.var_calibration(returns_with_previous(staged(spark, data_dir)))


def signal_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtests.signal_backtest(returns_with_previous(staged(spark, data_dir)))


def portfolio_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-variance portfolios against equal weights, month by month; the weights are written aside."""
    store = LayerStore(spark, new_run_folder(spark, "portfolio_backtest"))
    daily = cut_lineage(daily_close(staged(spark, data_dir)).select("symbol", "day", "close_price"))
    found = rebalancing.held_returns(daily, store.write("weights", rebalancing.monthly_weights(daily)))
    return found.select(
        "month", "symbols", "optimized_return_pct", "optimized_volatility_pct", "equal_return_pct", "equal_volatility_pct"
    )


VAR_CALIBRATION_SQL = RETURNS_CTE_SQL + """
, levels(confidence_level, factor) AS (
  VALUES (0.9::DOUBLE, 1.2815515655446004::DOUBLE), (0.95, 1.645), (0.975, 1.959963984540054), (0.99, 2.326),
         (0.995, 2.5758293035489004)
), paired AS (
  SELECT log_return, lag(mean_return_30d) OVER w AS mean, lag(volatility_30d) OVER w AS deviation
  FROM returns WINDOW w AS (PARTITION BY symbol ORDER BY price_timestamp, id)
)
SELECT confidence_level, factor, count(*) AS tested, count(*) FILTER (log_return < mean - factor * deviation) AS breaches,
       count(*) FILTER (log_return < mean - factor * deviation) / count(*) AS breach_rate
FROM levels, paired WHERE mean - factor * deviation IS NOT NULL GROUP BY ALL
"""


SIGNAL_BACKTEST_SQL = RETURNS_CTE_SQL + """
, holdings AS (
  SELECT *, coalesce(lag(trend_signal) OVER w = 'bullish', false) AS held
  FROM returns WINDOW w AS (PARTITION BY symbol ORDER BY price_timestamp, id)
), steps AS (
  SELECT *, held AND NOT lag(held) OVER w AS entered
  FROM holdings WINDOW w AS (PARTITION BY symbol ORDER BY price_timestamp, id)
)
SELECT symbol, count(*) AS returns, count(*) FILTER (held) AS held_returns, count(*) FILTER (entered) AS entries,
       (exp(coalesce(sum(log_return) FILTER (held), 0)) - 1) * 100 AS signal_return_pct,
       (exp(sum(log_return)) - 1) * 100 AS hold_return_pct
FROM steps GROUP BY symbol
"""

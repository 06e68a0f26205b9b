"""Transform jobs over a data folder: staging, returns and the mart.

Every function here takes ``(spark, data_dir)``, reads the landed
``raw_prices`` table of that folder and returns a DataFrame. Jobs that own a
layer table write it below the session's shared folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.mart import (
    MART_SQL_TAIL,
    category_performance,
    mart_with_metadata,
    performance_leaderboard,
    performance_mart,
)
from marketlens.operators.returns import (
    parameterized_returns,
    price_returns,
    returns_cte_sql,
    returns_model,
    risk_labels,
    rolling_indicators,
)
from marketlens.operators.staging import STAGED_PRICES_SQL, stage_prices
from marketlens.params import ReturnParams
from marketlens.plans.layers import LayerStore
from marketlens.schemas import RETURNS_COLUMNS
from marketlens.session import new_run_folder
from marketlens.sources.tables import read_table


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged prices of the folder's raw table (lazy)."""
    return stage_prices(read_table(spark, data_dir, "raw_prices"))


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns table of the folder's raw table (lazy)."""
    return returns_model(staged(spark, data_dir))


def mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance mart of the folder's raw table (lazy)."""
    return performance_mart(returns(spark, data_dir))


def stage_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table and return it."""
    store = LayerStore(spark, new_run_folder(spark, "stage_prices"))
    return store.write("staging", staged(spark, data_dir))


def returns_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staging, then the returns table computed from it, and return returns."""
    store = LayerStore(spark, new_run_folder(spark, "returns_model"))
    stored_staging = store.write("staging", staged(spark, data_dir))
    return store.write("returns", returns_model(stored_staging))


def performance_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart table and return it."""
    store = LayerStore(spark, new_run_folder(spark, "performance_mart"))
    return store.write("mart", mart(spark, data_dir))


def performance_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols ranked by total return, best first."""
    return performance_leaderboard(mart(spark, data_dir))


def price_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_returns(staged(spark, data_dir))


def rolling_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_indicators(staged(spark, data_dir))


def risk_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_labels(staged(spark, data_dir))


# User-set windows: 5/20-row moving averages, 20-row volatility, 9-row RSI,
# 99% value at risk.
CUSTOM_RETURN_PARAMS = ReturnParams(
    ma_short_period=5,
    ma_long_period=20,
    volatility_window=20,
    rsi_period=9,
    var_confidence_level=0.99,
)


def parameterized_returns_job(
    spark: SparkSession, data_dir: str, params: ReturnParams = CUSTOM_RETURN_PARAMS
) -> DataFrame:
    return parameterized_returns(staged(spark, data_dir), params)


def mart_with_metadata_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_with_metadata(mart(spark, data_dir), read_table(spark, data_dir, "asset_meta"))


def category_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_performance(
        mart_with_metadata(mart(spark, data_dir), read_table(spark, data_dir, "asset_meta"))
    )


# DuckDB SQL over the landed tables (registered as views under their names),
# stating what the jobs above return.

RETURNS_CTE_SQL = returns_cte_sql(STAGED_PRICES_SQL)
STAGED_PRICES_QUERY_SQL = f"SELECT * FROM ({STAGED_PRICES_SQL})"
RETURNS_MODEL_SQL = RETURNS_CTE_SQL + "SELECT " + ", ".join(RETURNS_COLUMNS) + " FROM returns"
PRICE_RETURNS_SQL = RETURNS_CTE_SQL + (
    "SELECT id, symbol, price_timestamp, price_usd, volume_24h, simple_return, log_return, "
    "price_change_usd, volume_change_pct, running_max_price, max_drawdown_pct, "
    "cumulative_return_pct FROM returns"
)
ROLLING_INDICATORS_SQL = RETURNS_CTE_SQL + (
    "SELECT id, symbol, price_timestamp, volatility_7d, volatility_30d, mean_return_30d, "
    "sma_7d, sma_30d, sharpe_ratio_30d, return_zscore, trend_signal, rsi_14d, var_95_1d "
    "FROM returns"
)
RISK_LABELS_SQL = RETURNS_CTE_SQL + (
    "SELECT id, symbol, price_timestamp, risk_category, market_regime FROM returns"
)
PERFORMANCE_MART_SQL = RETURNS_CTE_SQL + MART_SQL_TAIL + "SELECT * FROM mart"
PERFORMANCE_LEADERBOARD_SQL = RETURNS_CTE_SQL + MART_SQL_TAIL + (
    "SELECT CAST(row_number() OVER (ORDER BY total_return_pct DESC NULLS LAST, symbol) AS BIGINT) "
    "AS position, symbol, total_return_pct, growth_category, high_risk_days, avg_daily_return "
    "FROM mart"
)
MART_WITH_METADATA_SQL = RETURNS_CTE_SQL + MART_SQL_TAIL + (
    "SELECT m.*, a.name, a.category, a.launch_date FROM mart m "
    "LEFT JOIN asset_meta a ON a.symbol = m.symbol"
)
CATEGORY_PERFORMANCE_SQL = RETURNS_CTE_SQL + MART_SQL_TAIL + """
, pairs AS (
  SELECT DISTINCT a.category, m.symbol, m.total_return_pct, m.growth_category, m.risk_level
  FROM mart m LEFT JOIN asset_meta a ON a.symbol = m.symbol
)
SELECT category, CAST(count(*) AS BIGINT) AS symbols,
       avg(total_return_pct) AS avg_total_return_pct,
       CAST(count(*) FILTER (WHERE growth_category = 'High Growth') AS BIGINT) AS high_growth_symbols,
       CAST(count(*) FILTER (WHERE risk_level = 'High') AS BIGINT) AS high_risk_symbols
FROM pairs GROUP BY category
"""
PARAMETERIZED_RETURNS_SQL = returns_cte_sql(
    STAGED_PRICES_SQL, vol_long=20, ma_short=5, ma_long=20, rsi_n=9, var_z=2.326
) + (
    "SELECT id, symbol, price_timestamp, sma_7d AS sma_short, sma_30d AS sma_long, "
    "volatility_30d AS volatility, mean_return_30d AS mean_return, rsi_14d AS rsi, "
    "var_95_1d AS var_1d, trend_signal, risk_category, market_regime FROM returns"
)

"""Report jobs over a data folder: raw-table tests and returns reports.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import normalize_symbol
from marketlens.operators import quality, reports
from marketlens.operators.returns import bollinger_bands, returns_model, returns_with_previous
from marketlens.plans.transform import RETURNS_CTE_SQL, returns, staged
from marketlens.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_prices")


def total_records_job(spark, data_dir):
    return quality.total_records(_raw(spark, data_dir))


def symbol_stats_job(spark, data_dir):
    return quality.symbol_stats(_raw(spark, data_dir))


def check_not_null_job(spark, data_dir):
    return quality.check_not_null(_raw(spark, data_dir))


def check_unique_job(spark, data_dir):
    return quality.check_unique(_raw(spark, data_dir))


def run_source_tests_job(spark, data_dir):
    return quality.run_source_tests(_raw(spark, data_dir))


def quality_flag_summary_job(spark, data_dir):
    return quality.quality_flag_summary(_raw(spark, data_dir))


def staging_duplicate_keys_job(spark, data_dir):
    return quality.staging_duplicate_keys(staged(spark, data_dir))


def layer_row_counts_job(spark, data_dir):
    return quality.layer_row_counts(staged(spark, data_dir), _raw(spark, data_dir))


def late_arrivals_job(spark, data_dir):
    return quality.late_arrivals(_raw(spark, data_dir))


def latest_indicators_job(spark, data_dir):
    return reports.latest_indicators(returns(spark, data_dir))


def worst_drawdown_job(spark, data_dir):
    return reports.worst_drawdown(returns(spark, data_dir))


def outlier_days_job(spark, data_dir):
    return reports.outlier_days(returns(spark, data_dir))


def monthly_returns_job(spark, data_dir):
    return reports.monthly_returns(returns(spark, data_dir))


def label_day_counts_job(spark, data_dir):
    return reports.label_day_counts(returns(spark, data_dir))


def largest_moves_job(spark, data_dir):
    return reports.largest_moves(returns(spark, data_dir))


def volume_surges_job(spark, data_dir):
    return reports.volume_surges(returns(spark, data_dir))


def symbol_returns_job(spark, data_dir, symbol: str = "VLMR", n: int = 10):
    # the model runs over this symbol's prices only
    own = staged(spark, data_dir).where(F.col("symbol") == normalize_symbol(F.lit(symbol)))
    return reports.symbol_returns(returns_model(own), symbol, n)


def trend_crossovers_job(spark, data_dir):
    return reports.trend_crossovers(returns_with_previous(staged(spark, data_dir)))


def regime_transitions_job(spark, data_dir):
    return reports.regime_transitions(returns_with_previous(staged(spark, data_dir)))


def var_breaches_job(spark, data_dir):
    return reports.var_breaches(returns_with_previous(staged(spark, data_dir)))


def approx_return_quantiles_job(spark, data_dir):
    return reports.approx_return_quantiles(returns(spark, data_dir))


def bollinger_bands_job(spark, data_dir):
    return bollinger_bands(staged(spark, data_dir))


# DuckDB statements over the landed tables stating what the jobs return.
TOTAL_RECORDS_SQL = quality.TOTAL_RECORDS_SQL
SYMBOL_STATS_SQL = quality.SYMBOL_STATS_SQL
CHECK_NOT_NULL_SQL = quality.CHECK_NOT_NULL_SQL
CHECK_UNIQUE_SQL = quality.CHECK_UNIQUE_SQL
RUN_SOURCE_TESTS_SQL = quality.RUN_SOURCE_TESTS_SQL
QUALITY_FLAG_SUMMARY_SQL = quality.QUALITY_FLAG_SUMMARY_SQL
STAGING_DUPLICATE_KEYS_SQL = quality.STAGING_DUPLICATE_KEYS_SQL
LAYER_ROW_COUNTS_SQL = quality.LAYER_ROW_COUNTS_SQL
LATE_ARRIVALS_SQL = quality.LATE_ARRIVALS_SQL
LATEST_INDICATORS_SQL = RETURNS_CTE_SQL + reports.LATEST_INDICATORS_SQL
WORST_DRAWDOWN_SQL = RETURNS_CTE_SQL + reports.WORST_DRAWDOWN_SQL
OUTLIER_DAYS_SQL = RETURNS_CTE_SQL + reports.OUTLIER_DAYS_SQL
MONTHLY_RETURNS_SQL = RETURNS_CTE_SQL + reports.MONTHLY_RETURNS_SQL
LABEL_DAY_COUNTS_SQL = RETURNS_CTE_SQL + reports.LABEL_DAY_COUNTS_SQL
LARGEST_MOVES_SQL = RETURNS_CTE_SQL + reports.LARGEST_MOVES_SQL
VOLUME_SURGES_SQL = RETURNS_CTE_SQL + reports.VOLUME_SURGES_SQL
SYMBOL_RETURNS_SQL = RETURNS_CTE_SQL + reports.SYMBOL_RETURNS_SQL
TREND_CROSSOVERS_SQL = RETURNS_CTE_SQL + reports.TREND_CROSSOVERS_SQL
REGIME_TRANSITIONS_SQL = RETURNS_CTE_SQL + reports.REGIME_TRANSITIONS_SQL
VAR_BREACHES_SQL = RETURNS_CTE_SQL + reports.VAR_BREACHES_SQL
BOLLINGER_BANDS_SQL = RETURNS_CTE_SQL + reports.BOLLINGER_BANDS_SQL

"""Performance mart and the reports built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import growth_category, risk_level
from marketlens.params import DEFAULT_MART_PARAMS, MartParams
from marketlens.schemas import MART_COLUMNS


def performance_mart(
    returns: DataFrame, params: MartParams = DEFAULT_MART_PARAMS, by: Sequence[str] = ()
) -> DataFrame:
    """One row per symbol with returns, or per symbol and value of the columns ``by``.

    Total return compounds the log returns, ``(exp(sum r) - 1) * 100``, rounded
    to 2 places; the average daily log return is rounded to 6 places; labels
    use the unrounded figures. A plain grouped aggregate, so Spark combines
    partial sums before the shuffle and a hot symbol costs one row per task.
    """
    r = F.col("log_return")
    per_symbol = returns.groupBy(*by, "symbol").agg(
        F.count(F.lit(1)).alias("return_days"),
        F.sum(r).alias("_log_sum"),
        F.avg(r).alias("_mean_r"),
        F.count_if(F.abs(r) > params.high_risk_abs_return).alias("high_risk_days"),
    )
    total = (F.exp(F.col("_log_sum")) - 1) * 100
    return per_symbol.select(
        *by,
        "symbol",
        F.round(total, 2).alias("total_return_pct"),
        growth_category(total, params).alias("growth_category"),
        F.col("high_risk_days").cast("long").alias("high_risk_days"),
        F.round(F.col("_mean_r"), 6).alias("avg_daily_return"),
        risk_level("high_risk_days", "return_days", params).alias("risk_level"),
        F.col("return_days").cast("long").alias("return_days"),
    ).select(*by, *MART_COLUMNS)


def performance_leaderboard(mart: DataFrame) -> DataFrame:
    """Mart rows ranked by total return, best first, ties by symbol.

    The mart holds one row per symbol - bounded by the coin dictionary, not by
    the data - so the ranking is one small sort; numbering it through a
    counted, range-partitioned pass would recompute the whole model twice.
    """
    w = Window.orderBy(F.col("total_return_pct").desc_nulls_last(), F.col("symbol"))
    return mart.select(
        F.row_number().over(w).cast("long").alias("position"),
        "symbol",
        "total_return_pct",
        "growth_category",
        "high_risk_days",
        "avg_daily_return",
    )


def mart_with_metadata(mart: DataFrame, asset_meta: DataFrame) -> DataFrame:
    """Mart rows with name, category and launch date from the asset seed.

    Exact symbol match: a symbol listed twice in the seed appears twice, and
    a symbol without metadata appears once with NULLs.
    """
    meta = asset_meta.select("symbol", "name", "category", "launch_date")
    return mart.join(meta, "symbol", "left").select(*MART_COLUMNS, "name", "category", "launch_date")


def category_performance(with_meta: DataFrame) -> DataFrame:
    """Per asset category: symbols, mean total return, high-growth and high-risk symbols.

    A symbol without metadata or category falls in the NULL category; a
    symbol listed under two categories counts in both.
    """
    pairs = with_meta.select(
        "category", "symbol", "total_return_pct", "growth_category", "risk_level"
    ).dropDuplicates(["category", "symbol"])
    return pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.avg("total_return_pct").alias("avg_total_return_pct"),
        F.count_if(F.col("growth_category") == "High Growth").alias("high_growth_symbols"),
        F.count_if(F.col("risk_level") == "High").alias("high_risk_symbols"),
    )


MART_SQL_TAIL = """
, mart AS (
  SELECT symbol,
    round((exp(sum(log_return)) - 1) * 100, 2) AS total_return_pct,
    CASE WHEN (exp(sum(log_return)) - 1) * 100 > 50 THEN 'High Growth'
         WHEN (exp(sum(log_return)) - 1) * 100 > 10 THEN 'Moderate Growth'
         WHEN (exp(sum(log_return)) - 1) * 100 >= 0 THEN 'Low Growth'
         ELSE 'Decline' END AS growth_category,
    CAST(count(*) FILTER (WHERE abs(log_return) > 0.05) AS BIGINT) AS high_risk_days,
    round(avg(log_return), 6) AS avg_daily_return,
    CASE WHEN count(*) FILTER (WHERE abs(log_return) > 0.05) / count(*) < 0.10 THEN 'Low'
         WHEN count(*) FILTER (WHERE abs(log_return) > 0.05) / count(*) < 0.30 THEN 'Moderate'
         ELSE 'High' END AS risk_level,
    CAST(count(*) AS BIGINT) AS return_days
  FROM returns GROUP BY symbol
)
"""

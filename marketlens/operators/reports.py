"""Reports over the returns table.

Per-symbol "latest" and "worst" rows use ``max_by``/``min_by`` aggregates,
which combine partial results before the shuffle; comparisons with the
previous row read the predecessor's labels that the returns model computes
in the same window pass, so no report adds a shuffle or gathers a whole
symbol into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import normalize_symbol

ORDER = ["price_timestamp", "id"]

LATEST_COLUMNS = [
    "id",
    "price_timestamp",
    "price_usd",
    "volatility_30d",
    "sharpe_ratio_30d",
    "rsi_14d",
    "trend_signal",
    "risk_category",
    "market_regime",
    "max_drawdown_pct",
    "cumulative_return_pct",
]


def latest_indicators(returns: DataFrame) -> DataFrame:
    """Each symbol's last return row (by time, then id)."""
    last = returns.groupBy("symbol").agg(
        F.max_by(F.struct(*LATEST_COLUMNS), F.struct(*ORDER)).alias("r")
    )
    return last.select("symbol", *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS])


def worst_drawdown(returns: DataFrame) -> DataFrame:
    """Each symbol's deepest drawdown row, ties to the earliest."""
    worst = returns.groupBy("symbol").agg(
        F.min_by(
            F.struct("max_drawdown_pct", "price_timestamp", "price_usd", "running_max_price"),
            F.struct("max_drawdown_pct", *ORDER),
        ).alias("w")
    )
    return worst.select(
        "symbol",
        F.col("w.max_drawdown_pct").alias("worst_drawdown_pct"),
        F.col("w.price_timestamp").alias("trough_timestamp"),
        F.col("w.price_usd").alias("trough_price"),
        F.col("w.running_max_price").alias("peak_price"),
    )


def outlier_days(returns: DataFrame) -> DataFrame:
    """Return rows labelled extreme outliers."""
    return returns.where(F.col("risk_category") == "extreme_outlier").select(
        "id", "symbol", "price_timestamp", "log_return", "return_zscore", "volatility_30d"
    )


def monthly_returns(returns: DataFrame) -> DataFrame:
    """Compounded return per symbol and calendar month of each return's own time."""
    return (
        returns.groupBy("symbol", F.trunc(F.to_date("price_timestamp"), "month").alias("month"))
        .agg(F.count(F.lit(1)).cast("long").alias("returns"), F.sum("log_return").alias("log_return_sum"))
        .withColumn("return_pct", (F.exp("log_return_sum") - 1) * 100)
    )


def label_day_counts(returns: DataFrame) -> DataFrame:
    """Rows per symbol for each value of the three labels."""
    kinds = ["trend_signal", "risk_category", "market_regime"]
    labelled = returns.select(
        "symbol",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("label_kind"), F.col(k).alias("label")) for k in kinds])
        ).alias("k"),
    )
    return labelled.groupBy("symbol", "k.label_kind", "k.label").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )


def _top(df: DataFrame, order: list, n: int, columns: list[str]) -> DataFrame:
    """First ``n`` rows in ``order``, numbered. Spark takes them with a
    distributed top-k; only ``n`` rows are ever numbered together."""
    top = df.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), *columns
    )


def largest_moves(returns: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` return rows with the largest absolute log return."""
    ranked = returns.withColumn("_abs", F.abs("log_return"))
    return _top(
        ranked,
        [F.col("_abs").desc_nulls_last(), F.col("id").asc()],
        n,
        ["id", "symbol", "price_timestamp", "log_return", "simple_return"],
    )


def volume_surges(returns: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` return rows with the largest relative volume increase."""
    return _top(
        returns.where(F.col("volume_change_pct").isNotNull()),
        [F.col("volume_change_pct").desc(), F.col("id").asc()],
        n,
        ["id", "symbol", "price_timestamp", "volume_24h", "volume_change_pct"],
    )


def symbol_returns(returns: DataFrame, symbol: str = "VLMR", n: int = 10) -> DataFrame:
    """First ``n`` returns of one symbol (matched after normalisation)."""
    one = returns.where(F.col("symbol") == normalize_symbol(F.lit(symbol)))
    return (
        one.orderBy(*ORDER)
        .limit(n)
        .select(
            "id",
            "symbol",
            "price_timestamp",
            "price_usd",
            F.round("log_return", 6).alias("daily_return"),
            "risk_category",
        )
    )


def trend_crossovers(returns: DataFrame) -> DataFrame:
    """Return rows whose trend signal differs from the symbol's previous return row.

    ``returns`` carries the previous row's labels (``returns_with_previous``).
    """
    return returns.where(
        F.col("prev_is_return") & (F.col("prev_trend_signal") != F.col("trend_signal"))
    ).select(
        "id",
        "symbol",
        "price_timestamp",
        "price_usd",
        F.col("prev_trend_signal").alias("from_signal"),
        F.col("trend_signal").alias("to_signal"),
    )


def regime_transitions(returns: DataFrame) -> DataFrame:
    """How often each symbol moves between market regimes on consecutive return rows."""
    return (
        returns.where(
            F.col("prev_is_return") & (F.col("prev_market_regime") != F.col("market_regime"))
        )
        .groupBy(
            "symbol",
            F.col("prev_market_regime").alias("from_regime"),
            F.col("market_regime").alias("to_regime"),
        )
        .agg(F.count(F.lit(1)).cast("long").alias("transitions"))
    )


def var_breaches(returns: DataFrame) -> DataFrame:
    """Backtest of the parametric VaR: returns below the previous row's VaR."""
    tested = returns.where(F.col("prev_is_return") & F.col("prev_var_95_1d").isNotNull())
    return (
        tested.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).cast("long").alias("tested"),
            F.count_if(F.col("log_return") < F.col("prev_var_95_1d")).cast("long").alias("breaches"),
        )
        .withColumn("breach_rate", F.col("breaches") / F.col("tested"))
    )


def approx_return_quantiles(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol, approximate 1/5/50/95/99th percentiles of log returns.

    ``percentile_approx`` is a mergeable sketch: rank error is at most
    ``n / accuracy``, well inside 1% of n at the default.
    """
    probs = [0.01, 0.05, 0.5, 0.95, 0.99]
    q = returns.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("long").alias("n_returns"),
        F.percentile_approx("log_return", probs, accuracy).alias("q"),
    )
    names = ["p01", "p05", "p50", "p95", "p99"]
    return q.select("symbol", "n_returns", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


OUTLIER_DAYS_SQL = (
    "SELECT id, symbol, price_timestamp, log_return, return_zscore, volatility_30d "
    "FROM returns WHERE risk_category = 'extreme_outlier'"
)
LATEST_INDICATORS_SQL = """
SELECT symbol, id, price_timestamp, price_usd, volatility_30d, sharpe_ratio_30d, rsi_14d,
       trend_signal, risk_category, market_regime, max_drawdown_pct, cumulative_return_pct
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY price_timestamp DESC, id DESC) AS rn
      FROM returns) WHERE rn = 1
"""
WORST_DRAWDOWN_SQL = """
SELECT symbol, max_drawdown_pct AS worst_drawdown_pct, price_timestamp AS trough_timestamp,
       price_usd AS trough_price, running_max_price AS peak_price
FROM (SELECT *, row_number() OVER (PARTITION BY symbol
                                   ORDER BY max_drawdown_pct, price_timestamp, id) AS rn
      FROM returns) WHERE rn = 1
"""
MONTHLY_RETURNS_SQL = """
SELECT symbol, CAST(date_trunc('month', price_timestamp) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS returns, sum(log_return) AS log_return_sum,
       (exp(sum(log_return)) - 1) * 100 AS return_pct
FROM returns GROUP BY 1, 2
"""
LABEL_DAY_COUNTS_SQL = """
SELECT symbol, 'trend_signal' AS label_kind, trend_signal AS label, CAST(count(*) AS BIGINT) AS rows
FROM returns GROUP BY 1, 2, 3
UNION ALL SELECT symbol, 'risk_category', risk_category, CAST(count(*) AS BIGINT) FROM returns GROUP BY 1, 2, 3
UNION ALL SELECT symbol, 'market_regime', market_regime, CAST(count(*) AS BIGINT) FROM returns GROUP BY 1, 2, 3
"""
LARGEST_MOVES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY abs(log_return) DESC NULLS LAST, id) AS BIGINT) AS position,
       id, symbol, price_timestamp, log_return, simple_return
FROM returns ORDER BY abs(log_return) DESC NULLS LAST, id LIMIT 20
"""
VOLUME_SURGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY volume_change_pct DESC, id) AS BIGINT) AS position,
       id, symbol, price_timestamp, volume_24h, volume_change_pct
FROM returns WHERE volume_change_pct IS NOT NULL
ORDER BY volume_change_pct DESC, id LIMIT 20
"""
SYMBOL_RETURNS_SQL = """
SELECT id, symbol, price_timestamp, price_usd, round(log_return, 6) AS daily_return, risk_category
FROM returns WHERE symbol = 'VLMR' ORDER BY price_timestamp, id LIMIT 10
"""
_PAIRED = """
paired AS (
  SELECT *, lag(trend_signal) OVER w AS prev_trend_signal,
         lag(market_regime) OVER w AS prev_market_regime,
         lag(var_95_1d) OVER w AS prev_var_95_1d,
         row_number() OVER w AS rn
  FROM returns WINDOW w AS (PARTITION BY symbol ORDER BY price_timestamp, id)
)
"""
TREND_CROSSOVERS_SQL = ", " + _PAIRED + """
SELECT id, symbol, price_timestamp, price_usd, prev_trend_signal AS from_signal,
       trend_signal AS to_signal
FROM paired WHERE rn > 1 AND prev_trend_signal <> trend_signal
"""
REGIME_TRANSITIONS_SQL = ", " + _PAIRED + """
SELECT symbol, prev_market_regime AS from_regime, market_regime AS to_regime,
       CAST(count(*) AS BIGINT) AS transitions
FROM paired WHERE rn > 1 AND prev_market_regime <> market_regime GROUP BY 1, 2, 3
"""
VAR_BREACHES_SQL = ", " + _PAIRED + """
SELECT symbol, CAST(count(*) AS BIGINT) AS tested,
       CAST(count(*) FILTER (WHERE log_return < prev_var_95_1d) AS BIGINT) AS breaches,
       count(*) FILTER (WHERE log_return < prev_var_95_1d) / count(*) AS breach_rate
FROM paired WHERE rn > 1 AND prev_var_95_1d IS NOT NULL GROUP BY symbol
"""
BOLLINGER_BANDS_SQL = """
SELECT id, symbol, price_timestamp, price_usd, sma_30d, price_std_30d,
       sma_30d + 2 * price_std_30d AS upper_band, sma_30d - 2 * price_std_30d AS lower_band
FROM returns
"""

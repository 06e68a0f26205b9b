"""Backtests over the returns table: forecast, value at risk and trend signal.

All take returns with the previous row's values (``returns_with_previous``).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.params import ReturnParams

CONFIDENCE_LEVELS = (0.90, 0.95, 0.975, 0.99, 0.995)


def _forecast_features() -> dict[str, Column]:
    """What is known of a symbol before a return, 0 where it has no history yet."""
    last, mean = F.col("prev_log_return"), F.col("prev_mean_return_30d")
    found = {
        "constant": F.lit(1.0),
        "last_return": last,
        "mean_return": mean,
        "trend_gap": F.try_divide("prev_sma_7d", "prev_sma_30d") - 1,
        "strength": F.when(F.col("prev_is_return"), F.col("prev_rsi_14d") / 100 - 0.5),
        "zscore": F.col("prev_return_zscore") / 10,
        "surprise": last - mean,
    }
    return {name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in found.items()}


def forecast_features(returns: DataFrame) -> DataFrame:
    """``id, month, log_return`` and one column per feature of the forecast."""
    return returns.select(
        "id",
        F.trunc(F.to_date("price_timestamp"), "month").alias("month"),
        "log_return",
        *[value.alias(name) for name, value in _forecast_features().items()],
    )


def walk_forward_forecasts(features: DataFrame, ridge: float = 0.05) -> DataFrame:
    """``id, month, log_return, forecast`` for all months but the first.

    A month's forecast is a linear fit on all earlier months. Such a fit only
    needs sums of products, so each month is summed once, and earlier months'
    sums are added up. The driver gets one row of sums per month. Forecasts stay
    within twice the typical size of earlier returns.
    """
    names = list(_forecast_features())
    size = len(names)
    pairs = [(a, b) for a in range(size) for b in range(a, size)]
    sums = features.groupBy("month").agg(
        F.sum(F.col("log_return") ** 2).alias("squares"),
        F.count("log_return").alias("rows"),
        F.array(*[F.sum(F.col(names[a]) * F.col(names[b])) for a, b in pairs]).alias("products"),
        F.array(*[F.sum(F.col(name) * F.col("log_return")) for name in names]).alias("targets"),
    )
    months = sums.orderBy("month").collect()
    matrix, target, squares, rows = np.zeros((size, size)), np.zeros(size), 0.0, 0
    weights = []
    for before, month in zip(months, months[1:]):
        for (a, b), value in zip(pairs, before.products):
            matrix[a, b] += value
            matrix[b, a] = matrix[a, b]
        target += before.targets
        squares, rows = squares + (before.squares or 0.0), rows + before.rows
        damped = matrix + np.diag(ridge * np.diag(matrix) + 1e-9)
        limit = 2 * (squares / max(rows, 1)) ** 0.5
        weights.append((month.month, np.linalg.solve(damped, target).tolist(), float(limit)))
    fitted = features.sparkSession.createDataFrame(weights, "month date, weights array<double>, most double")
    forecast = sum((F.get("weights", F.lit(n)) * F.col(name) for n, name in enumerate(names)), F.lit(0.0))
    return features.join(fitted, "month").select(
        "id", "month", "log_return", F.least(F.greatest(forecast, -F.col("most")), F.col("most")).alias("forecast")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per month: forecasts, and the root mean squared error of forecasting zero and of the model."""
    error = F.col("forecast") - F.col("log_return")
    return forecasts.groupBy("month").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.sqrt(F.avg(F.col("log_return") ** 2)).alias("zero_rmse"),
        F.sqrt(F.avg(error**2)).alias("model_rmse"),
    )


def var_calibration(returns: DataFrame, levels: Sequence[float] = CONFIDENCE_LEVELS) -> DataFrame:
    """Per confidence level, how many returns fall below the value at risk set the row before.

    All levels are counted in one pass over the returns.
    """
    factors = {level: ReturnParams(var_confidence_level=level).var_z for level in levels}
    mean, deviation = F.col("prev_mean_return_30d"), F.col("prev_volatility_30d")
    tested = returns.where(F.col("prev_is_return") & mean.isNotNull() & deviation.isNotNull())
    counts = tested.agg(
        F.count(F.lit(1)).alias("tested"),
        F.array(*[
            F.struct(
                F.lit(float(level)).alias("confidence_level"),
                F.lit(float(factor)).alias("factor"),
                F.count_if(F.col("log_return") < mean - F.lit(factor) * deviation).alias("breaches"),
            )
            for level, factor in factors.items()
        ]).alias("levels"),
    )
    return counts.select("tested", F.inline("levels")).select(
        "confidence_level", "factor", "tested", "breaches", F.try_divide("breaches", "tested").alias("breach_rate")
    )


def signal_backtest(returns: DataFrame) -> DataFrame:
    """Per symbol, the return of holding it after bullish rows only, and of holding it throughout.

    The row before decides, so no row's own signal is used. A holding is entered
    after the first of each run of bullish rows, unless no row follows.
    """
    held = F.col("prev_is_return") & (F.col("prev_trend_signal") == "bullish")
    turns = (F.col("trend_signal") == "bullish") & ~held
    last_turns = F.max_by(turns.cast("long"), F.struct("price_timestamp", "id"))
    held_return = F.coalesce(F.sum(F.when(held, F.col("log_return"))), F.lit(0.0))
    return returns.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("returns"),
        F.count_if(held).alias("held_returns"),
        (F.count_if(turns) - last_turns).alias("entries"),
        ((F.exp(held_return) - 1) * 100).alias("signal_return_pct"),
        ((F.exp(F.sum("log_return")) - 1) * 100).alias("hold_return_pct"),
    )

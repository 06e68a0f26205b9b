"""Portfolios chosen anew every month from earlier prices, and what they then returned."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's task code by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# below this variance, a series of returns is constant but for rounding
CONSTANT = 1e-24


def long_only_weights(returns: np.ndarray, shrinkage: float = 0.5, tolerance: float = 1e-12) -> np.ndarray:
    """Weights of at least 0, summing to 1, with the least variance; ``returns`` has a row per symbol.

    Covariances between different symbols are reduced by ``shrinkage``. One weight after
    the other is set to its best value until none changes. The portfolio's daily
    deviations are kept up to date meanwhile, so the covariance matrix is never built.
    """
    deviations = (returns - returns.mean(axis=1, keepdims=True)) / np.sqrt(returns.shape[1])
    variance = (deviations**2).sum(axis=1)
    constant = variance <= CONSTANT
    if constant.any():
        return constant / constant.sum()
    amounts = 1 / variance / len(variance)
    portfolio, change = amounts @ deviations, np.inf
    while change > tolerance * amounts.sum():
        change = 0.0
        for n, own in enumerate(deviations):
            slope = shrinkage * variance[n] * amounts[n] + (1 - shrinkage) * (own @ portfolio) - 1
            step = max(-slope / variance[n], -amounts[n])
            if step:
                amounts[n] += step
                portfolio += step * own
                change = max(change, abs(step))
    return amounts / amounts.sum()


def _weights_of_month(closes: pd.DataFrame) -> pd.DataFrame:
    closes = closes.sort_values("symbol", ignore_index=True)
    prices = np.array(closes["closes"].tolist())
    return closes[["month", "symbol"]].assign(weight=long_only_weights(prices[:, 1:] / prices[:, :-1] - 1))


def monthly_weights(daily: DataFrame, history_days: int = 91) -> DataFrame:
    """``month, symbol, weight``: the least-variance portfolio for every month with prices.

    Only the ``history_days`` dates before the month count, and only symbols with a close
    on each of them. A month is solved in one task, which holds that many closes for
    every symbol, however long the history is.
    """
    next_month = F.add_months(F.trunc("day", "month"), 1)
    last_month = F.trunc(F.date_add("day", history_days), "month")
    # a date serves the months that begin within history_days after it
    served = daily.select(
        "symbol", "day", "close_price", F.explode(F.sequence(next_month, last_month, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    months = daily.select(F.trunc("day", "month").alias("month")).distinct()
    complete = (
        served.join(months, "month", "left_semi")
        .groupBy("month", "symbol")
        .agg(F.sort_array(F.collect_list(F.struct("day", "close_price"))).alias("found"))
        .where(F.size("found") == history_days)
    )
    return complete.select("month", "symbol", F.col("found.close_price").alias("closes")).groupBy("month").applyInPandas(
        _weights_of_month, "month date, symbol string, weight double"
    )


def held_returns(daily: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per month: return and volatility of the weighted portfolio and of equal weights.

    Weights are restored every day. A symbol keeps its last close on dates without one.
    """
    last_days = daily.groupBy(F.trunc("day", "month").alias("month")).agg(F.max("day").alias("last_day"))
    dates = F.sequence(F.date_sub("month", 1), "last_day")
    held = weights.join(last_days, "month").select("month", "symbol", "weight", F.explode(dates).alias("day"))
    # at most 32 dates a window
    in_time = Window.partitionBy("month", "symbol").orderBy("day")
    closes = held.join(daily.select("symbol", "day", "close_price"), ["symbol", "day"], "left").withColumn(
        "close", F.last("close_price", ignorenulls=True).over(in_time)
    )
    change = F.col("close") / F.lag("close").over(in_time) - 1
    by_date = (
        closes.withColumn("change", change)
        .where(F.col("day") >= F.col("month"))
        .groupBy("month", "day")
        .agg(
            F.count(F.lit(1)).alias("symbols"),
            F.sum(F.col("weight") * F.col("change")).alias("optimized"),
            F.avg("change").alias("equal"),
        )
    )
    figures = [
        figure
        for name in ("optimized", "equal")
        for figure in (
            (F.expm1(F.sum(F.log1p(name))) * 100).alias(f"{name}_return_pct"),
            (F.stddev_pop(name) * 100).alias(f"{name}_volatility_pct"),
        )
    ]
    return by_date.groupBy("month").agg(F.max("symbols").alias("symbols"), *figures)

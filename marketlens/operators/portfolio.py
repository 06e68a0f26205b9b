"""Cross-asset statistics: pairwise return correlation and a minimum-variance portfolio.

Pairwise statistics over "the days on which both symbols have a return"
need, for every pair, sums over their common days. Rather than joining every
day's symbols with each other, each block of days is turned into a dense
day x symbol matrix inside one task and the per-pair sums come out of a few
matrix products (a Gram matrix, as distributed covariance routines do). A
task holds one block of days for all symbols, so its size is bounded by the
block length times the number of symbols, not by the data; partial sums of
all blocks are then added per pair with an ordinary grouped aggregate.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import cut_lineage

# Ship this module's task code by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_SUMS_SCHEMA = (
    "symbol_a string, symbol_b string, n long, sum_a double, sum_b double, "
    "sum_aa double, sum_bb double, sum_ab double"
)


def daily_log_returns(daily: DataFrame) -> DataFrame:
    """Close-to-close log return per symbol and day, when the day before has a close.

    An equi-join of each day with the previous calendar day; no window over
    a whole symbol.
    """
    prev = daily.select(
        "symbol",
        F.date_add("day", 1).alias("day"),
        F.col("close_price").alias("prev_close"),
    )
    joined = daily.select("symbol", "day", "close_price").join(prev, ["symbol", "day"])
    return joined.select(
        "symbol", "day", F.log(F.try_divide(F.col("close_price"), F.col("prev_close"))).alias("r")
    ).where(F.col("r").isNotNull())


def _block_pair_sums(block: pd.DataFrame) -> pd.DataFrame:
    """Per-pair sums over the days of one block, from dense matrix products."""
    wide = block.pivot_table(index="day", columns="symbol", values="r", aggfunc="first")
    symbols = np.array(wide.columns, dtype=object)
    present = wide.notna().to_numpy(dtype=np.float64)
    x = np.nan_to_num(wide.to_numpy(dtype=np.float64))
    n = present.T @ present
    sum_a = x.T @ present  # [a, b]: sum of a's returns on days b also has one
    sum_aa = (x * x).T @ present
    sum_ab = x.T @ x
    ia, ib = np.triu_indices(len(symbols), k=1)
    keep = n[ia, ib] > 0
    ia, ib = ia[keep], ib[keep]
    return pd.DataFrame(
        {
            "symbol_a": symbols[ia],
            "symbol_b": symbols[ib],
            "n": n[ia, ib].astype(np.int64),
            "sum_a": sum_a[ia, ib],
            "sum_b": sum_a[ib, ia],
            "sum_aa": sum_aa[ia, ib],
            "sum_bb": sum_aa[ib, ia],
            "sum_ab": sum_ab[ia, ib],
        }
    )


def pair_sums(returns: DataFrame, block_days: int = 28) -> DataFrame:
    """Per symbol pair (a < b by code point): common days and the sums over them."""
    blocked = returns.withColumn("_block", F.floor(F.unix_date("day") / F.lit(block_days)))
    partial = blocked.groupBy("_block").applyInPandas(
        lambda pdf: _block_pair_sums(pdf.sort_values("symbol")), PAIR_SUMS_SCHEMA
    )
    # pandas orders columns by Python string order, i.e. by code point, so a < b holds
    return partial.groupBy("symbol_a", "symbol_b").agg(
        *[F.sum(c).alias(c) for c in ["n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab"]]
    )


def return_correlation(daily: DataFrame, min_days: int = 30, block_days: int = 28) -> DataFrame:
    """Pearson correlation of daily log returns per symbol pair over common days.

    Pairs with fewer than ``min_days`` common days are left out; the
    correlation is NULL when either series is constant over those days.
    """
    sums = pair_sums(daily_log_returns(daily), block_days).where(F.col("n") >= min_days)
    n = F.col("n").cast("double")
    cov = n * F.col("sum_ab") - F.col("sum_a") * F.col("sum_b")
    var_a = n * F.col("sum_aa") - F.col("sum_a") * F.col("sum_a")
    var_b = n * F.col("sum_bb") - F.col("sum_b") * F.col("sum_b")
    # relative tolerance: a constant series leaves only rounding in its variance
    flat_a = var_a <= F.lit(1e-12) * n * F.col("sum_aa")
    flat_b = var_b <= F.lit(1e-12) * n * F.col("sum_bb")
    # rounding can push |r| a hair past 1; clamp (greatest/least would turn NULL into a bound)
    raw = F.least(F.greatest(cov / F.sqrt(var_a * var_b), F.lit(-1.0)), F.lit(1.0))
    corr = F.when(flat_a | flat_b, F.lit(None).cast("double")).otherwise(raw)
    return sums.select(
        "symbol_a",
        "symbol_b",
        F.col("n").cast("long").alias("days"),
        corr.alias("correlation"),
    )


def _days_of_deviations(rets: DataFrame, own: DataFrame) -> DataFrame:
    """One row per day: positions of the symbols with a return, and their scaled deviations.

    A day without a return counts as an average one. The scale makes up for such days,
    so that a symbol's sum of squares over all days is its own variance.
    """
    deviation = (F.col("r") - F.col("mean")) / F.sqrt(F.col("n"))
    placed = rets.join(own.select("symbol", "position", "mean", "n"), "symbol")
    found = placed.groupBy("day").agg(F.collect_list(F.struct("position", deviation.alias("deviation"))).alias("found"))
    return cut_lineage(found.select(
        F.col("found.position").alias("positions"), F.col("found.deviation").alias("deviations")
    ))


def _times_covariance(days: DataFrame, vector: np.ndarray) -> np.ndarray:
    """The covariance matrix times ``vector``, without the matrix.

    Every day's portfolio return is spread back over the day's symbols. Tasks add up
    their days, and one number per symbol comes back.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros(len(vector))
        for batch in batches:
            lists = batch.column("positions")
            position, deviation = lists.flatten().to_numpy(), batch.column("deviations").flatten().to_numpy()
            day = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            returned = np.bincount(day, deviation * vector[position], minlength=len(lists))
            product += np.bincount(position, deviation * returned[day], minlength=len(vector))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vector))), pa.array(product)], ["position", "product"])

    sums = days.mapInArrow(multiply, "position long, product double").groupBy("position").agg(F.sum("product").alias("product"))
    found = np.zeros(len(vector))
    for row in sums.collect():
        found[row.position] = row["product"]
    return found


def min_variance_weights(
    daily: DataFrame, min_days: int = 30, shrinkage: float = 0.1, tolerance: float = 1e-7
) -> DataFrame:
    """Fully invested minimum-variance weights over symbols with enough history.

    The covariances, all taken over the same days, are reduced by ``shrinkage``, so
    that chance doesn't rule. The weights solve ``covariance x weights = constant``
    by conjugate gradients. Each step multiplies by the covariance matrix where the
    returns lie; the matrix itself is never built, and one number per symbol
    reaches the driver. Weights may be negative (short positions); they sum to one.
    """
    rets = cut_lineage(daily_log_returns(daily))
    own = rets.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("r").alias("var"), F.avg("r").alias("mean")
    ).where((F.col("n") >= min_days) & (F.col("var") > 0))
    spark = daily.sparkSession
    schema = "symbol string, weight double, daily_volatility double, mean_daily_return double"
    stats = sorted(own.collect(), key=lambda row: row.symbol)
    if not stats:
        return spark.createDataFrame([], schema)
    numbered = spark.createDataFrame([(n, *row) for n, row in enumerate(stats)], "position long, symbol string, n long, "
                                                                                "var double, mean double")
    days = _days_of_deviations(rets, numbered)
    variance = np.array([row.var for row in stats])
    solution, left = np.zeros(len(stats)), np.ones(len(stats))
    scaled = left / variance
    direction, size = scaled, left @ scaled
    for _ in range(10 * len(stats)):
        if np.abs(left).max() <= tolerance:
            break
        image = (1 - shrinkage) * _times_covariance(days, direction) + shrinkage * variance * direction
        step = size / (direction @ image)
        solution, left = solution + step * direction, left - step * image
        scaled = left / variance
        direction, size = scaled + (left @ scaled) / size * direction, left @ scaled
    weights = solution / solution.sum()
    rows = [(r.symbol, float(w), float(r.var**0.5), float(r.mean)) for r, w in zip(stats, weights)]
    return spark.createDataFrame(rows, schema)

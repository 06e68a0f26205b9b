"""Market views over staged prices and quotes: daily bars, gaps, coverage, quote gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import epoch_seconds
from marketlens.operators.series import (
    asof_latest,
    with_max_before,
    with_previous,
    with_running_total,
)
from marketlens.operators.portfolio import daily_log_returns

ORDER = ["price_timestamp", "id"]


def daily_close(staged: DataFrame) -> DataFrame:
    """Open, high, low, close and count per symbol and calendar day.

    One grouped aggregate with ``min_by``/``max_by`` for open and close, so a
    hot symbol's day is combined from partial results.
    """
    order = F.struct(*ORDER)
    return staged.groupBy("symbol", F.to_date("price_timestamp").alias("day")).agg(
        F.min_by("price_usd", order).alias("open_price"),
        F.max("price_usd").alias("high_price"),
        F.min("price_usd").alias("low_price"),
        F.max_by("price_usd", order).alias("close_price"),
        F.count(F.lit(1)).cast("long").alias("points"),
    )


def cap_weighted_index(staged: DataFrame) -> DataFrame:
    """Daily market index, weighted by the market capitalisation of the day before.

    A symbol is a member on a day when it also has a close, and a capitalisation
    above 0, on the day before. The level starts at 100 and follows the members'
    mean return; days without members leave it as it is.
    """
    closes = staged.groupBy("symbol", F.to_date("price_timestamp").alias("day")).agg(
        F.max_by(F.struct("price_usd", "market_cap_usd"), F.struct(*ORDER)).alias("close")
    )
    before = closes.where(F.col("close.market_cap_usd") > 0).select(
        "symbol", F.date_add("day", 1).alias("day"), F.col("close").alias("before")
    )
    weight = F.col("before.market_cap_usd")
    change = F.col("close.price_usd") / F.col("before.price_usd") - 1
    days = closes.join(before, ["symbol", "day"], "left").groupBy("day").agg(
        F.count("before").alias("members"),
        (F.try_divide(F.sum(weight * change), F.sum(weight)) * 100).alias("return_pct"),
    )
    # one row per calendar day
    growth = F.sum(F.coalesce(F.log1p(F.col("return_pct") / 100), F.lit(0.0))).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    )
    return days.withColumn("index_level", 100 * F.exp(growth))


def series_gaps(
    staged: DataFrame, slices: int | None = None
) -> DataFrame:
    """Longest time gap between consecutive points per symbol, and where it starts."""
    paired = with_previous(
        staged, ["price_timestamp"], ["symbol"], ORDER, slices=slices,
    )
    gap = F.when(
        F.col("has_prev"),
        F.timestamp_diff("SECOND", F.col("prev_price_timestamp"), F.col("price_timestamp")),
    )
    with_gap = paired.select("symbol", F.col("prev_price_timestamp").alias("start"), gap.alias("gap"))
    return with_gap.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("long").alias("points"),
        F.max("gap").cast("long").alias("largest_gap_seconds"),
        # greatest gap, earliest start on ties
        F.max_by(
            "start", F.when(F.col("gap").isNotNull(), F.struct("gap", -epoch_seconds("start")))
        ).alias("gap_start"),
    )


def approx_daily_symbols(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact points and approximate distinct symbols per calendar day (HyperLogLog++)."""
    return staged.groupBy(F.to_date("price_timestamp").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("points"),
        F.approx_count_distinct("symbol", rsd).cast("long").alias("symbols"),
    )


def quote_price_gap(
    quotes: DataFrame, staged: DataFrame, slices: int | None = None
) -> DataFrame:
    """Each priced quote against the last staged price at or before its fetch time."""
    priced = quotes.where(F.col("price_usd").isNotNull()).select(
        "quote_id", "coin_id", "symbol", "fetched_at", "price_usd"
    )
    matched = asof_latest(
        priced,
        staged.select("symbol", "price_timestamp", "id", "price_usd"),
        key="symbol",
        left_time="fetched_at",
        right_time="price_timestamp",
        right_tiebreak="id",
        carry=["price_usd", "price_timestamp"],
        slices=slices,
    )
    return matched.where(F.col("asof_price_timestamp").isNotNull()).select(
        "quote_id",
        "coin_id",
        "symbol",
        "fetched_at",
        F.col("price_usd").alias("quote_price"),
        F.col("asof_price_usd").alias("last_price"),
        F.col("asof_price_timestamp").alias("last_timestamp"),
        ((F.col("price_usd") / F.col("asof_price_usd") - 1) * 100).alias("gap_pct"),
    )


def market_beta(daily: DataFrame, min_days: int = 30) -> DataFrame:
    """Per symbol: beta and correlation of daily log returns against the market.

    The market return of a day is the equal-weighted mean of all symbols'
    returns that day. Both steps are grouped aggregates (the market table
    has one row per day), so no symbol's history is gathered in one task.
    """
    rets = daily_log_returns(daily)
    market = rets.groupBy("day").agg(F.avg("r").alias("m"), F.count(F.lit(1)).alias("n_symbols"))
    joined = rets.join(market, "day")
    per = joined.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        F.covar_pop("r", "m").alias("_cov"),
        F.var_pop("m").alias("_var_m"),
        F.corr("r", "m").alias("correlation"),
    )
    return per.where(F.col("days") >= min_days).select(
        "symbol",
        "days",
        F.when(F.col("_var_m") > 0, F.col("_cov") / F.col("_var_m")).alias("beta"),
        "correlation",
    )


def stale_symbols(staged: DataFrame, max_lag_days: float = 7.0) -> DataFrame:
    """Symbols whose newest point trails the newest point of any symbol by more than ``max_lag_days``.

    One row per symbol is aggregated first; the overall newest time is a
    window over that per-symbol table, whose size is the number of symbols.
    """
    last = staged.groupBy("symbol").agg(
        F.max_by(F.struct("price_timestamp", "price_usd"), F.struct(*ORDER)).alias("l"),
        F.count(F.lit(1)).cast("long").alias("points"),
    )
    flat = last.select(
        "symbol",
        "points",
        F.col("l.price_timestamp").alias("last_timestamp"),
        F.col("l.price_usd").alias("last_price"),
    )
    newest = F.max("last_timestamp").over(Window.partitionBy(F.lit(0)))
    lagged = flat.withColumn("newest_timestamp", newest).withColumn(
        "lag_days", F.timestamp_diff("SECOND", "last_timestamp", "newest_timestamp") / 86400.0
    )
    return lagged.where(F.col("lag_days") > max_lag_days).select(
        "symbol", "points", "last_timestamp", "last_price", "newest_timestamp", "lag_days"
    )


def drawdown_episodes(
    staged: DataFrame, slices: int | None = None
) -> DataFrame:
    """Every fall below a running peak: peak, trough, depth and when the peak was regained.

    A row is at its peak when its price is at least every earlier price of
    the symbol; an episode is an at-peak row and the rows below it that
    follow. Episodes with at least one row below the peak are reported;
    ``recovered_at`` is the time of the next at-peak row, NULL while the
    price is still below the peak. Running maximum and episode numbers use
    the sliced helpers; the rest are grouped aggregates and an
    equi-join of each episode with the next one.
    """
    before = with_max_before(
        staged.withColumn("_order", F.struct(*ORDER)), "price_usd", ["symbol"], "_order",
        "_peak_before", slices,
    )
    marked = before.withColumn(
        "_at_peak",
        F.when(
            F.col("_peak_before").isNull() | (F.col("price_usd") >= F.col("_peak_before")), 1
        ).otherwise(0),
    )
    numbered = with_running_total(marked, "_at_peak", ["symbol"], ORDER, "episode", slices)
    order = F.struct(*ORDER)
    episodes = numbered.groupBy("symbol", "episode").agg(
        F.min_by(F.struct("price_timestamp", "price_usd"), order).alias("peak"),
        F.min_by(
            F.struct("price_timestamp", "price_usd"),
            F.when(F.col("_at_peak") == 0, F.struct("price_usd", *ORDER)),
        ).alias("trough"),
        F.count_if(F.col("_at_peak") == 0).cast("long").alias("points"),
    )
    following = episodes.select(
        "symbol",
        (F.col("episode") - 1).alias("episode"),
        F.col("peak.price_timestamp").alias("recovered_at"),
    )
    fell = episodes.where(F.col("points") > 0).join(following, ["symbol", "episode"], "left")
    peak, trough = F.col("peak.price_usd"), F.col("trough.price_usd")
    return fell.select(
        "symbol",
        F.col("peak.price_timestamp").alias("peak_timestamp"),
        peak.alias("peak_price"),
        F.col("trough.price_timestamp").alias("trough_timestamp"),
        trough.alias("trough_price"),
        ((trough - peak) / peak * 100).alias("depth_pct"),
        "points",
        "recovered_at",
    )


def rolling_beta(daily: DataFrame, window: int = 30) -> DataFrame:
    """Per symbol and day: beta and correlation against the market over the trailing ``window`` return days.

    The market return of a day is the equal-weighted mean of all symbols'
    returns that day; a symbol's window is its last ``window`` days that have
    a return (fewer at the start, reported with ``days``). The series is one
    row per symbol and calendar day, so a window over one symbol's days is
    bounded by the calendar, not by how many points the symbol has.
    """
    rets = daily_log_returns(daily)
    market = rets.groupBy("day").agg(F.avg("r").alias("m"))
    joined = rets.join(market, "day")
    w = Window.partitionBy("symbol").orderBy("day").rowsBetween(-(window - 1), 0)
    r, m = F.col("r"), F.col("m")
    sums = joined.select(
        "symbol",
        "day",
        F.count(F.lit(1)).over(w).cast("long").alias("days"),
        F.sum(r).over(w).alias("sr"),
        F.sum(m).over(w).alias("sm"),
        F.sum(r * m).over(w).alias("srm"),
        F.sum(m * m).over(w).alias("smm"),
        F.sum(r * r).over(w).alias("srr"),
    )
    n = F.col("days").cast("double")
    cov = n * F.col("srm") - F.col("sr") * F.col("sm")
    var_m = n * F.col("smm") - F.col("sm") * F.col("sm")
    var_r = n * F.col("srr") - F.col("sr") * F.col("sr")
    # a flat series leaves only rounding in its variance
    flat_m = var_m <= F.lit(1e-12) * n * F.col("smm")
    flat_r = var_r <= F.lit(1e-12) * n * F.col("srr")
    return sums.select(
        "symbol",
        "day",
        "days",
        F.when(~flat_m, cov / var_m).alias("beta"),
        F.when(~flat_m & ~flat_r, F.least(F.greatest(cov / F.sqrt(var_m * var_r), F.lit(-1.0)), F.lit(1.0)))
        .alias("correlation"),
    )


def intraday_volatility(staged: DataFrame, slices: int | None = None) -> DataFrame:
    """Per symbol and calendar day with at least two points: realised volatility.

    Consecutive points of the same symbol and day (by time, then id) give log
    returns; ``realized_volatility`` is the square root of their summed
    squares, ``mean_abs_return`` their mean absolute value. The predecessor
    comes from the sliced helper keyed by (symbol, day), so a day with very many
    points is not held by one task.
    """
    with_day = staged.withColumn("day", F.to_date("price_timestamp"))
    paired = with_previous(
        with_day,
        ["price_usd"],
        ["symbol", "day"],
        ORDER,
        slices=slices,
    )
    r = F.log(F.try_divide(F.col("price_usd"), F.col("prev_price_usd")))
    steps = paired.select("symbol", "day", F.when(F.col("has_prev"), r).alias("r"))
    return (
        steps.groupBy("symbol", "day")
        .agg(
            F.count(F.lit(1)).cast("long").alias("points"),
            F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("realized_volatility"),
            F.avg(F.abs("r")).alias("mean_abs_return"),
        )
        .where(F.col("points") >= 2)
    )


def volume_weighted_price(staged: DataFrame) -> DataFrame:
    """Per symbol and day: volume-weighted mean price over points with positive volume.

    A grouped aggregate of price x volume and volume, combined before its
    shuffle; days whose points all lack a positive volume are left out.
    """
    traded = staged.where(F.col("volume_24h") > 0)
    return (
        traded.groupBy("symbol", F.to_date("price_timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("points"),
            F.sum(F.col("price_usd") * F.col("volume_24h")).alias("_pv"),
            F.sum("volume_24h").alias("total_volume"),
        )
        .select("symbol", "day", "points", (F.col("_pv") / F.col("total_volume")).alias("vwap"), "total_volume")
    )

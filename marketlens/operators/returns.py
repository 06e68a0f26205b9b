"""Returns model: point-to-point returns, rolling indicators and labels.

Each symbol's staged series is ordered by ``price_timestamp`` and then ``id``.
Every window counts rows and includes the symbol's first row, which is
dropped from the output afterwards (it has no return).

A symbol's whole history never has to fit one task. The rows, ordered by symbol
and time, are cut into slices of about equal size (a short series is one
slice). A slice is computed with a copy of the rows just before it - exactly
as many as the longest window reaches back - so every trailing window is exact.
Running values (peak price, return since the first point) come from a prefix
scan over one summary row per slice. The summaries and the copied rows are
small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import epoch_seconds, market_regime, risk_category, rsi, trend_signal
from marketlens.operators.joins import join_null_safe
from marketlens.operators.series import ordered_slices
from marketlens.params import DEFAULT_BUCKET_DAYS, DEFAULT_RETURN_PARAMS, ReturnParams
from marketlens.schemas import RETURNS_COLUMNS
from marketlens.session import cut_lineage

ORDER = ["price_timestamp", "id"]

PRICE_RETURN_COLUMNS = [
    "id",
    "symbol",
    "price_timestamp",
    "price_usd",
    "volume_24h",
    "simple_return",
    "log_return",
    "price_change_usd",
    "volume_change_pct",
    "running_max_price",
    "max_drawdown_pct",
    "cumulative_return_pct",
]

ROLLING_COLUMNS = [
    "id",
    "symbol",
    "price_timestamp",
    "volatility_7d",
    "volatility_30d",
    "mean_return_30d",
    "sma_7d",
    "sma_30d",
    "sharpe_ratio_30d",
    "return_zscore",
    "trend_signal",
    "rsi_14d",
    "var_95_1d",
]


# What a row also gets from the row before it; unused ones cost nothing.
CARRIED_COLUMNS = [
    "trend_signal",
    "market_regime",
    "var_95_1d",
    "log_return",
    "volatility_7d",
    "volatility_30d",
    "mean_return_30d",
    "sma_7d",
    "sma_30d",
    "rsi_14d",
    "return_zscore",
]


def _trailing(window, n: int):
    """This row and the ``n - 1`` rows before it."""
    return window.rowsBetween(-(n - 1), Window.currentRow)


def _with_steps(df: DataFrame, part: list[str]) -> DataFrame:
    """Add the previous row's price and volume, and the point-to-point returns."""
    w = Window.partitionBy(*part).orderBy(*ORDER)
    stepped = df.select(
        "*",
        F.lag("price_usd").over(w).alias("_prev_price"),
        F.lag("volume_24h").over(w).alias("_prev_volume"),
    )
    p, prev = F.col("price_usd"), F.col("_prev_price")
    ratio = F.try_divide(p, prev)
    return stepped.select(
        "*",
        (ratio - 1).alias("simple_return"),
        F.log(ratio).alias("log_return"),
        (p - prev).alias("price_change_usd"),
        (F.try_divide(F.col("volume_24h"), F.col("_prev_volume")) - 1).alias("volume_change_pct"),
    )


def _rolling(df: DataFrame, part: list[str], params: ReturnParams) -> DataFrame:
    """Trailing-row indicators over a frame that already has ``log_return``.

    All frames share one partitioning and ordering, so Spark evaluates them in
    one window operator after one sort.
    """
    w = Window.partitionBy(*part).orderBy(*ORDER)
    r, p = F.col("log_return"), F.col("price_usd")

    def gated_std(n: int, values: Column = r) -> Column:
        frame = _trailing(w, n)
        return F.when(F.count(F.lit(1)).over(frame) >= n, F.stddev_pop(values).over(frame))

    rsi_frame = _trailing(w, params.rsi_period)
    gain = F.when(r > 0, r).otherwise(F.lit(0.0))
    loss = F.when(r < 0, -r).otherwise(F.lit(0.0))
    return df.select(
        "*",
        gated_std(params.volatility_short_window).alias("volatility_7d"),
        gated_std(params.volatility_window).alias("volatility_30d"),
        F.avg(r).over(_trailing(w, params.volatility_window)).alias("mean_return_30d"),
        F.avg(p).over(_trailing(w, params.ma_short_period)).alias("sma_7d"),
        F.avg(p).over(_trailing(w, params.ma_long_period)).alias("sma_30d"),
        gated_std(params.ma_long_period, p).alias("price_std_30d"),
        F.avg(gain).over(rsi_frame).alias("_mean_gain"),
        F.avg(loss).over(rsi_frame).alias("_mean_loss"),
    )


def _labels(df: DataFrame, params: ReturnParams) -> DataFrame:
    """Row expressions over the windowed columns."""
    s, m, r = F.col("volatility_30d"), F.col("mean_return_30d"), F.col("log_return")
    peak, p = F.col("running_max_price"), F.col("price_usd")
    scored = df.select(
        "*",
        F.when(s > 0, m / s).alias("sharpe_ratio_30d"),
        F.when(s > 0, (r - m) / s).alias("return_zscore"),
        trend_signal("sma_7d", "sma_30d").alias("trend_signal"),
        rsi("_mean_gain", "_mean_loss").alias("rsi_14d"),
        (m - F.lit(params.var_z) * s).alias("var_95_1d"),
        F.when(peak > 0, (p - peak) / peak * 100).otherwise(F.lit(0.0)).alias("max_drawdown_pct"),
        (p / F.col("_first_price") - 1).alias("cumulative_return_pct"),
    )
    return scored.select(
        "*",
        risk_category("return_zscore", "volatility_30d", params).alias("risk_category"),
        market_regime("volatility_30d", "mean_return_30d", params).alias("market_regime"),
    )


def slice_summaries(staged: DataFrame, reach: int = 30) -> DataFrame:
    """One row per (symbol, slice) with what its neighbours need.

    ``start``: rows of the symbol before the slice (its first row's position);
    ``prev_max``: highest price before the slice; ``first_price``: the
    symbol's first price; ``sources``: earlier slices holding some of the
    ``reach`` rows just before this slice, with the rank from the end up to
    which their rows are needed. Computed from a partial aggregate, so its
    size is the number of slices, not of rows.
    """
    per_slice = staged.groupBy("symbol", "bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("price_usd").alias("slice_max"),
        F.min_by("price_usd", F.struct(*ORDER)).alias("slice_first"),
    )
    wb = Window.partitionBy("symbol").orderBy("bucket")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    with_prefix = per_slice.select(
        "symbol",
        "bucket",
        "rows",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
        F.max("slice_max").over(before).alias("prev_max"),
        F.first("slice_first").over(
            wb.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ).alias("first_price"),
    ).withColumn("end", F.col("start") + F.col("rows"))
    # Each earlier slice holds at least one row, so the rows needed by a
    # slice lie within the ``reach`` slices before it.
    earlier = F.collect_list(F.struct("bucket", "end")).over(wb.rowsBetween(-reach, -1))
    return with_prefix.select(
        "symbol",
        "bucket",
        "start",
        "prev_max",
        "first_price",
        F.filter(earlier, lambda e: e["end"] > F.col("start") - reach).alias("sources"),
    )


def slice_of(ts_col: str, bucket_days: int = DEFAULT_BUCKET_DAYS) -> Column:
    """The time slice a point falls in: ``bucket_days``-wide periods since 1970."""
    return F.floor(epoch_seconds(ts_col) / F.lit(bucket_days * 86400))


def _windowed(
    staged: DataFrame, params: ReturnParams, bucket_days: int, only: DataFrame | None, n_slices: int | None
) -> DataFrame:
    """Rows with all windowed columns, computed slice by slice."""
    # One row more than the longest window, so the last copied row's own
    # indicators are exact too (reports compare a row with its predecessor).
    reach = params.longest_window + 1
    if only is None:
        rows = ordered_slices(staged, ["symbol"], ORDER, n_slices, "bucket")
        slices = slice_summaries(rows, reach)
        return _rolled(rows, rows, slices, staged.columns, reach, params)
    # One row per symbol is sent to the history, which is never shuffled: only
    # its summaries, the changed slices and the slices just before them are.
    rows = staged.join(F.broadcast(only), "symbol").withColumn("bucket", slice_of("price_timestamp", bucket_days))
    slices = cut_lineage(
        slice_summaries(rows, reach).join(F.broadcast(only), "symbol").where("bucket >= from_bucket").drop("from_bucket")
    )
    sources = slices.select("symbol", F.explode("sources.bucket").alias("bucket")).distinct()
    before = rows.join(F.broadcast(sources), ["symbol", "bucket"])
    return _rolled(rows.where("bucket >= from_bucket"), before, slices, staged.columns, reach, params)


def _rolled(
    rows: DataFrame, before: DataFrame, slices: DataFrame, columns: list[str], reach: int, params: ReturnParams
) -> DataFrame:
    """Windowed columns of ``rows``, whose slices are summarised in ``slices``.

    ``before`` holds at least the slices named as their ``sources``.
    """

    # Copies of the last ``reach`` rows of each slice, sent to the later
    # slices that need them. The rank filter is applied before the shuffle
    # (partial window group limit), so only a few rows per slice move.
    tail_w = Window.partitionBy("symbol", "bucket").orderBy(
        F.col("price_timestamp").desc(), F.col("id").desc()
    )
    split = slices.where(F.col("start") > 0).select("symbol").distinct()
    tails = (
        join_null_safe(before, split, ["symbol"])
        .withColumn("_rank_from_end", F.row_number().over(tail_w))
        .where(F.col("_rank_from_end") <= reach)
        .withColumn("_from_end", F.col("_rank_from_end") - 1)
        .drop("_rank_from_end")
        .withColumnRenamed("bucket", "source_bucket")
    )
    links = slices.select(
        "symbol",
        F.col("bucket").alias("target_bucket"),
        F.col("start").alias("target_start"),
        F.explode("sources").alias("src"),
    ).select(
        "symbol",
        "target_bucket",
        F.col("src.bucket").alias("source_bucket"),
        # rank from the end of the source slice up to which rows are needed
        (F.col("src.end") - 1 - F.col("target_start") + reach).alias("max_from_end"),
    )
    own = rows.select(*columns, "bucket", F.lit(False).alias("_context"))
    context = (
        join_null_safe(tails, links, ["symbol", "source_bucket"])
        .where(F.col("_from_end") <= F.col("max_from_end"))
        .select(*columns, F.col("target_bucket").alias("bucket"), F.lit(True).alias("_context"))
    )
    combined = join_null_safe(
        own.unionByName(context), slices.select("symbol", "bucket", "prev_max", "first_price"), ["symbol", "bucket"]
    )

    part = ["symbol", "bucket"]
    w = Window.partitionBy(*part).orderBy(*ORDER)
    stepped = _with_steps(combined, part)
    rolled = _rolling(stepped, part, params).select(
        "*",
        # Copied rows come from earlier slices, so they never exceed prev_max.
        F.greatest(
            F.col("prev_max"),
            F.max("price_usd").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        ).alias("running_max_price"),
        F.col("first_price").alias("_first_price"),
    )
    return rolled


def compute_returns(
    staged: DataFrame,
    params: ReturnParams = DEFAULT_RETURN_PARAMS,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
    only: DataFrame | None = None,
    slices: int | None = None,
) -> DataFrame:
    """All returns columns plus helpers, ``bucket`` (the slice) among them.

    ``only`` - a frame of (symbol, from_bucket) - limits the output to those
    symbols' slices from ``from_bucket`` on, for incremental updates; slices
    are then ``bucket_days``-wide periods, so their ids stay stable as data
    arrives. ``slices`` sets the number of slices otherwise.
    """
    windowed, part = _windowed(staged, params, bucket_days, only, slices), ["symbol", "bucket"]
    # The previous row's values, for reports on changes between return rows;
    # same partitioning and order as above, so no further shuffle or sort.
    w = Window.partitionBy(*part).orderBy(*ORDER)
    labelled = _labels(windowed, params)
    with_prev = labelled.select(
        "*",
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in CARRIED_COLUMNS],
        # the previous row is itself a return row unless it is the symbol's first
        F.lag(F.col("_prev_price").isNotNull(), 1, False).over(w).alias("prev_is_return"),
    )
    return with_prev.where(~F.col("_context") & F.col("_prev_price").isNotNull())


PREVIOUS_COLUMNS = [*(f"prev_{c}" for c in CARRIED_COLUMNS), "prev_is_return"]


def returns_with_previous(
    staged: DataFrame,
    params: ReturnParams = DEFAULT_RETURN_PARAMS,
    slices: int | None = None,
) -> DataFrame:
    """The returns table plus the previous row's labels and indicators (``prev_...``)."""
    return compute_returns(staged, params, slices=slices).select(
        *RETURNS_COLUMNS, *PREVIOUS_COLUMNS
    )


def returns_model(
    staged: DataFrame,
    params: ReturnParams = DEFAULT_RETURN_PARAMS,
    slices: int | None = None,
) -> DataFrame:
    """The returns table: one row per staged row except each symbol's first."""
    return compute_returns(staged, params, slices=slices).select(*RETURNS_COLUMNS)


def price_returns(staged: DataFrame, **kwargs) -> DataFrame:
    """Returns, changes, running peak, drawdown and cumulative return."""
    return compute_returns(staged, **kwargs).select(*PRICE_RETURN_COLUMNS)


def rolling_indicators(staged: DataFrame, **kwargs) -> DataFrame:
    """Trailing-row volatility, means, RSI, Sharpe, z-score, VaR and trend."""
    return compute_returns(staged, **kwargs).select(*ROLLING_COLUMNS)


def risk_labels(staged: DataFrame, **kwargs) -> DataFrame:
    """Risk category and market regime per return row."""
    return compute_returns(staged, **kwargs).select(
        "id", "symbol", "price_timestamp", "risk_category", "market_regime"
    )


def bollinger_bands(staged: DataFrame, num_std: float = 2.0, **kwargs) -> DataFrame:
    """Price bands ``num_std`` population deviations around the long moving average."""
    out = compute_returns(staged, **kwargs)
    sd = F.col("price_std_30d")
    return out.select(
        "id",
        "symbol",
        "price_timestamp",
        "price_usd",
        "sma_30d",
        "price_std_30d",
        (F.col("sma_30d") + F.lit(num_std) * sd).alias("upper_band"),
        (F.col("sma_30d") - F.lit(num_std) * sd).alias("lower_band"),
    )


def parameterized_returns(staged: DataFrame, params: ReturnParams, **kwargs) -> DataFrame:
    """Indicators and labels recomputed with user-set windows and confidence."""
    out = compute_returns(staged, params=params, **kwargs)
    return out.select(
        "id",
        "symbol",
        "price_timestamp",
        F.col("sma_7d").alias("sma_short"),
        F.col("sma_30d").alias("sma_long"),
        F.col("volatility_30d").alias("volatility"),
        F.col("mean_return_30d").alias("mean_return"),
        F.col("rsi_14d").alias("rsi"),
        F.col("var_95_1d").alias("var_1d"),
        "trend_signal",
        "risk_category",
        "market_regime",
    )


def _returns_sql_body(
    vol_short: int = 7,
    vol_long: int = 30,
    ma_short: int = 7,
    ma_long: int = 30,
    rsi_n: int = 14,
    var_z: float = 1.645,
) -> str:
    """DuckDB SQL of the windowed stage over a CTE named ``staged``."""
    def frame(n: int) -> str:
        return f"(PARTITION BY symbol ORDER BY price_timestamp, id ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"

    return f"""
stepped AS (
  SELECT *, lag(price_usd) OVER w AS prev_price, lag(volume_24h) OVER w AS prev_volume
  FROM staged
  WINDOW w AS (PARTITION BY symbol ORDER BY price_timestamp, id)
),
stepped_returns AS (
  SELECT *, price_usd / prev_price - 1 AS simple_return,
         ln(price_usd / prev_price) AS log_return,
         price_usd - prev_price AS price_change_usd,
         volume_24h / nullif(prev_volume, 0) - 1 AS volume_change_pct
  FROM stepped
),
rolled AS (
  SELECT *,
    CASE WHEN count(*) OVER {frame(vol_short)} >= {vol_short}
         THEN stddev_pop(log_return) OVER {frame(vol_short)} END AS volatility_7d,
    CASE WHEN count(*) OVER {frame(vol_long)} >= {vol_long}
         THEN stddev_pop(log_return) OVER {frame(vol_long)} END AS volatility_30d,
    avg(log_return) OVER {frame(vol_long)} AS mean_return_30d,
    avg(price_usd) OVER {frame(ma_short)} AS sma_7d,
    avg(price_usd) OVER {frame(ma_long)} AS sma_30d,
    CASE WHEN count(*) OVER {frame(ma_long)} >= {ma_long}
         THEN stddev_pop(price_usd) OVER {frame(ma_long)} END AS price_std_30d,
    avg(CASE WHEN log_return > 0 THEN log_return ELSE 0 END) OVER {frame(rsi_n)} AS mean_gain,
    avg(CASE WHEN log_return < 0 THEN -log_return ELSE 0 END) OVER {frame(rsi_n)} AS mean_loss,
    max(price_usd) OVER w_all AS running_max_price,
    exp(sum(coalesce(log_return, 0)) OVER w_all) - 1 AS cumulative_return_pct
  FROM stepped_returns
  WINDOW w_all AS (PARTITION BY symbol ORDER BY price_timestamp, id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
scored AS (
  SELECT *,
    CASE WHEN volatility_30d > 0 THEN mean_return_30d / volatility_30d END AS sharpe_ratio_30d,
    CASE WHEN volatility_30d > 0 THEN (log_return - mean_return_30d) / volatility_30d END AS return_zscore,
    CASE WHEN sma_7d > sma_30d THEN 'bullish' WHEN sma_7d < sma_30d THEN 'bearish' ELSE 'neutral' END AS trend_signal,
    CASE WHEN mean_gain = 0 THEN 0.0 WHEN mean_loss = 0 THEN 100.0
         ELSE 100 - 100 / (1 + mean_gain / mean_loss) END AS rsi_14d,
    mean_return_30d - {var_z} * volatility_30d AS var_95_1d,
    CASE WHEN running_max_price > 0
         THEN (price_usd - running_max_price) / running_max_price * 100 ELSE 0.0 END AS max_drawdown_pct
  FROM rolled
),
returns AS (
  SELECT id, symbol, price_timestamp, price_usd, volume_24h, simple_return, log_return,
    price_change_usd, volume_change_pct, volatility_7d, volatility_30d, mean_return_30d,
    sma_7d, sma_30d, sharpe_ratio_30d, return_zscore, trend_signal, rsi_14d, var_95_1d,
    running_max_price, max_drawdown_pct, price_std_30d,
    CASE WHEN abs(return_zscore) > 3 THEN 'extreme_outlier'
         WHEN abs(return_zscore) > 2 THEN 'moderate_outlier'
         WHEN volatility_30d > 0.05 THEN 'high_volatility'
         WHEN volatility_30d > 0.02 THEN 'medium_volatility'
         ELSE 'low_volatility' END AS risk_category,
    CASE WHEN volatility_30d > 0.04 AND mean_return_30d < -0.01 THEN 'bear_high_vol'
         WHEN volatility_30d > 0.04 AND mean_return_30d > 0.01 THEN 'bull_high_vol'
         WHEN volatility_30d <= 0.02 AND mean_return_30d > 0.005 THEN 'bull_low_vol'
         WHEN volatility_30d <= 0.02 AND mean_return_30d < -0.005 THEN 'bear_low_vol'
         ELSE 'neutral' END AS market_regime,
    cumulative_return_pct
  FROM scored
  WHERE prev_price IS NOT NULL
)"""


def returns_cte_sql(staged_sql: str, **windows) -> str:
    """``WITH staged AS (...), ..., returns AS (...)`` for DuckDB, to append a SELECT to."""
    return f"WITH staged AS ({staged_sql}),{_returns_sql_body(**windows)}\n"

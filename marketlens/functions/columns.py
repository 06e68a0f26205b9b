"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.params import DEFAULT_MART_PARAMS, DEFAULT_RETURN_PARAMS, MartParams, ReturnParams

# Cell texts a snapshot file uses for a missing value.
NULL_TOKENS = ["", "NA", "NaN"]

# A snapshot time: date, space or 'T', clock time, optional fraction.
SNAPSHOT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_symbol(col) -> Column:
    """Trim spaces (only spaces; tabs stay) and upper-case by Unicode rules."""
    return F.upper(F.trim(_c(col)))


def truncate_to_second(col) -> Column:
    """Cut a zone-less timestamp down to its whole second.

    Built from the wall-clock fields, so no session time zone (and no
    daylight-saving gap) can move the value.
    """
    c = _c(col)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)
    )


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds(col) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp (no time zone involved)."""
    return F.timestamp_diff("SECOND", _epoch(), _c(col))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds with the microsecond fraction kept."""
    return (
        F.timestamp_diff("MICROSECOND", _c(earlier), _c(later)).cast("double") / 1_000_000.0
    )


def epoch_millis_to_wall_time(col) -> Column:
    """Epoch milliseconds (a number) as a zone-less UTC wall-clock timestamp."""
    return F.timestamp_add("MILLISECOND", _c(col).cast("long"), _epoch())


def null_token_to_null(col) -> Column:
    """Snapshot cell text with '', 'NA' and 'NaN' read as missing."""
    c = _c(col)
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_snapshot_time(col) -> Column:
    """Strictly parse 'YYYY-MM-DD HH:MM:SS[.f]' (space or 'T'); NULL if invalid."""
    c = _c(col)
    return F.when(
        c.rlike(SNAPSHOT_TIME_PATTERN),
        F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"),
    )


def parse_snapshot_number(col) -> Column:
    """Decimal cell text as a double; NULL for a missing token or bad text."""
    return null_token_to_null(col).try_cast("double")


def quality_flag(price="price", volume="volume") -> Column:
    """First match: price <= 0, then volume < 0; NULL and zero volume are valid."""
    return (
        F.when(_c(price) <= 0, F.lit("invalid_price"))
        .when(_c(volume) < 0, F.lit("invalid_volume"))
        .otherwise(F.lit("valid"))
    )


def trend_signal(short_mean, long_mean) -> Column:
    """'bullish' when the short mean is above the long one, 'bearish' below."""
    s, lg = _c(short_mean), _c(long_mean)
    return (
        F.when(s > lg, F.lit("bullish")).when(s < lg, F.lit("bearish")).otherwise(F.lit("neutral"))
    )


def risk_category(zscore, volatility, params: ReturnParams = DEFAULT_RETURN_PARAMS) -> Column:
    """Outlier bands on |z| first, then volatility bands; NULL never matches."""
    z, s = _c(zscore), _c(volatility)
    return (
        F.when(F.abs(z) > params.extreme_z, F.lit("extreme_outlier"))
        .when(F.abs(z) > params.moderate_z, F.lit("moderate_outlier"))
        .when(s > params.high_volatility, F.lit("high_volatility"))
        .when(s > params.medium_volatility, F.lit("medium_volatility"))
        .otherwise(F.lit("low_volatility"))
    )


def market_regime(volatility, mean_return, params: ReturnParams = DEFAULT_RETURN_PARAMS) -> Column:
    """Bull or bear in high or low volatility; everything else is neutral."""
    s, m = _c(volatility), _c(mean_return)
    high = s > params.regime_high_vol
    low = s <= params.regime_low_vol
    return (
        F.when(high & (m < -params.regime_high_vol_mean), F.lit("bear_high_vol"))
        .when(high & (m > params.regime_high_vol_mean), F.lit("bull_high_vol"))
        .when(low & (m > params.regime_low_vol_mean), F.lit("bull_low_vol"))
        .when(low & (m < -params.regime_low_vol_mean), F.lit("bear_low_vol"))
        .otherwise(F.lit("neutral"))
    )


def rsi(mean_gain, mean_loss) -> Column:
    """Relative strength index from mean gain and mean absolute loss.

    No gain gives 0 (so a flat series reads 0), no loss gives 100.
    """
    g, l_ = _c(mean_gain), _c(mean_loss)
    return (
        F.when(g == 0, F.lit(0.0))
        .when(l_ == 0, F.lit(100.0))
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / l_))
    )


def growth_category(total_return_pct, params: MartParams = DEFAULT_MART_PARAMS) -> Column:
    t = _c(total_return_pct)
    return (
        F.when(t > params.high_growth_pct, F.lit("High Growth"))
        .when(t > params.moderate_growth_pct, F.lit("Moderate Growth"))
        .when(t >= params.low_growth_pct, F.lit("Low Growth"))
        .otherwise(F.lit("Decline"))
    )


def risk_level(high_risk_days, return_days, params: MartParams = DEFAULT_MART_PARAMS) -> Column:
    share = _c(high_risk_days) / _c(return_days)
    return (
        F.when(share < params.low_risk_share, F.lit("Low"))
        .when(share < params.moderate_risk_share, F.lit("Moderate"))
        .otherwise(F.lit("High"))
    )


def wall_time(value: dt.datetime | None) -> Column:
    """A zone-less time as a literal, the same whatever the host's time zone."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")

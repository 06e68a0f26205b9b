"""Column functions: normalisation, parsing and labels."""

from marketlens.functions.columns import (
    epoch_millis_to_wall_time,
    epoch_seconds,
    growth_category,
    market_regime,
    normalize_symbol,
    null_token_to_null,
    parse_snapshot_number,
    parse_snapshot_time,
    quality_flag,
    risk_category,
    risk_level,
    rsi,
    seconds_between,
    trend_signal,
    truncate_to_second,
)

__all__ = [
    "epoch_millis_to_wall_time",
    "epoch_seconds",
    "growth_category",
    "market_regime",
    "normalize_symbol",
    "null_token_to_null",
    "parse_snapshot_number",
    "parse_snapshot_time",
    "quality_flag",
    "risk_category",
    "risk_level",
    "rsi",
    "seconds_between",
    "trend_signal",
    "truncate_to_second",
]

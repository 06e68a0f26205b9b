"""Tunable parameters with the project's declared defaults.

The windows count rows, not days: a "7d" window is this row and the six
before it, whatever their spacing in time.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

# One-sided standard normal quantiles used for parametric value at risk.
# The declared confidence 0.95 uses 1.645 exactly (not 1.64485...); 0.99 uses 2.326;
# other levels take the exact quantile.
VAR_Z_SCORES = {0.95: 1.645, 0.99: 2.326}


@dataclass(frozen=True)
class ReturnParams:
    """Window lengths (rows) and label thresholds of the returns model."""

    ma_short_period: int = 7
    ma_long_period: int = 30
    volatility_short_window: int = 7
    volatility_window: int = 30
    rsi_period: int = 14
    var_confidence_level: float = 0.95
    # risk_category thresholds
    extreme_z: float = 3.0
    moderate_z: float = 2.0
    high_volatility: float = 0.05
    medium_volatility: float = 0.02
    # market_regime thresholds
    regime_high_vol: float = 0.04
    regime_low_vol: float = 0.02
    regime_high_vol_mean: float = 0.01
    regime_low_vol_mean: float = 0.005

    @property
    def var_z(self) -> float:
        level = self.var_confidence_level
        if not 0 < level < 1:
            raise ValueError(f"confidence must lie between 0 and 1, not {level}")
        return VAR_Z_SCORES.get(level) or NormalDist().inv_cdf(level)

    @property
    def longest_window(self) -> int:
        """Rows of history a row's indicators can reach back to."""
        return max(
            self.ma_short_period,
            self.ma_long_period,
            self.volatility_short_window,
            self.volatility_window,
            self.rsi_period,
        )


@dataclass(frozen=True)
class MartParams:
    """Cut-offs of the performance mart.

    A day is high-risk when its absolute log return exceeds 0.05. Total return
    above 50% is High Growth, above 10% Moderate Growth, from 0% Low Growth,
    else Decline. A share of high-risk days below 10% is Low risk, below 30%
    Moderate, else High. So 60.87% and 65.04% read High Growth and 17.72%
    Moderate Growth; 0 of 30 high-risk days reads Low and 5 or 6 of 30 Moderate.
    """

    high_risk_abs_return: float = 0.05
    high_growth_pct: float = 50.0
    moderate_growth_pct: float = 10.0
    low_growth_pct: float = 0.0
    low_risk_share: float = 0.10
    moderate_risk_share: float = 0.30


DEFAULT_RETURN_PARAMS = ReturnParams()
DEFAULT_MART_PARAMS = MartParams()

# How many days of points one slice of a symbol's series holds when the
# returns model splits long series across tasks.
DEFAULT_BUCKET_DAYS = 7

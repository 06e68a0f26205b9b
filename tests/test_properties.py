"""Properties of the returns model on real tables, and the label rules against a
plain Python statement of them on random inputs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketlens.functions import market_regime, risk_category, rsi, trend_signal
from marketlens.operators.returns import returns_model
from marketlens.plans import transform as T
from tests.helpers import assert_frames_match


def test_returns_invariants(spark, mid_dir):
    staged = T.staged(spark, mid_dir)
    out = returns_model(staged).toPandas()
    symbols = staged.select("symbol").distinct().count()
    assert len(out) == staged.count() - symbols
    assert out.rsi_14d.between(0, 100).all()
    assert (out.max_drawdown_pct <= 0).all()
    firsts = staged.groupBy("symbol").agg(F.min_by("price_usd", F.struct("price_timestamp", "id")).alias("p0"))
    merged = out.merge(firsts.toPandas(), on="symbol")
    assert np.allclose(merged.cumulative_return_pct, merged.price_usd / merged.p0 - 1, rtol=1e-9, atol=1e-12)


def test_partitioning_does_not_matter(spark, mid_dir):
    staged = T.staged(spark, mid_dir)
    a = returns_model(staged.repartition(3)).toPandas()
    b = returns_model(staged.repartition(11, "id")).toPandas()
    assert_frames_match(a, b, ["id"], rtol=0, atol=0)


def test_later_rows_leave_earlier_output_unchanged(spark, mid_dir):
    staged = T.staged(spark, mid_dir)
    cutoff = pd.Timestamp("2024-07-01")
    early = returns_model(staged.where(F.col("price_timestamp") < F.lit(cutoff))).toPandas()
    full = returns_model(staged).where(F.col("price_timestamp") < F.lit(cutoff)).toPandas()
    assert_frames_match(early, full, ["id"], rtol=0, atol=0)


def test_returns_plan_has_no_python(spark, mid_dir, scratch_dir):
    stored = T.staged(spark, mid_dir)
    stored.write.parquet(f"{scratch_dir}/staging")
    df = returns_model(spark.read.parquet(f"{scratch_dir}/staging"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def _risk(z, s):
    if z is not None and abs(z) > 3:
        return "extreme_outlier"
    if z is not None and abs(z) > 2:
        return "moderate_outlier"
    if s is not None and s > 0.05:
        return "high_volatility"
    if s is not None and s > 0.02:
        return "medium_volatility"
    return "low_volatility"


def _regime(s, m):
    if s is not None and m is not None:
        if s > 0.04 and m < -0.01:
            return "bear_high_vol"
        if s > 0.04 and m > 0.01:
            return "bull_high_vol"
        if s <= 0.02 and m > 0.005:
            return "bull_low_vol"
        if s <= 0.02 and m < -0.005:
            return "bear_low_vol"
    return "neutral"


def test_label_rules_on_random_inputs(spark):
    rng = np.random.default_rng(11)
    n = 4000

    def values(scale, nulls=0.1):
        v = rng.normal(0, scale, n)
        # sprinkle exact threshold values and NULLs
        v[rng.random(n) < 0.05] = rng.choice([0.02, 0.04, 0.05, 0.005, -0.005, 0.01, -0.01, 2.0, 3.0, -3.0])
        return [None if rng.random() < nulls else float(x) for x in v]

    def positive(scale):
        return [abs(x) for x in values(scale, 0)]

    rows = list(zip(values(2.5), positive(0.04), values(0.01), positive(1.0), positive(1.0)))
    df = spark.createDataFrame(rows, "z double, s double, m double, g double, l double")
    got = df.select(
        "*",
        risk_category("z", "s").alias("risk"),
        market_regime("s", "m").alias("regime"),
        rsi("g", "l").alias("rsi"),
        trend_signal("g", "l").alias("trend"),
    ).collect()
    for r in got:
        assert r.risk == _risk(r.z, r.s)
        assert r.regime == _regime(r.s, r.m)
        expected_rsi = 0.0 if r.g == 0 else 100.0 if r.l == 0 else 100 - 100 / (1 + r.g / r.l)
        assert math.isclose(r.rsi, expected_rsi, rel_tol=1e-12)
        assert r.trend == ("bullish" if r.g > r.l else "bearish" if r.g < r.l else "neutral")

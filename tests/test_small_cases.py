"""Small hand-checked cases: every row here is made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketlens.functions import market_regime, quality_flag, risk_category
from marketlens.operators.mart import performance_mart
from marketlens.operators.returns import returns_model
from marketlens.operators.staging import stage_prices
from marketlens.schemas import RAW_PRICES
from marketlens.sources.payloads import parse_chart_payloads, quote_rows, unnest_prices

T0 = dt.datetime(2024, 1, 1)
SLICES = [dict(), dict(slices=2), dict(slices=9)]


def raw_rows(spark, prices, volumes=None, symbol="AAA", step_hours=24):
    volumes = volumes or [10.0] * len(prices)
    rows = [
        (i + 1, symbol, T0 + dt.timedelta(hours=step_hours * i), float(p),
         None if v is None else float(v), None, T0, T0)
        for i, (p, v) in enumerate(zip(prices, volumes))
    ]
    return spark.createDataFrame(rows, RAW_PRICES)


def model(spark, prices, volumes=None, **kwargs):
    out = returns_model(stage_prices(raw_rows(spark, prices, volumes)), **kwargs)
    return out.orderBy("price_timestamp", "id").collect()


@pytest.mark.parametrize("kwargs", SLICES, ids=["default", "two", "nine"])
def test_four_point_series(spark, kwargs):
    rows = model(spark, [100, 110, 99, 123.75], [10, 0, 5, 10], **kwargs)
    assert len(rows) == 3
    a, b, c = rows
    assert a.simple_return == pytest.approx(0.1) and b.simple_return == pytest.approx(-0.1)
    assert c.simple_return == pytest.approx(0.25)
    assert [round(r.log_return, 6) for r in rows] == [0.09531, -0.105361, 0.223144]
    assert a.volume_change_pct == -1 and b.volume_change_pct is None and c.volume_change_pct == 1
    assert [r.sma_7d for r in rows] == pytest.approx([105, 103, 108.1875])
    assert [round(r.rsi_14d, 6) for r in rows] == [100, 47.495814, 75.139931]
    assert [r.running_max_price for r in rows] == [110, 110, 123.75]
    assert [r.max_drawdown_pct for r in rows] == pytest.approx([0, -10, 0])
    assert [r.cumulative_return_pct for r in rows] == pytest.approx([0.1, -0.01, 0.2375])
    for r in rows:
        assert r.volatility_7d is None and r.volatility_30d is None and r.sharpe_ratio_30d is None
        assert r.trend_signal == "neutral" and r.market_regime == "neutral"
        assert r.risk_category == "low_volatility"


def test_four_point_mart(spark):
    staged = stage_prices(raw_rows(spark, [100, 110, 99, 123.75]))
    (row,) = performance_mart(returns_model(staged)).collect()
    assert row.total_return_pct == 23.75 and row.high_risk_days == 3 and row.return_days == 3


@pytest.mark.parametrize("kwargs", SLICES, ids=["default", "two", "nine"])
def test_edge_series(spark, kwargs):
    assert model(spark, [100], **kwargs) == []
    (peak,) = model(spark, [100, 50], **kwargs)
    assert peak.running_max_price == 100 and peak.max_drawdown_pct == -50 and peak.rsi_14d == 0
    flat = model(spark, [100] * 31, **kwargs)
    assert all(r.rsi_14d == 0 for r in flat)
    assert flat[28].volatility_30d == 0 and flat[28].var_95_1d == 0
    assert flat[27].volatility_30d is None
    assert all(r.sharpe_ratio_30d is None and r.return_zscore is None for r in flat)


@pytest.mark.parametrize("kwargs", SLICES, ids=["default", "two", "nine"])
def test_zigzag_and_spike(spark, kwargs):
    zig = model(spark, [100 if i % 2 == 0 else 110 for i in range(31)], **kwargs)
    # output row k is input row k + 2 (1-based)
    assert zig[4].volatility_7d is None and round(zig[5].volatility_7d, 6) == 0.09531
    assert round(zig[6].volatility_7d, 6) == 0.094333
    assert zig[27].volatility_30d is None and round(zig[28].volatility_30d, 6) == 0.095253
    assert round(zig[29].volatility_30d, 6) == 0.09531
    assert zig[28].risk_category == "high_volatility"
    spike = model(spark, [100] * 30 + [110], **kwargs)[-1]
    assert round(spike.mean_return_30d, 6) == 0.003177
    assert round(spike.volatility_30d, 6) == 0.017109
    assert round(spike.return_zscore, 6) == 5.385165
    assert round(spike.sharpe_ratio_30d, 6) == 0.185695
    assert round(spike.var_95_1d, 6) == -0.024967
    assert spike.rsi_14d == 100 and spike.trend_signal == "bullish"
    assert spike.risk_category == "extreme_outlier" and spike.market_regime == "neutral"


def test_uneven_times_give_same_values(spark):
    even = returns_model(stage_prices(raw_rows(spark, [100, 110, 99, 123.75]))).collect()
    rows = raw_rows(spark, [100, 110, 99, 123.75]).withColumn(
        "timestamp", F.timestamp_add("HOUR", F.col("id") * F.col("id") * 7, F.col("timestamp"))
    )
    uneven = returns_model(stage_prices(rows)).collect()
    assert [r.log_return for r in even] == [r.log_return for r in uneven]


def test_invalid_middle_and_ties(spark):
    (row,) = model(spark, [100, 0, 110])
    assert row.simple_return == pytest.approx(0.1)
    # two points of one symbol in the same second: both kept, ordered by id
    tie = raw_rows(spark, [100, 110, 121], step_hours=0).withColumn(
        "timestamp", F.timestamp_add("MILLISECOND", F.col("id") * 100, F.col("timestamp"))
    )
    out = returns_model(stage_prices(tie)).orderBy("id").collect()
    assert [r.id for r in out] == [2, 3]
    assert out[0].price_timestamp == out[1].price_timestamp == T0


def test_flags_and_normalisation(spark):
    rows = [(0.0, 1.0), (-1.0, -1.0), (1.0, -1.0), (1.0, 0.0), (1.0, None)]
    df = spark.createDataFrame(rows, "price double, volume double")
    got = [r.f for r in df.select(quality_flag("price", "volume").alias("f")).collect()]
    assert got == ["invalid_price", "invalid_price", "invalid_volume", "valid", "valid"]
    raw = spark.createDataFrame(
        [(1, " aaa ", dt.datetime(2024, 1, 1, 0, 0, 1, 900000), 1.0, 1.0, None, T0, T0)], RAW_PRICES
    )
    (s,) = stage_prices(raw).collect()
    assert s.symbol == "AAA" and s.price_timestamp == dt.datetime(2024, 1, 1, 0, 0, 1)
    assert s.market_cap_usd == 0.0


def test_label_thresholds(spark):
    df = spark.createDataFrame(
        [(3.0, 0.01, 0.0), (0.0, 0.05, 0.0), (0.0, 0.02, 0.02), (0.0, 0.04, 0.02)], "z double, s double, m double"
    )
    out = df.select(risk_category("z", "s").alias("r"), market_regime("s", "m").alias("g")).collect()
    assert out[0].r == "moderate_outlier" and out[1].r == "medium_volatility"
    assert out[2].g == "bull_low_vol" and out[3].g == "neutral"


def test_positional_alignment(spark):
    # made-up responses: short volumes, missing caps, a null volume, broken JSON, no prices
    bodies = [
        (1, "aaa", {"prices": [[0, 1.0], [86400000, 2.0], [172800000, 3.0]],
                    "total_volumes": [[5, 10.0], [6, 20.0]]}),
        (2, "aaa", {"prices": [[0, 1.0], [86400000, 2.0]],
                    "total_volumes": [[7, 1.0], [8, None], [9, 3.0]], "market_caps": [[0, 5.0]]}),
        (3, "aaa", {"prices": []}),
        (4, "aaa", {"total_volumes": [[0, 1.0]]}),
        (5, "zzz", {"prices": [[0, 1.0]]}),
    ]
    rows = [(rid, coin, 30, T0, 200, json.dumps(body)) for rid, coin, body in bodies]
    rows.append((6, "aaa", 30, T0, 200, '{"prices": [[0, 1.0]'))
    rows.append((7, "aaa", 30, T0, 429, '{"error": "rate limited"}'))
    payloads = spark.createDataFrame(
        rows, "response_id long, coin_id string, requested_days int, fetched_at timestamp_ntz, "
        "http_status int, body string"
    )
    coins = spark.createDataFrame([("aaa", "AAA")], "coin_id string, symbol string")
    parsed = parse_chart_payloads(payloads, coins)
    reasons = {r.response_id: r.reason for r in parsed.collect()}
    assert reasons == {1: None, 2: None, 3: "no_prices", 4: "no_prices", 5: "unmapped_coin",
                       6: "bad_json", 7: "http_error"}
    out = unnest_prices(parsed).orderBy("response_id", "point_index").collect()
    assert [(r.response_id, r.volume, r.market_cap) for r in out] == [
        (1, 10.0, 0.0), (1, 20.0, 0.0), (1, 0.0, 0.0), (2, 1.0, 5.0), (2, None, 0.0)
    ]
    assert out[1].timestamp == dt.datetime(1970, 1, 2)


def test_quote_without_usd(spark):
    # made-up quote bodies
    bodies = [(1, T0, json.dumps({"aaa": {"usd_market_cap": 5.0}, "zzz": {"usd": 1.0}})), (2, T0, "{}"),
              (3, T0, '{"aaa": {"usd": 1')]
    quotes = spark.createDataFrame(bodies, "quote_id long, fetched_at timestamp_ntz, body string")
    coins = spark.createDataFrame([("aaa", "AAA")], "coin_id string, symbol string")
    (row,) = quote_rows(quotes, coins).collect()
    assert row.quote_id == 1 and row.price_usd is None and row.market_cap_usd == 5.0

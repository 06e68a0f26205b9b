"""Price alerts: as found by following every coin's quotes one by one."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from marketlens.operators.alerts import price_alerts
from marketlens.streaming.jobs import stream_price_alerts_job


def followed(quotes: pd.DataFrame, threshold: float = 5.0) -> list[tuple]:
    found, bases = [], {}
    for row in quotes.sort_values(["fetched_at", "quote_id"]).itertuples():
        base = bases.setdefault(row.coin_id, row.price_usd)
        if abs((row.price_usd / base - 1) * 100) > threshold:
            found.append((row.quote_id, row.coin_id, row.price_usd, base))
            bases[row.coin_id] = row.price_usd
    return sorted(found)


def rows_of(alerts):
    return sorted((r.quote_id, r.coin_id, r.price_usd, r.base_price) for r in alerts.collect())


def test_hot_coin_in_many_slices(spark):
    # invented prices: one lively coin with most quotes, one that never moves, one rare
    rng = np.random.default_rng(3)
    prices = {"lively": np.exp(rng.normal(0, 0.02, 3000).cumsum()), "flat": np.ones(800), "rare": np.array([1.0, 2.0])}
    quotes = pd.DataFrame(
        [(coin, "X", pd.Timestamp("2024-01-01") + pd.Timedelta(minutes=n // 2), n, float(p), None)
         for coin, series in prices.items() for n, p in enumerate(series)],
        columns=["coin_id", "symbol", "fetched_at", "quote_id", "price_usd", "base"],
    )
    table = spark.createDataFrame(
        quotes.astype({"base": object}),
        "coin_id string, symbol string, fetched_at timestamp_ntz, quote_id long, price_usd double, base double",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert rows_of(price_alerts(table)) == followed(quotes)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")

"""Decode landed API responses: price-history charts and current quotes.

Bodies are parsed with ``from_json`` against explicit schemas, so decoding
runs in the JVM. Whether a body is a JSON object at all is decided by
``json_object_keys``, which is NULL for truncated or non-object text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import epoch_millis_to_wall_time
from marketlens.schemas import CHART_BODY, QUOTE_BODY


def is_json_object(body) -> Column:
    return F.json_object_keys(body).isNotNull()


def _pairs(col) -> Column:
    return F.coalesce(col, F.array().cast("array<array<double>>"))


def parse_chart_payloads(payloads: DataFrame, coin_map: DataFrame) -> DataFrame:
    """Responses with the parsed body, a ``mapped`` flag and a rejection ``reason``.

    ``reason`` is the first that applies: http_error, bad_json, no_prices,
    unmapped_coin; NULL for a usable response.
    """
    coins = coin_map.select("coin_id", "symbol", F.lit(True).alias("_mapped"))
    parsed = payloads.select(
        "response_id",
        "coin_id",
        "requested_days",
        "fetched_at",
        "http_status",
        is_json_object("body").alias("_object"),
        F.from_json("body", CHART_BODY).alias("b"),
    )
    joined = parsed.join(coins, "coin_id", "left")
    prices = _pairs(F.col("b.prices"))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~F.col("_object"), F.lit("bad_json"))
        .when(F.size(prices) == 0, F.lit("no_prices"))
        .when(F.col("_mapped").isNull(), F.lit("unmapped_coin"))
    )
    return joined.select(
        "response_id",
        "coin_id",
        "requested_days",
        "fetched_at",
        "http_status",
        "symbol",
        F.coalesce(F.col("_mapped"), F.lit(False)).alias("mapped"),
        F.when(F.col("_object"), prices).alias("prices"),
        F.when(F.col("_object"), _pairs(F.col("b.total_volumes"))).alias("total_volumes"),
        F.when(F.col("_object"), _pairs(F.col("b.market_caps"))).alias("market_caps"),
        reason.alias("reason"),
    )


def _aligned(values: Column, pos: Column) -> Column:
    """Value of entry ``pos`` of a [time, value] array, whatever its time.

    0 past the end of the array, NULL when the entry's value is null.
    """
    return F.when(pos < F.size(values), F.get(F.get(values, pos), 1)).otherwise(F.lit(0.0))


def unnest_prices(parsed: DataFrame) -> DataFrame:
    """One extract row per price point of every usable response.

    Volume and market cap are attached by array position, not by time; no
    shuffle is needed.
    """
    usable = parsed.where(F.col("reason").isNull())
    exploded = usable.select(
        "response_id",
        "symbol",
        "fetched_at",
        "total_volumes",
        "market_caps",
        F.posexplode("prices").alias("pos", "point"),
    )
    pos = F.col("pos")
    return exploded.select(
        "response_id",
        pos.cast("int").alias("point_index"),
        "symbol",
        epoch_millis_to_wall_time(F.get(F.col("point"), 0)).alias("timestamp"),
        F.get(F.col("point"), 1).alias("price"),
        _aligned(F.col("total_volumes"), pos).alias("volume"),
        _aligned(F.col("market_caps"), pos).alias("market_cap"),
        F.col("fetched_at").alias("extracted_at"),
    )


def payload_rejects(parsed: DataFrame) -> DataFrame:
    """Responses that give no extract rows, with the first reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "response_id", "coin_id", "http_status", "reason"
    )


def quote_rows(quotes: DataFrame, coin_map: DataFrame) -> DataFrame:
    """One row per (response, known coin) entry of current-price responses."""
    entries = quotes.select(
        "quote_id",
        "fetched_at",
        F.explode(F.from_json("body", QUOTE_BODY)).alias("coin_id", "q"),
    )
    known = entries.join(coin_map.select("coin_id", "symbol"), "coin_id")
    return known.select(
        "quote_id",
        "coin_id",
        "symbol",
        "fetched_at",
        F.col("q.usd").alias("price_usd"),
        F.col("q.usd_market_cap").alias("market_cap_usd"),
        F.col("q.usd_24h_vol").alias("volume_24h_usd"),
        F.col("q.usd_24h_change").alias("change_24h_pct"),
    )


def latest_quotes(rows: DataFrame) -> DataFrame:
    """Latest priced quote per coin: greatest fetched_at, then quote_id.

    A ``max_by`` aggregate, so the answer doesn't depend on the order quotes
    are processed in and partial results combine before the shuffle.
    """
    cols = ["symbol", "price_usd", "market_cap_usd", "volume_24h_usd", "change_24h_pct",
            "fetched_at", "quote_id"]
    best = (
        rows.where(F.col("price_usd").isNotNull())
        .groupBy("coin_id")
        .agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "quote_id")).alias("q"))
    )
    return best.select("coin_id", *[F.col(f"q.{c}").alias(c) for c in cols])

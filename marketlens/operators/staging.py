"""Staging: normalise raw prices and keep valid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import normalize_symbol, quality_flag, truncate_to_second


def flag_prices(raw: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Raw rows normalised to the staging columns, every row kept, with its flag.

    ``carried`` names raw columns to take along unchanged.
    """
    return raw.select(
        F.col("id"),
        normalize_symbol("symbol").alias("symbol"),
        truncate_to_second("timestamp").alias("price_timestamp"),
        F.col("price").cast("double").alias("price_usd"),
        F.col("volume").cast("double").alias("volume_24h"),
        F.coalesce(F.col("market_cap").cast("double"), F.lit(0.0)).alias("market_cap_usd"),
        truncate_to_second("extracted_at").alias("data_extracted_at"),
        quality_flag("price", "volume").alias("data_quality_flag"),
        *carried,
    )


def stage_prices(raw: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Valid raw rows with trimmed upper-case symbols and whole-second times.

    The flag's conditions are pushed as a filter on the raw columns, so the
    Parquet scan can skip row groups holding only invalid prices. Rows that
    share a symbol and second are all kept; the raw ``id`` orders them.
    """
    price, volume = F.col("price"), F.col("volume")
    valid = raw.where((price.isNull() | (price > 0)) & (volume.isNull() | (volume >= 0)))
    return flag_prices(valid, carried)


# The same staging over a table named raw_prices, in DuckDB SQL.
STAGED_PRICES_SQL = """
SELECT id,
       upper(trim(symbol, ' ')) AS symbol,
       date_trunc('second', "timestamp") AS price_timestamp,
       CAST(price AS DOUBLE) AS price_usd,
       CAST(volume AS DOUBLE) AS volume_24h,
       CAST(coalesce(market_cap, 0) AS DOUBLE) AS market_cap_usd,
       date_trunc('second', extracted_at) AS data_extracted_at,
       'valid' AS data_quality_flag
FROM raw_prices
WHERE NOT coalesce(price <= 0, false) AND NOT coalesce(volume < 0, false)
"""

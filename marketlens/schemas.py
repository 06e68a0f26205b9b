"""Explicit schemas for every layer; nothing is inferred."""

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()

# Raw price table: one row per loaded (symbol, timestamp).
RAW_PRICES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", NTZ),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("extracted_at", NTZ),
        T.StructField("loaded_at", NTZ),
    ]
)

# Columns an extract CSV snapshot carries, in the order the extract writes them.
SNAPSHOT_COLUMNS = ["symbol", "timestamp", "price", "volume", "market_cap", "extracted_at"]
# Columns a snapshot must have to be loaded; market_cap is optional.
REQUIRED_SNAPSHOT_COLUMNS = ["symbol", "timestamp", "price", "volume", "extracted_at"]
OPTIONAL_SNAPSHOT_COLUMNS = ["market_cap"]

# Extract rows produced from price-history responses.
EXTRACT_ROWS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("point_index", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", NTZ),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("extracted_at", NTZ),
    ]
)

# Load audit log: one row per load.
LOAD_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("records_loaded", T.LongType()),
        T.StructField("load_timestamp", NTZ),
        T.StructField("data_source", T.StringType()),
    ]
)

# Staging: valid raw rows, normalised; id is kept as the ordering tie-break.
STAGED_PRICES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price_timestamp", NTZ),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("volume_24h", T.DoubleType()),
        T.StructField("market_cap_usd", T.DoubleType()),
        T.StructField("data_extracted_at", NTZ),
        T.StructField("data_quality_flag", T.StringType()),
    ]
)

RETURNS_COLUMNS = [
    "id",
    "symbol",
    "price_timestamp",
    "price_usd",
    "volume_24h",
    "simple_return",
    "log_return",
    "price_change_usd",
    "volume_change_pct",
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
    "running_max_price",
    "max_drawdown_pct",
    "risk_category",
    "market_regime",
    "cumulative_return_pct",
]

MART_COLUMNS = [
    "symbol",
    "total_return_pct",
    "growth_category",
    "high_risk_days",
    "avg_daily_return",
    "risk_level",
    "return_days",
]

# Price-history response body: three arrays of [epoch_ms, value] pairs.
CHART_BODY = T.StructType(
    [
        T.StructField("prices", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("market_caps", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("total_volumes", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)

# Current-price response body: coin id -> quote figures.
QUOTE_FIELDS = T.StructType(
    [
        T.StructField("usd", T.DoubleType()),
        T.StructField("usd_market_cap", T.DoubleType()),
        T.StructField("usd_24h_vol", T.DoubleType()),
        T.StructField("usd_24h_change", T.DoubleType()),
    ]
)
QUOTE_BODY = T.MapType(T.StringType(), QUOTE_FIELDS)

QUOTE_ROWS = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", NTZ),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("market_cap_usd", T.DoubleType()),
        T.StructField("volume_24h_usd", T.DoubleType()),
        T.StructField("change_24h_pct", T.DoubleType()),
    ]
)

ASSET_META = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("launch_date", T.DateType()),
    ]
)

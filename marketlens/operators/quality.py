"""Data tests and quality reports over the raw and staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import normalize_symbol, seconds_between
from marketlens.operators.series import with_max_before
from marketlens.operators.staging import flag_prices

# Raw columns under a not-null test; market_cap and loaded_at are exempt.
NOT_NULL_COLUMNS = ["id", "symbol", "timestamp", "price", "volume", "extracted_at"]


def total_records(raw: DataFrame) -> DataFrame:
    """Row count of the raw table, in a column named ``count``."""
    return raw.agg(F.count(F.lit(1)).cast("long").alias("count"))


def symbol_stats(raw: DataFrame) -> DataFrame:
    """Per symbol as stored: rows, first and last point time, price range and mean."""
    return (
        raw.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).cast("long").alias("records"),
            F.min("timestamp").alias("earliest_date"),
            F.max("timestamp").alias("latest_date"),
            F.round(F.min("price"), 2).alias("min_price"),
            F.round(F.max("price"), 2).alias("max_price"),
            F.round(F.avg("price"), 2).alias("avg_price"),
        )
        .orderBy("symbol")
    )


def check_not_null(raw: DataFrame, columns: list[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """One row per (raw row, tested column) that is NULL, in one scan."""
    hits = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (
        raw.select(F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("column_name"), "id")
    )


def check_unique(raw: DataFrame, column: str = "id") -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their counts."""
    return (
        raw.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def _status(failures: str) -> F.Column:
    return F.when(F.col(failures) == 0, F.lit("pass")).otherwise(F.lit("fail"))


def run_source_tests(raw: DataFrame, columns: list[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """Seven tests, one row each: not-null on six columns and uniqueness of id."""
    nulls = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    not_null = nulls.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f"not_null_{c}").alias("test_name"),
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("long").alias("failures"),
                    )
                    for c in columns
                ]
            )
        ).alias("t")
    ).select("t.*")
    unique = check_unique(raw).agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit("unique_id").alias("test_name"), F.lit("id").alias("column_name"), "failures"
    )
    return not_null.unionByName(unique).withColumn("status", _status("failures"))


def quality_flag_summary(raw: DataFrame) -> DataFrame:
    """Rows per normalised symbol by quality flag."""
    flag = F.col("data_quality_flag")
    return flag_prices(raw).groupBy("symbol").agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.count_if(flag == "valid").cast("long").alias("valid_rows"),
        F.count_if(flag == "invalid_price").cast("long").alias("invalid_price_rows"),
        F.count_if(flag == "invalid_volume").cast("long").alias("invalid_volume_rows"),
    )


def staging_duplicate_keys(staged: DataFrame) -> DataFrame:
    """Staged (symbol, second) keys held by two or more rows."""
    return (
        staged.groupBy("symbol", "price_timestamp")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.count_distinct("price_usd").cast("long").alias("distinct_prices"),
        )
        .where(F.col("rows") >= 2)
    )


def layer_row_counts(staged: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Rows per layer: raw, staging, returns and mart.

    Returns hold every staged row but each symbol's first, and the mart one row
    per symbol with at least two staged rows, so both follow from one grouped
    count of staging instead of running the window model.
    """
    per_symbol = staged.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    layers = per_symbol.agg(
        F.sum("n").alias("staging"),
        F.sum(F.col("n") - 1).alias("returns"),
        F.count_if(F.col("n") >= 2).alias("mart"),
    ).select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("layer"),
                        F.coalesce(F.col(name), F.lit(0)).cast("long").alias("row_count"),
                    )
                    for name in ["staging", "returns", "mart"]
                ]
            )
        ).alias("l")
    ).select("l.*")
    raw = raw_rows.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit("raw").alias("layer"), "row_count"
    )
    return raw.unionByName(layers)


def late_arrivals(raw: DataFrame, slices: int | None = None) -> DataFrame:
    """Raw rows loaded after a newer point of the same normalised symbol.

    ``newest_before`` is the greatest timestamp among the symbol's rows with a
    smaller id (load order). Computed per (symbol, id slice) with a carried
    prefix maximum, so a hot symbol is spread over many tasks.
    """
    rows = raw.select("id", normalize_symbol("symbol").alias("symbol"), "timestamp")
    marked = with_max_before(rows, "timestamp", ["symbol"], "id", "newest_before", slices)
    return marked.where(F.col("newest_before") > F.col("timestamp")).select(
        "id",
        "symbol",
        "timestamp",
        "newest_before",
        seconds_between("newest_before", "timestamp").alias("behind_seconds"),
    )


TOTAL_RECORDS_SQL = "SELECT CAST(count(*) AS BIGINT) AS count FROM raw_prices"

SYMBOL_STATS_SQL = """
SELECT symbol, CAST(count(*) AS BIGINT) AS records, min("timestamp") AS earliest_date,
       max("timestamp") AS latest_date, round(min(price), 2) AS min_price,
       round(max(price), 2) AS max_price, round(avg(price), 2) AS avg_price
FROM raw_prices GROUP BY symbol ORDER BY symbol
"""

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, id FROM raw_prices WHERE \"{c}\" IS NULL"
    for c in NOT_NULL_COLUMNS
)

CHECK_UNIQUE_SQL = """
SELECT id AS unique_field, CAST(count(*) AS BIGINT) AS n_records
FROM raw_prices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

LAYER_ROW_COUNTS_SQL = """
WITH staged AS (
  SELECT upper(trim(symbol, ' ')) AS symbol FROM raw_prices
  WHERE NOT coalesce(price <= 0, false) AND NOT coalesce(volume < 0, false)
), per_symbol AS (SELECT symbol, count(*) AS n FROM staged GROUP BY symbol)
SELECT 'raw' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM raw_prices
UNION ALL SELECT 'staging', CAST(coalesce(sum(n), 0) AS BIGINT) FROM per_symbol
UNION ALL SELECT 'returns', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM per_symbol
UNION ALL SELECT 'mart', CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) FROM per_symbol
"""

STAGING_DUPLICATE_KEYS_SQL = """
WITH staged AS (
  SELECT id, upper(trim(symbol, ' ')) AS symbol, date_trunc('second', "timestamp") AS price_timestamp,
         price AS price_usd
  FROM raw_prices
  WHERE NOT coalesce(price <= 0, false) AND NOT coalesce(volume < 0, false)
)
SELECT symbol, price_timestamp, CAST(count(*) AS BIGINT) AS rows, min(id) AS min_id, max(id) AS max_id,
       CAST(count(DISTINCT price_usd) AS BIGINT) AS distinct_prices
FROM staged GROUP BY symbol, price_timestamp HAVING count(*) >= 2
"""

RUN_SOURCE_TESTS_SQL = " UNION ALL ".join(
    [
        f"SELECT 'not_null_{c}' AS test_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS failures, "
        f"CASE WHEN count(*) FILTER (WHERE \"{c}\" IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status "
        f"FROM raw_prices"
        for c in NOT_NULL_COLUMNS
    ]
    + [
        "SELECT 'unique_id', 'id', CAST(count(*) AS BIGINT), "
        "CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END FROM "
        "(SELECT id FROM raw_prices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)"
    ]
)

QUALITY_FLAG_SUMMARY_SQL = """
WITH flagged AS (
  SELECT upper(trim(symbol, ' ')) AS symbol,
         CASE WHEN price <= 0 THEN 'invalid_price' WHEN volume < 0 THEN 'invalid_volume'
              ELSE 'valid' END AS flag
  FROM raw_prices
)
SELECT symbol, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE flag = 'valid') AS BIGINT) AS valid_rows,
       CAST(count(*) FILTER (WHERE flag = 'invalid_price') AS BIGINT) AS invalid_price_rows,
       CAST(count(*) FILTER (WHERE flag = 'invalid_volume') AS BIGINT) AS invalid_volume_rows
FROM flagged GROUP BY symbol
"""

LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT id, upper(trim(symbol, ' ')) AS symbol, "timestamp",
         max("timestamp") OVER (PARTITION BY upper(trim(symbol, ' ')) ORDER BY id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM raw_prices
)
SELECT id, symbol, "timestamp", newest_before,
       CAST(epoch_us(newest_before) - epoch_us("timestamp") AS DOUBLE) / 1e6 AS behind_seconds
FROM r WHERE newest_before > "timestamp"
"""


def load_audit_summary(load_log: DataFrame) -> DataFrame:
    """Per loaded file name: loads, first and last load time, rows loaded, sources."""
    return load_log.groupBy("filename").agg(
        F.count(F.lit(1)).cast("long").alias("loads"),
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
        F.sum("records_loaded").cast("long").alias("total_records"),
        F.array_join(F.array_sort(F.collect_set("data_source")), ",").alias("sources"),
    )


LOAD_AUDIT_SUMMARY_SQL = """
SELECT filename, CAST(count(*) AS BIGINT) AS loads, min(load_timestamp) AS first_load,
       max(load_timestamp) AS last_load, CAST(sum(records_loaded) AS BIGINT) AS total_records,
       array_to_string(list_sort(list_distinct(list(data_source) FILTER (WHERE data_source IS NOT NULL))), ',')
         AS sources
FROM load_log GROUP BY filename
"""

"""Market-view jobs over a data folder: daily bars, gaps, quote gaps,
cross-asset statistics, drawdowns and the forecast.

Each ``*_job`` takes ``(spark, data_dir)`` and returns a DataFrame; the
``*_SQL`` constants are DuckDB statements of what they return, over the
landed tables registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators import coverage, market
from marketlens.operators.clusters import asset_clusters
from marketlens.operators.forecast import return_forecast
from marketlens.operators.portfolio import min_variance_weights, return_correlation
from marketlens.plans.ingest import EXTRACT_ROWS_CTE_SQL, QUOTE_ROWS_CTE_SQL, extract_rows, quotes
from marketlens.plans.landing import SNAPSHOT_SCAN_SQL
from marketlens.plans.layers import LayerStore
from marketlens.operators.staging import STAGED_PRICES_SQL, stage_prices
from marketlens.plans.transform import returns, staged
from marketlens.session import cut_lineage, new_run_folder
from marketlens.sources.snapshots import scan_lines
from marketlens.sources.tables import read_table

# Staged points (symbol, time, id, price) of raw_prices, as a CTE body.
STAGED_POINTS_CTE_SQL = """
staged AS (
  SELECT id, upper(trim(symbol, ' ')) AS symbol, date_trunc('second', "timestamp") AS price_timestamp,
         price AS price_usd
  FROM raw_prices WHERE NOT coalesce(price <= 0, false) AND NOT coalesce(volume < 0, false)
)
"""


def quote_price_gap_job(spark, data_dir):
    return market.quote_price_gap(quotes(spark, data_dir), staged(spark, data_dir))


def daily_close_job(spark, data_dir):
    return market.daily_close(staged(spark, data_dir))


def series_gaps_job(spark, data_dir):
    return market.series_gaps(staged(spark, data_dir))


def approx_daily_symbols_job(spark, data_dir):
    return market.approx_daily_symbols(staged(spark, data_dir))


QUOTE_PRICE_GAP_SQL = QUOTE_ROWS_CTE_SQL + ", " + STAGED_POINTS_CTE_SQL + """
, matched AS (
  SELECT q.quote_id, q.coin_id, q.symbol, q.fetched_at, q.price_usd AS quote_price,
         s.price_usd AS last_price, s.price_timestamp AS last_timestamp,
         row_number() OVER (PARTITION BY q.quote_id, q.coin_id ORDER BY s.price_timestamp DESC, s.id DESC) AS rn
  FROM quotes q JOIN staged s ON s.symbol = q.symbol AND s.price_timestamp <= q.fetched_at
  WHERE q.price_usd IS NOT NULL
)
SELECT quote_id, coin_id, symbol, fetched_at, quote_price, last_price, last_timestamp,
       (quote_price / last_price - 1) * 100 AS gap_pct
FROM matched WHERE rn = 1
"""


DAILY_CLOSE_SQL = "WITH " + STAGED_POINTS_CTE_SQL + """
SELECT symbol, CAST(price_timestamp AS DATE) AS day,
       arg_min(price_usd, (price_timestamp, id)) AS open_price, max(price_usd) AS high_price,
       min(price_usd) AS low_price, arg_max(price_usd, (price_timestamp, id)) AS close_price,
       CAST(count(*) AS BIGINT) AS points
FROM staged GROUP BY 1, 2
"""


SERIES_GAPS_SQL = "WITH " + STAGED_POINTS_CTE_SQL + """
, gaps AS (
  SELECT symbol, lag(price_timestamp) OVER w AS start,
         date_diff('second', lag(price_timestamp) OVER w, price_timestamp) AS gap
  FROM staged WINDOW w AS (PARTITION BY symbol ORDER BY price_timestamp, id)
)
SELECT symbol, CAST(count(*) AS BIGINT) AS points, CAST(max(gap) AS BIGINT) AS largest_gap_seconds,
       arg_min(start, (-gap, start)) FILTER (WHERE gap IS NOT NULL) AS gap_start
FROM gaps GROUP BY symbol
"""


def return_correlation_job(spark, data_dir):
    return return_correlation(market.daily_close(staged(spark, data_dir)))


def min_variance_portfolio_job(spark, data_dir):
    return min_variance_weights(market.daily_close(staged(spark, data_dir)))


def return_forecast_job(spark, data_dir):
    return return_forecast(returns(spark, data_dir))


RETURN_CORRELATION_SQL = DAILY_CLOSE_SQL.replace("SELECT symbol, CAST(price_timestamp AS DATE) AS day,", ", daily AS (SELECT symbol, CAST(price_timestamp AS DATE) AS day,", 1).replace(
    "FROM staged GROUP BY 1, 2", "FROM staged GROUP BY 1, 2)", 1
) + """
, rets AS (
  SELECT d.symbol, d.day, ln(d.close_price / p.close_price) AS r
  FROM daily d JOIN daily p ON p.symbol = d.symbol AND p.day = d.day - INTERVAL 1 DAY
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, CAST(count(*) AS BIGINT) AS days,
       CASE WHEN var_pop(a.r) = 0 OR var_pop(b.r) = 0 THEN NULL ELSE corr(a.r, b.r) END AS correlation
FROM rets a JOIN rets b ON a.day = b.day AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING count(*) >= 30
"""


def market_beta_job(spark, data_dir):
    return market.market_beta(market.daily_close(staged(spark, data_dir)))


def stale_symbols_job(spark, data_dir):
    return market.stale_symbols(staged(spark, data_dir))


DAILY_RETURNS_CTE_SQL = RETURN_CORRELATION_SQL.split("SELECT a.symbol AS symbol_a")[0]


MARKET_BETA_SQL = DAILY_RETURNS_CTE_SQL + """
, market AS (SELECT day, avg(r) AS m FROM rets GROUP BY day)
SELECT r.symbol, CAST(count(*) AS BIGINT) AS days,
       CASE WHEN var_pop(m.m) > 0 THEN covar_pop(r.r, m.m) / var_pop(m.m) END AS beta,
       corr(r.r, m.m) AS correlation
FROM rets r JOIN market m USING (day) GROUP BY r.symbol HAVING count(*) >= 30
"""


STALE_SYMBOLS_SQL = "WITH " + STAGED_POINTS_CTE_SQL + """
, last AS (
  SELECT symbol, CAST(count(*) AS BIGINT) AS points, arg_max(price_timestamp, (price_timestamp, id)) AS last_timestamp,
         arg_max(price_usd, (price_timestamp, id)) AS last_price
  FROM staged GROUP BY symbol
), lagged AS (
  SELECT *, max(last_timestamp) OVER () AS newest_timestamp FROM last
)
SELECT symbol, points, last_timestamp, last_price, newest_timestamp,
       date_diff('second', last_timestamp, newest_timestamp) / 86400.0 AS lag_days
FROM lagged WHERE date_diff('second', last_timestamp, newest_timestamp) / 86400.0 > 7
"""


def drawdown_episodes_job(spark, data_dir):
    """Per symbol, every fall below a running peak with its depth and recovery time."""
    return market.drawdown_episodes(staged(spark, data_dir))


DRAWDOWN_EPISODES_SQL = "WITH " + STAGED_POINTS_CTE_SQL + """
, peaks AS (
  SELECT *, max(price_usd) OVER (PARTITION BY symbol ORDER BY price_timestamp, id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak_before
  FROM staged
), marked AS (
  SELECT *, CASE WHEN peak_before IS NULL OR price_usd >= peak_before THEN 1 ELSE 0 END AS at_peak FROM peaks
), numbered AS (
  SELECT *, sum(at_peak) OVER (PARTITION BY symbol ORDER BY price_timestamp, id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM marked
), episodes AS (
  SELECT symbol, episode,
         arg_min(price_timestamp, (price_timestamp, id)) AS peak_timestamp,
         arg_min(price_usd, (price_timestamp, id)) AS peak_price,
         arg_min(price_timestamp, (price_usd, price_timestamp, id)) FILTER (WHERE at_peak = 0) AS trough_timestamp,
         arg_min(price_usd, (price_usd, price_timestamp, id)) FILTER (WHERE at_peak = 0) AS trough_price,
         CAST(count(*) FILTER (WHERE at_peak = 0) AS BIGINT) AS points
  FROM numbered GROUP BY symbol, episode
)
SELECT e.symbol, e.peak_timestamp, e.peak_price, e.trough_timestamp, e.trough_price,
       (e.trough_price - e.peak_price) / e.peak_price * 100 AS depth_pct, e.points,
       n.peak_timestamp AS recovered_at
FROM episodes e LEFT JOIN episodes n ON n.symbol = e.symbol AND n.episode = e.episode + 1
WHERE e.points > 0
"""


def rolling_beta_job(spark, data_dir):
    """Per symbol and day, trailing 30-return-day beta and correlation against the market."""
    return market.rolling_beta(market.daily_close(staged(spark, data_dir)))


ROLLING_BETA_SQL = DAILY_RETURNS_CTE_SQL + """
, market AS (SELECT day, avg(r) AS m FROM rets GROUP BY day),
j AS (SELECT r.symbol, r.day, r.r, m.m FROM rets r JOIN market m USING (day)),
w AS (
  SELECT symbol, day, CAST(count(*) OVER win AS BIGINT) AS days,
         covar_pop(r, m) OVER win AS cov, var_pop(m) OVER win AS var_m, var_pop(r) OVER win AS var_r,
         corr(r, m) OVER win AS corr_rm
  FROM j WINDOW win AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT symbol, day, days,
       CASE WHEN var_m > 1e-24 THEN cov / var_m END AS beta,
       CASE WHEN var_m > 1e-24 AND var_r > 1e-24 THEN corr_rm END AS correlation
FROM w
"""


def intraday_volatility_job(spark, data_dir):
    """Per symbol and day with several points, realised volatility of consecutive returns."""
    return market.intraday_volatility(staged(spark, data_dir))


INTRADAY_VOLATILITY_SQL = "WITH " + STAGED_POINTS_CTE_SQL + """
, steps AS (
  SELECT symbol, CAST(price_timestamp AS DATE) AS day,
         ln(price_usd / lag(price_usd) OVER (PARTITION BY symbol, CAST(price_timestamp AS DATE)
                                             ORDER BY price_timestamp, id)) AS r
  FROM staged
)
SELECT symbol, day, CAST(count(*) AS BIGINT) AS points, sqrt(sum(r * r)) AS realized_volatility,
       avg(abs(r)) AS mean_abs_return
FROM steps GROUP BY symbol, day HAVING count(*) >= 2
"""


def volume_weighted_price_job(spark, data_dir):
    """Per symbol and day, the volume-weighted mean price of points with positive volume."""
    return market.volume_weighted_price(staged(spark, data_dir))


VOLUME_WEIGHTED_PRICE_SQL = """
SELECT upper(trim(symbol, ' ')) AS symbol, CAST(date_trunc('second', "timestamp") AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS points, sum(price * volume) / sum(volume) AS vwap,
       sum(volume) AS total_volume
FROM raw_prices
WHERE NOT coalesce(price <= 0, false) AND volume > 0
GROUP BY 1, 2
"""


def asset_clusters_job(spark, data_dir):
    """Peer groups of symbols by return, volatility and drawdown."""
    return asset_clusters(returns(spark, data_dir))


def cap_weighted_index_job(spark, data_dir):
    return market.cap_weighted_index(staged(spark, data_dir))


def backfill_requests_job(spark, data_dir):
    """Date ranges to request again, per coin."""
    return coverage.missing_ranges(staged(spark, data_dir), read_table(spark, data_dir, "coin_map"))


def gap_recovery_job(spark, data_dir):
    """Recover missing dates' prices from what has landed.

    The recovered rows and the ranges that must still be requested are written as tables.
    """
    store = LayerStore(spark, new_run_folder(spark, "gap_recovery"))
    coins = read_table(spark, data_dir, "coin_map")
    known = cut_lineage(staged(spark, data_dir).select("symbol", "price_timestamp"))
    scanned, _, _ = scan_lines(*(read_table(spark, data_dir, name) for name in ("snapshot_files", "snapshot_lines")))
    missing = coverage.missing_ranges(known, coins)
    recovered = store.write(
        "recovered", coverage.recovered_prices(missing, extract_rows(spark, data_dir), scanned)
    )
    now_known = known.unionByName(recovered.select("symbol", F.col("timestamp").alias("price_timestamp")))
    store.write("still_missing", coverage.missing_ranges(now_known, coins))
    return recovered


def quote_staleness_job(spark, data_dir):
    """How far each quote ran ahead of the prices loaded when it was fetched."""
    loaded = stage_prices(read_table(spark, data_dir, "raw_prices"), carried=["loaded_at"])
    return coverage.quote_staleness(quotes(spark, data_dir), loaded)


CAP_WEIGHTED_INDEX_SQL = f"""
WITH staged AS ({STAGED_PRICES_SQL}),
closes AS (
  SELECT symbol, CAST(price_timestamp AS DATE) AS day, arg_max(price_usd, (price_timestamp, id)) AS price,
         arg_max(market_cap_usd, (price_timestamp, id)) AS cap
  FROM staged GROUP BY 1, 2
), days AS (
  SELECT c.day, count(b.symbol) AS members, sum(b.cap * (c.price / b.price - 1)) / sum(b.cap) * 100 AS return_pct
  FROM closes c LEFT JOIN closes b ON b.symbol = c.symbol AND b.day = c.day - 1 AND b.cap > 0
  GROUP BY c.day
)
SELECT day, members, return_pct, 100 * product(1 + coalesce(return_pct, 0) / 100) OVER (ORDER BY day) AS index_level
FROM days
"""


BACKFILL_REQUESTS_SQL = "WITH " + STAGED_POINTS_CTE_SQL + """
, calendar AS (
  SELECT CAST(unnest(generate_series(min(price_timestamp)::DATE, max(price_timestamp)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
  FROM staged
), missing AS (
  SELECT c.coin_id, c.symbol, d.day FROM coin_map c, calendar d
  WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.symbol = c.symbol AND s.price_timestamp::DATE = d.day)
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY coin_id ORDER BY day) AS INTEGER) AS run FROM missing
)
SELECT coin_id, symbol, min(day) AS first_missing, max(day) AS last_missing, count(*) AS missing_days
FROM runs GROUP BY coin_id, symbol, run
"""


GAP_RECOVERY_SQL = EXTRACT_ROWS_CTE_SQL + f"""
, scanned AS ({SNAPSHOT_SCAN_SQL}),
requests AS ({BACKFILL_REQUESTS_SQL}),
candidates AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, "timestamp", price, volume, market_cap, extracted_at, 'response' AS source,
         response_id, point_index, NULL AS file_name, NULL AS line_no
  FROM extract
  UNION ALL
  SELECT upper(trim(symbol, ' ')), "timestamp", price, volume, market_cap, extracted_at, 'file', NULL, NULL, file_name, line_no
  FROM scanned
)
SELECT symbol, "timestamp", price, volume, market_cap, extracted_at, source
FROM candidates c
WHERE price > 0 AND coalesce(volume >= 0, true) AND EXISTS (
  SELECT 1 FROM requests r
  WHERE r.symbol = c.symbol AND CAST(c."timestamp" AS DATE) BETWEEN r.first_missing AND r.last_missing
)
QUALIFY row_number() OVER (
  PARTITION BY symbol, "timestamp"
  ORDER BY extracted_at DESC, source DESC, response_id, point_index, file_name, line_no
) = 1
"""


QUOTE_STALENESS_SQL = QUOTE_ROWS_CTE_SQL + """
, staged AS (
  SELECT upper(trim(symbol, ' ')) AS symbol, date_trunc('second', "timestamp") AS price_timestamp, loaded_at
  FROM raw_prices WHERE NOT coalesce(price <= 0, false) AND NOT coalesce(volume < 0, false)
), matched AS (
  SELECT q.quote_id, q.coin_id, q.symbol, q.fetched_at, max(s.price_timestamp) AS newest_point
  FROM quotes q LEFT JOIN staged s ON s.symbol = q.symbol AND s.loaded_at <= q.fetched_at
  GROUP BY ALL
)
SELECT *, date_diff('microsecond', newest_point, fetched_at) / 1e6 AS ahead_seconds FROM matched
"""

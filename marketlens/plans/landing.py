"""Jobs over the landing folder: snapshot checks, loads and end-to-end runs.

Each ``*_job`` takes ``(spark, data_dir)`` and returns a DataFrame; load jobs
keep their layer tables in a fresh folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.extract import write_csv_snapshot
from marketlens.operators.mart import performance_mart
from marketlens.operators import quality
from marketlens.operators.returns import returns_model
from marketlens.operators.series import with_position
from marketlens.operators.staging import stage_prices
from marketlens.plans.ingest import extract_rows
from marketlens.plans.layers import LayerStore
from marketlens.plans.loading import SnapshotLoader
from marketlens.schemas import RAW_PRICES
from marketlens.session import cut_lineage, new_run_folder
from marketlens.sources import snapshots
from marketlens.sources.landing import landing_lines
from marketlens.sources.tables import read_table


def _files(spark, data_dir):
    return read_table(spark, data_dir, "snapshot_files")


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "snapshot_lines")


def latest_snapshot_job(spark, data_dir):
    return snapshots.latest_file(_files(spark, data_dir))


def snapshot_validation_job(spark, data_dir):
    return snapshots.validate_files(_files(spark, data_dir), _lines(spark, data_dir))


def duplicate_count_job(spark, data_dir):
    return snapshots.duplicate_count(_lines(spark, data_dir))


def snapshot_price_revisions_job(spark, data_dir):
    return snapshots.price_revisions(_lines(spark, data_dir))


def snapshot_scan_job(spark, data_dir):
    """Typed rows of readable files; quarantined lines and skipped files are written aside."""
    rows, quarantine, skipped = snapshots.scan_lines(_files(spark, data_dir), _lines(spark, data_dir))
    store = LayerStore(spark, new_run_folder(spark, "snapshot_scan"))
    store.write("quarantined_lines", quarantine)
    store.write("skipped_files", skipped)
    return rows


def load_history_job(spark, data_dir):
    """Audit log rows, newest first (NULL times last, ties by id descending)."""
    log = read_table(spark, data_dir, "load_log")
    numbered = with_position(
        log, [F.col("load_timestamp").desc_nulls_last(), F.col("id").desc()]
    )
    return numbered.select(
        F.col("position").cast("long").alias("position"),
        "id", "filename", "records_loaded", "data_source", "load_timestamp",
    )


def load_latest_snapshot_job(spark, data_dir):
    """Replace the raw table with the newest snapshot file and audit the load."""
    loader = SnapshotLoader(LayerStore(spark, new_run_folder(spark, "load_latest_snapshot")))
    return loader.replace_with_latest(_files(spark, data_dir), _lines(spark, data_dir))


def append_snapshot_batches_job(spark, data_dir):
    loader = SnapshotLoader(LayerStore(spark, new_run_folder(spark, "append_snapshot_batches")))
    return loader.append_batches(_files(spark, data_dir), _lines(spark, data_dir))


def merge_snapshot_batches_job(spark, data_dir):
    loader = SnapshotLoader(LayerStore(spark, new_run_folder(spark, "merge_snapshot_batches")))
    return loader.merge_batches(_files(spark, data_dir), _lines(spark, data_dir))


def transform_layers(store: LayerStore, raw: DataFrame) -> DataFrame:
    """Write staging, returns and mart from a raw table, in that order; return the mart."""
    staging = store.write("staging", stage_prices(raw))
    returns = store.write("returns", returns_model(staging))
    return store.write("mart", performance_mart(returns))


def landing_to_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest snapshot into a new raw table, then staging, returns and mart.

    A failed load raises before any layer is written.
    """
    store = LayerStore(spark, new_run_folder(spark, "landing_to_mart"))
    raw = SnapshotLoader(store).replace_with_latest(_files(spark, data_dir), _lines(spark, data_dir))
    return transform_layers(store, raw)


def full_refresh(store: LayerStore, rows: DataFrame) -> DataFrame | None:
    """Write extract rows as a CSV snapshot, load that file and rebuild every layer; return the mart.

    Without rows nothing is written and the result is None.
    """
    landing = f"{new_run_folder(store.spark, 'full_refresh')}/landing"
    if write_csv_snapshot(rows, landing) is None:
        return None
    return transform_layers(store, load_landing_folder(store.spark, landing, store))


def full_refresh_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses -> extract rows -> CSV snapshot -> raw -> staging -> returns -> mart."""
    store = LayerStore(spark, new_run_folder(spark, "full_refresh_run"))
    mart = full_refresh(store, cut_lineage(extract_rows(spark, data_dir)))
    if mart is None:
        return performance_mart(returns_model(stage_prices(spark.createDataFrame([], RAW_PRICES))))
    return mart


# DuckDB statements over the landed tables stating what the jobs return.
_TIME_RE = r"'^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$'"


def _time(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, {_TIME_RE}) "
            f"THEN TRY_CAST(replace({col}, 'T', ' ') AS TIMESTAMP) END")


def _num(col: str) -> str:
    return f"TRY_CAST(CASE WHEN {col} IN ('', 'NA', 'NaN') THEN NULL ELSE {col} END AS DOUBLE)"


LATEST_SNAPSHOT_SQL = """
SELECT file_name, modified_at FROM snapshot_files ORDER BY modified_at DESC, file_name DESC LIMIT 1
"""

_CHECKS = """
checks AS (
  SELECT file_name, modified_at, string_split(header, ',') AS names,
         array_to_string(list_filter(['symbol', 'timestamp', 'price', 'volume', 'extracted_at'],
                                      lambda c: NOT list_contains(string_split(header, ','), c)), ',') AS missing_columns,
         array_to_string(list_filter(string_split(header, ','),
                         lambda c: c NOT IN ('symbol', 'timestamp', 'price', 'volume', 'extracted_at', 'market_cap')),
                         ',') AS unknown_columns,
         list_contains(string_split(header, ','), 'market_cap') AS has_market_cap
  FROM snapshot_files
), lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM snapshot_lines),
typed AS (
  SELECT l.file_name, l.line_no, l.symbol AS symbol_text,
         CASE WHEN l.symbol IN ('', 'NA', 'NaN') THEN NULL ELSE l.symbol END AS symbol,
         """ + _time("l.timestamp") + """ AS "timestamp",
         """ + _num("l.price") + """ AS price,
         """ + _num("l.volume") + """ AS volume,
         CASE WHEN c.has_market_cap THEN """ + _num("l.market_cap") + """
              ELSE """ + _num("l.price") + " * " + _num("l.volume") + """ * 0.001 END AS market_cap,
         """ + _time("l.extracted_at") + """ AS extracted_at
  FROM lines l LEFT JOIN checks c USING (file_name)
)
"""

SNAPSHOT_VALIDATION_SQL = "WITH " + _CHECKS + """
, per_file AS (
  SELECT file_name, count(*) AS data_lines,
         count(*) FILTER (WHERE "timestamp" IS NULL OR extracted_at IS NULL) AS bad_time_lines,
         count(*) FILTER (WHERE symbol IS NULL OR price IS NULL) AS missing_value_lines,
         count(*) FILTER (WHERE "timestamp" IS NOT NULL AND extracted_at IS NOT NULL)
           - count(DISTINCT (symbol_text, "timestamp")) FILTER (WHERE "timestamp" IS NOT NULL AND extracted_at IS NOT NULL)
           AS duplicate_lines
  FROM typed GROUP BY file_name
)
SELECT c.file_name, CAST(coalesce(p.data_lines, 0) AS BIGINT) AS data_lines, c.missing_columns, c.unknown_columns,
       CAST(coalesce(p.bad_time_lines, 0) AS BIGINT) AS bad_time_lines,
       CAST(coalesce(p.missing_value_lines, 0) AS BIGINT) AS missing_value_lines,
       CAST(coalesce(p.duplicate_lines, 0) AS BIGINT) AS duplicate_lines,
       c.missing_columns = '' AND c.unknown_columns = '' AND coalesce(p.bad_time_lines, 0) = 0
         AND coalesce(p.missing_value_lines, 0) = 0 AS loadable
FROM checks c LEFT JOIN per_file p USING (file_name)
"""

DUPLICATE_COUNT_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM snapshot_lines),
keyed AS (
  SELECT file_name, symbol, """ + _time("timestamp") + """ AS t,
         CASE WHEN (""" + _time("timestamp") + """) IS NULL THEN "timestamp" END AS txt
  FROM lines
)
SELECT file_name, CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(DISTINCT (symbol, t, txt)) AS BIGINT) AS rows_after,
       CAST(count(*) - count(DISTINCT (symbol, t, txt)) AS BIGINT) AS duplicates_removed
FROM keyed GROUP BY file_name
"""

SNAPSHOT_PRICE_REVISIONS_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM snapshot_lines),
typed AS (
  SELECT file_name, line_no, upper(trim(symbol, ' ')) AS symbol, """ + _time("timestamp") + """ AS "timestamp",
         """ + _num("price") + """ AS price
  FROM lines
), per_file AS (
  SELECT symbol, "timestamp", file_name, arg_min(price, line_no) AS price
  FROM typed WHERE "timestamp" IS NOT NULL AND price IS NOT NULL GROUP BY ALL
)
SELECT symbol, "timestamp", CAST(count(*) AS BIGINT) AS files, CAST(count(DISTINCT price) AS BIGINT) AS distinct_prices,
       min(price) AS min_price, max(price) AS max_price
FROM per_file GROUP BY symbol, "timestamp" HAVING count(*) >= 2 AND count(DISTINCT price) >= 2
"""

SNAPSHOT_SCAN_SQL = "WITH " + _CHECKS + """
SELECT t.file_name, t.line_no, t.symbol, t."timestamp", t.price, t.volume, t.market_cap, t.extracted_at
FROM typed t JOIN checks c USING (file_name)
WHERE c.missing_columns = '' AND c.unknown_columns = ''
  AND t."timestamp" IS NOT NULL AND t.extracted_at IS NOT NULL AND t.symbol IS NOT NULL AND t.price IS NOT NULL
"""

LOAD_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY load_timestamp DESC NULLS LAST, id DESC) AS BIGINT) AS position,
       id, filename, records_loaded, data_source, load_timestamp
FROM load_log
"""

# The load's rows without the load clock (loaded_at), for checking.
LOAD_LATEST_SNAPSHOT_ROWS_SQL = "WITH " + _CHECKS + """
, newest AS (SELECT file_name FROM snapshot_files ORDER BY modified_at DESC, file_name DESC LIMIT 1),
kept AS (
  SELECT t.* FROM typed t JOIN newest USING (file_name)
  QUALIFY row_number() OVER (PARTITION BY symbol_text, "timestamp" ORDER BY line_no) = 1
)
SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS id, symbol, "timestamp", price, volume,
       market_cap, extracted_at
FROM kept
"""

_VERDICTS = _CHECKS + """
, verdicts AS (
  SELECT c.file_name,
         c.missing_columns = '' AND c.unknown_columns = ''
         AND NOT EXISTS (SELECT 1 FROM typed t WHERE t.file_name = c.file_name
                         AND (t."timestamp" IS NULL OR t.extracted_at IS NULL OR t.symbol IS NULL OR t.price IS NULL))
         AS loadable
  FROM checks c
)
"""

MERGE_SNAPSHOT_BATCHES_ROWS_SQL = "WITH " + _VERDICTS + """
, visits AS (
  SELECT f.file_name, row_number() OVER (ORDER BY f.modified_at, f.file_name) AS visit
  FROM snapshot_files f JOIN verdicts v USING (file_name) WHERE v.loadable
), kept AS (
  SELECT t.*, v.visit FROM typed t JOIN visits v USING (file_name)
  QUALIFY row_number() OVER (PARTITION BY t.file_name, symbol_text, "timestamp" ORDER BY line_no) = 1
), firsts AS (
  SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY visit, line_no) = 1
)
SELECT CAST(row_number() OVER (ORDER BY visit, line_no) AS BIGINT) AS id, symbol, "timestamp", price, volume,
       market_cap, extracted_at
FROM firsts
"""


def load_landing_folder(spark: SparkSession, folder: str, store: LayerStore) -> DataFrame:
    """Replace ``store``'s raw table with the newest CSV snapshot in ``folder``."""
    files, lines = landing_lines(spark, folder)
    return SnapshotLoader(store).replace_with_latest(files, lines)


def load_audit_summary_job(spark, data_dir):
    """Per file name in the load log: loads, first and last load, rows loaded, sources."""
    return quality.load_audit_summary(read_table(spark, data_dir, "load_log"))


LOAD_AUDIT_SUMMARY_SQL = quality.LOAD_AUDIT_SUMMARY_SQL

"""The stored table of price versions, kept up to date as snapshot files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.mart import MART_SQL_TAIL, performance_mart
from marketlens.operators.versions import (
    VERSION_COLUMNS,
    known_prices,
    known_returns,
    merge_versions,
    reported_prices,
)
from marketlens.plans.landing import SNAPSHOT_SCAN_SQL
from marketlens.plans.layers import LayerStore
from marketlens.session import new_run_folder
from marketlens.sources.snapshots import scan_lines
from marketlens.sources.tables import read_table


def _merged_files(store: LayerStore) -> tuple[int, DataFrame | None]:
    """Number of the last merge and the files that merges up to it have read.

    The list of files is written before the version table. Files of a merge that
    never finished have a higher number than the table and don't count.
    """
    if not store.exists("price_versions"):
        return 0, None
    merge = store.read("price_versions").agg(F.max("merge")).first()[0] or 0
    return merge, store.read("versioned_files").where(F.col("merge") <= merge)


def update_price_versions(store: LayerStore, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge snapshot files that are new since the last call; return the version table.

    New files normally follow all merged ones, and only their lines are read. If
    one was modified before a merged file, or a merged file was modified again,
    the versions in between may differ, and the table is built anew from all files.
    """
    merge, merged = _merged_files(store)
    listed = files.select("file_name", "modified_at")
    pending, stored = listed, None
    if merged is not None:
        pending = listed.join(merged, ["file_name", "modified_at"], "left_anti")
        if pending.isEmpty():
            return store.read("price_versions").select(*VERSION_COLUMNS)
        newest = merged.agg(F.max(F.struct("modified_at", "file_name")).alias("f")).first().f
        known = merged.select("file_name", F.lit(True).alias("_known")).distinct()
        place = F.struct("modified_at", "file_name")
        last = F.struct(F.lit(newest.modified_at).cast("timestamp_ntz").alias("modified_at"),
                        F.lit(newest.file_name).alias("file_name"))
        if pending.join(known, "file_name", "left").where(F.col("_known") | (place < last)).isEmpty():
            stored = store.read("price_versions").select(*VERSION_COLUMNS)
        else:
            pending = listed
    new_files = files.join(pending, ["file_name", "modified_at"], "left_semi")
    scanned, _, _ = scan_lines(new_files, lines)
    store.append("versioned_files", pending.withColumn("merge", F.lit(merge + 1)))
    versions = merge_versions(reported_prices(scanned, new_files), stored)
    return store.write("price_versions", versions.withColumn("merge", F.lit(merge + 1))).select(*VERSION_COLUMNS)


def price_history_versions_job(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Every version of each price point. ``table_root`` names the folder of a table to keep up to date."""
    store = LayerStore(spark, table_root or new_run_folder(spark, "price_versions"))
    return update_price_versions(
        store, read_table(spark, data_dir, "snapshot_files"), read_table(spark, data_dir, "snapshot_lines")
    )


def mart_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The performance mart as it stood at each month's end, from the snapshot files of that time."""
    files = read_table(spark, data_dir, "snapshot_files")
    scanned, _, _ = scan_lines(files, read_table(spark, data_dir, "snapshot_lines"))
    return performance_mart(known_returns(known_prices(scanned, files)), by=["month"])


PRICE_HISTORY_VERSIONS_SQL = f"""
WITH scanned AS ({SNAPSHOT_SCAN_SQL}),
reports AS (
  SELECT upper(trim(s.symbol, ' ')) AS symbol, s."timestamp", s.file_name, f.modified_at, arg_min(s.price, s.line_no) AS price
  FROM scanned s JOIN snapshot_files f USING (file_name) GROUP BY ALL
), changes AS (
  SELECT * FROM reports
  QUALIFY lag(price) OVER (PARTITION BY symbol, "timestamp" ORDER BY modified_at, file_name) IS DISTINCT FROM price
)
SELECT symbol, "timestamp", CAST(row_number() OVER point AS BIGINT) AS version, price, file_name,
       modified_at AS valid_from, lead(modified_at) OVER point AS valid_to
FROM changes WINDOW point AS (PARTITION BY symbol, "timestamp" ORDER BY modified_at, file_name)
"""


MART_HISTORY_SQL = f"""
WITH scanned AS ({SNAPSHOT_SCAN_SQL}),
reports AS (
  SELECT upper(trim(s.symbol, ' ')) AS symbol, s."timestamp", s.price, s.volume, s.line_no, s.file_name, f.modified_at
  FROM scanned s JOIN snapshot_files f USING (file_name)
), months AS (
  SELECT CAST(unnest(generate_series(
    date_trunc('month', min(modified_at)), date_trunc('month', max(modified_at)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM reports
), known AS (
  SELECT * FROM months JOIN reports ON modified_at < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, symbol, "timestamp" ORDER BY modified_at DESC, file_name DESC, line_no) = 1
), returns AS (
  SELECT month, symbol, ln(price / lag(price) OVER (PARTITION BY month, symbol ORDER BY "timestamp")) AS log_return
  FROM known WHERE price > 0 AND NOT coalesce(volume < 0, false)
  QUALIFY log_return IS NOT NULL
)
""" + MART_SQL_TAIL.replace("SELECT symbol", "SELECT month, symbol").replace("BY symbol", "BY month, symbol") + """
SELECT * FROM mart
"""

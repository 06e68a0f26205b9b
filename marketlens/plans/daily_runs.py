"""The scheduled daily run: extract a day's responses, write a snapshot, load that file.

Days that wait are replayed together: one job writes a snapshot per day, and
one pass loads them in date order, as if each day had run on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.extract import EXTRACT_ORDER
from marketlens.plans.ingest import EXTRACT_ROWS_CTE_SQL
from marketlens.plans.layers import LayerStore
from marketlens.plans.loading import SnapshotLoader
from marketlens.schemas import SNAPSHOT_COLUMNS
from marketlens.session import cut_lineage, new_run_folder
from marketlens.sources.landing import landing_lines
from marketlens.sources.payloads import parse_chart_payloads, unnest_prices
from marketlens.sources.tables import read_table

RUN_COLUMNS = ["run_date", "responses", "extract_rows", "status", "rows_inserted", "raw_rows"]


def write_run_snapshots(rows: DataFrame, folder: str) -> None:
    """Write extract rows as one CSV snapshot per day on which they were fetched.

    Each snapshot is a folder ``file=run_YYYYMMDD.csv``, whose part files follow one
    another in extract order.
    """
    named = rows.withColumn("file", F.date_format("extracted_at", "'run_'yyyyMMdd'.csv'"))
    order = ["file", *EXTRACT_ORDER]
    (
        named.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("file", *SNAPSHOT_COLUMNS)
        .write.partitionBy("file")
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .mode("errorifexists")
        .csv(folder)
    )


def _run_date(file_name: str):
    return F.to_date(F.regexp_extract(file_name, r"run_(\d{8})\.csv$", 1), "yyyyMMdd")


def run_pending_days(
    store: LayerStore, payloads: DataFrame, coin_map: DataFrame, batch_time: dt.datetime | None = None
) -> DataFrame:
    """Run every day of ``payloads`` that has no finished run; return all runs.

    A day without extract rows writes no file, and a file that fails validation is
    rejected whole; neither changes the raw table. A run is finished once it is in
    the ``runs`` table. A stopped call leaves its days unfinished: the next one writes
    their snapshots again, in a new folder, and loads only files that the raw
    table and its audit log don't know. Responses that arrive for a finished day
    are left out.
    """
    spark = store.spark
    dated = payloads.withColumn("run_date", F.to_date("fetched_at"))
    if store.exists("runs"):
        dated = dated.join(store.read("runs").select("run_date"), "run_date", "left_anti")
    days = cut_lineage(dated.groupBy("run_date").agg(F.count("*").alias("responses")))
    if days.isEmpty():
        return store.read("runs") if store.exists("runs") else days.select(
            "run_date", *[F.lit(None).alias(c) for c in RUN_COLUMNS[1:]]
        )
    folder = f"{new_run_folder(spark, 'daily_runs')}/landing"
    write_run_snapshots(unnest_prices(parse_chart_payloads(dated, coin_map)), folder)
    files, lines = landing_lines(spark, folder)
    # in order of their days, whenever the files were written
    files = cut_lineage(files.withColumn("modified_at", _run_date("file_name").cast("timestamp_ntz")))
    lines = cut_lineage(lines)
    loader = SnapshotLoader(store)
    loader.merge_batches(files, lines, batch_time)

    extracted = lines.groupBy(_run_date("file_name").alias("run_date")).agg(F.count("*").alias("extract_rows"))
    inserted = store.read("raw").groupBy(_run_date("source_file").alias("run_date")).agg(
        F.count("*").alias("rows_inserted")
    )
    before = inserted.join(days, "run_date", "left_anti").agg(F.sum("rows_inserted")).first()[0] or 0
    runs = days.join(extracted, "run_date", "left").join(inserted, "run_date", "left")
    if store.exists("rejected_files"):
        rejected = store.read("rejected_files").select(_run_date("file_name").alias("run_date"), F.lit(True).alias("failed"))
        runs = runs.join(rejected.distinct(), "run_date", "left")
    else:
        runs = runs.withColumn("failed", F.lit(False))
    runs = runs.fillna(0, ["extract_rows", "rows_inserted"])
    # one row per day
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return store.append("runs", runs.select(
        "run_date",
        "responses",
        "extract_rows",
        F.when(F.col("extract_rows") == 0, "empty").when(F.col("failed"), "failed").otherwise("loaded").alias("status"),
        "rows_inserted",
        (F.sum("rows_inserted").over(so_far) + before).alias("raw_rows"),
    ))


def daily_refresh_runs_job(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Replay the daily run over all landed responses. ``table_root`` names the tables' folder, to go on from."""
    store = LayerStore(spark, table_root or new_run_folder(spark, "daily_refresh_runs"))
    return run_pending_days(
        store, read_table(spark, data_dir, "chart_payloads"), read_table(spark, data_dir, "coin_map")
    )


DAILY_REFRESH_RUNS_SQL = EXTRACT_ROWS_CTE_SQL + """
, days AS (
  SELECT CAST(fetched_at AS DATE) AS run_date, count(*) AS responses FROM chart_payloads GROUP BY 1
), files AS (
  SELECT CAST(extracted_at AS DATE) AS run_date, count(*) AS extract_rows,
         bool_or(price IS NULL OR "timestamp" IS NULL) AS failed
  FROM extract GROUP BY 1
), inserted AS (
  SELECT run_date, count(*) AS rows_inserted
  FROM (SELECT min(f.run_date) AS run_date FROM extract e JOIN files f ON f.run_date = CAST(e.extracted_at AS DATE)
        WHERE NOT f.failed GROUP BY e.symbol, e."timestamp")
  GROUP BY 1
)
SELECT run_date, responses, coalesce(extract_rows, 0) AS extract_rows,
       CASE WHEN extract_rows IS NULL THEN 'empty' WHEN failed THEN 'failed' ELSE 'loaded' END AS status,
       coalesce(rows_inserted, 0) AS rows_inserted,
       CAST(coalesce(sum(rows_inserted) OVER (ORDER BY run_date), 0) AS BIGINT) AS raw_rows
FROM days LEFT JOIN files USING (run_date) LEFT JOIN inserted USING (run_date)
"""

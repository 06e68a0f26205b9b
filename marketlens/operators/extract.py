"""Summaries of extract rows and chart responses, and the CSV snapshot sink."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import epoch_millis_to_wall_time
from marketlens.schemas import SNAPSHOT_COLUMNS

EXTRACT_ORDER = ["timestamp", "symbol", "response_id", "point_index"]


def extract_overview(rows: DataFrame) -> DataFrame:
    """One row: record count, first and last date, sorted distinct symbols.

    The symbol list is built from a distinct pre-aggregate, so it holds one
    entry per ticker, never per row.
    """
    per_symbol = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    )
    total = per_symbol.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_records"),
        F.to_date(F.min("lo")).alias("first_date"),
        F.to_date(F.max("hi")).alias("last_date"),
        F.array_sort(F.collect_list("symbol")).alias("_symbols"),
    )
    return total.select(
        "total_records",
        "first_date",
        "last_date",
        F.when(F.col("total_records") > 0, F.array_join("_symbols", ", ")).alias("symbols"),
    )


def symbol_total_return(rows: DataFrame) -> DataFrame:
    """Per symbol: rows, first and latest price in extract order, percent change."""
    order = F.struct("timestamp", "response_id", "point_index")
    per = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("latest_price"),
    )
    return per.withColumn(
        "total_return_pct",
        F.when(
            F.col("first_price") != 0, (F.col("latest_price") / F.col("first_price") - 1) * 100
        ),
    )


def recent_records(rows: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` extract rows in extract order, formatted for a console."""
    desc = [F.col(c).desc() for c in EXTRACT_ORDER]
    last = rows.orderBy(*desc).limit(n)
    return last.select(
        F.row_number().over(Window.orderBy(*EXTRACT_ORDER)).cast("int").alias("position"),
        "symbol",
        F.date_format("timestamp", "yyyy-MM-dd").alias("date"),
        F.round("price", 2).alias("price"),
        F.col("volume").try_cast("long").alias("volume"),
    )


def chart_payload_coverage(parsed: DataFrame) -> DataFrame:
    """Per requested coin id: responses, usable ones, points and their span.

    Point counts and spans come from array sizes and array minima per
    response, so nothing is exploded.
    """
    usable = F.col("reason").isNull()
    times = F.transform("prices", lambda p: F.get(p, 0))
    per_response = parsed.select(
        "coin_id",
        "mapped",
        usable.alias("usable"),
        F.when(usable, F.size("prices")).otherwise(F.lit(0)).alias("points"),
        F.when(usable, F.array_min(times)).alias("lo"),
        F.when(usable, F.array_max(times)).alias("hi"),
    )
    per_coin = per_response.groupBy("coin_id").agg(
        F.bool_or("mapped").alias("mapped"),
        F.count(F.lit(1)).cast("long").alias("responses"),
        F.count_if("usable").cast("long").alias("usable"),
        F.sum("points").cast("long").alias("points"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return per_coin.select(
        "coin_id",
        "mapped",
        "responses",
        "usable",
        "points",
        epoch_millis_to_wall_time("lo").alias("first_point"),
        epoch_millis_to_wall_time("hi").alias("last_point"),
    )


def write_csv_snapshot(rows: DataFrame, landing_dir: str, prefix: str = "crypto_data",
                       run_time: float | None = None) -> str | None:
    """Write extract rows as ``{prefix}_{YYYYmmdd_HHMMSS}`` CSV with a header.

    Sorted by timestamp, then symbol (a range-partitioned sort, so part files
    follow one another in order). Writes nothing and returns None when there
    are no rows; otherwise returns the snapshot folder.
    """
    if rows.isEmpty():
        return None
    stamp = time.strftime("%Y%m%d_%H%M%S", time.gmtime(run_time or time.time()))
    target = f"{landing_dir.rstrip('/')}/{prefix}_{stamp}.csv"
    ordered = rows.orderBy("timestamp", "symbol", "response_id", "point_index").select(
        *SNAPSHOT_COLUMNS
    )
    (
        ordered.write.option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .mode("errorifexists")
        .csv(target)
    )
    return target

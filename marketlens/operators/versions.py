"""Versions of price points as later snapshot files revise them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import normalize_symbol, quality_flag
from marketlens.operators.series import with_previous
from marketlens.session import cut_lineage

KEY = ["symbol", "timestamp"]
VERSION_COLUMNS = [*KEY, "version", "price", "file_name", "valid_from", "valid_to"]


def reported_prices(scanned: DataFrame, files: DataFrame) -> DataFrame:
    """The price that each file reports for a point, with the file's modification time.

    ``scanned`` holds typed snapshot lines. Of a file's lines with equal normalised
    symbol and time, the first counts.
    """
    first = scanned.groupBy(normalize_symbol("symbol").alias("symbol"), "timestamp", "file_name").agg(
        F.min_by("price", "line_no").alias("price")
    )
    return first.join(files.select("file_name", F.col("modified_at").alias("valid_from")), "file_name")


def merge_versions(reports: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The version table after ``reports`` of files that are newer than all in ``stored``.

    A report opens a version when its price differs from the point's newest one,
    which it closes; other reports change nothing. A point's reports are at most one
    per file, so they are ordered in one window.
    """
    rows = reports.select(*KEY, F.lit(1).cast("long").alias("version"), "price", "file_name", "valid_from")
    if stored is not None:
        rows = rows.unionByName(stored.where(F.col("valid_to").isNull()).select(rows.columns))
    in_time = Window.partitionBy(*KEY).orderBy("valid_from", "file_name")
    changes = rows.withColumn("_before", F.lag("price").over(in_time)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("price"))
    )
    merged = changes.select(
        *KEY,
        # a stored version comes first and is counted on from
        (F.first("version").over(in_time) + F.row_number().over(in_time) - 1).cast("long").alias("version"),
        "price",
        "file_name",
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
    )
    return merged if stored is None else merged.unionByName(stored.where(F.col("valid_to").isNotNull()))


def known_prices(scanned: DataFrame, files: DataFrame) -> DataFrame:
    """``month, symbol, timestamp, price``: the valid points as they were known at each month's end.

    ``scanned`` holds typed snapshot lines. The newest file that was modified before the
    month's end and reports a point decides on it, with its first line. Months run from
    the first file's to the last file's.
    """
    newest = F.struct("modified_at", "file_name", -F.col("line_no"))
    reports = cut_lineage(
        scanned.join(files.select("file_name", "modified_at"), "file_name")
        .groupBy(normalize_symbol("symbol").alias("symbol"), "timestamp", F.trunc("modified_at", "month").alias("month"))
        .agg(F.max_by(F.struct("price", "volume"), newest).alias("known"))
    )
    # a point's reports are at most one per month
    replaced = F.lead("month").over(Window.partitionBy(*KEY).orderBy("month"))
    last_month = F.lit(reports.agg(F.max("month")).first()[0]).cast("date")
    until = F.coalesce(F.add_months(replaced, -1), last_month)
    months = reports.withColumn("until", until).select(
        F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"), *KEY, "known.*"
    )
    return months.where(quality_flag() == "valid").select("month", *KEY, "price")


def known_returns(known: DataFrame) -> DataFrame:
    """``month, symbol, log_return`` between consecutive points of ``known_prices``."""
    paired = with_previous(known, ["price"], ["month", "symbol"], ["timestamp"])
    return paired.where("has_prev").select("month", "symbol", F.log(F.col("price") / F.col("prev_price")).alias("log_return"))

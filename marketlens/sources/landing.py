"""Read CSV snapshot files from a landing folder.

Produces the two frames the loaders work on:

* files - one row per ``*.csv`` file: file_name, modified_at, header,
  size_bytes (from the file listing; contents are not read for it);
* lines - one row per data line: file_name, line_no (1-based, file order) and
  the six snapshot columns as text, bound by the file's own header so files
  with reordered or missing columns read correctly.

A snapshot written by Spark is a folder of part files; it is treated as one
file whose lines follow the part order. Cells are split on commas: extract
snapshots hold tickers, numbers and times, never quoted text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.schemas import SNAPSHOT_COLUMNS


def _snapshot_name(path_col) -> F.Column:
    """``.../snap_x.csv`` or ``.../snap_x.csv/part-0000.csv`` -> ``snap_x.csv``."""
    return F.regexp_extract(path_col, r"([^/]+\.csv)(/[^/]*)?$", 1)


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """File listing with modification times (for snapshot folders, the latest part)."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(folder)
        .select("path", "modificationTime", "length")
    )
    return listing.groupBy(_snapshot_name("path").alias("file_name")).agg(
        F.max("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.sum("length").cast("long").alias("size_bytes"),
    )


def landing_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(files, lines)`` of every CSV snapshot under ``folder``.

    Line order is the part path, then the byte offset of the split, then the
    position within the split, all captured at the scan before any shuffle.
    A header-only file appears in ``files`` and has no lines.
    """
    text = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .text(folder)
        .where(F.length("value") > 0)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            # consecutive within a split, as one task reads it from end to end
            F.monotonically_increasing_id().alias("pos"),
        )
    )
    # A line's number is its distance from the first line of its split, plus the
    # lines of the splits before it. These come from one small row per split, so
    # the lines themselves are neither sorted nor gathered by split or file. A
    # part file's first line, at offset 0, is its header.
    splits = text.groupBy("path", "block").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
    splits = splits.withColumn("file_name", _snapshot_name("path")).withColumn(
        "headers", F.when(F.col("block") == 0, 1).otherwise(0)
    )
    before = Window.partitionBy("file_name").orderBy("path", "block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "file_name", "path", "block", "first", "headers",
        F.coalesce(F.sum(F.col("n") - F.col("headers")).over(before), F.lit(0)).alias("offset"),
    )
    numbered = text.join(F.broadcast(offsets), ["path", "block"]).withColumn(
        "split_line", F.col("pos") - F.col("first") + 1 - F.col("headers")
    )
    headers = numbered.where("split_line = 0").groupBy("file_name").agg(F.min_by("value", "path").alias("header"))
    data = numbered.where("split_line > 0").withColumn("line_no", (F.col("offset") + F.col("split_line")).cast("long"))
    bound = data.join(F.broadcast(headers), "file_name")
    names = F.split("header", ",")
    cells = F.split("value", ",", -1)
    lines = bound.select(
        "file_name",
        "line_no",
        *[
            F.when(
                F.array_position(names, c) > 0, F.get(cells, (F.array_position(names, c) - 1).cast("int"))
            ).alias(c)
            for c in SNAPSHOT_COLUMNS
        ],
    )
    files = landing_files(spark, folder).join(headers, "file_name", "left").select(
        "file_name", "modified_at", F.coalesce("header", F.lit("")).alias("header"), "size_bytes"
    )
    return files, lines

"""Landed CSV snapshot files: header checks, typed lines, validation.

A snapshot arrives as a file listing (name, modification time, header) and
its data lines with every cell as text, already bound to column names by the
header. Parsing is strict and JVM-side: a time must read as
'YYYY-MM-DD HH:MM:SS' with an optional fraction and a space or 'T' between;
cells '', 'NA' and 'NaN' are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import null_token_to_null, parse_snapshot_number, parse_snapshot_time
from marketlens.schemas import OPTIONAL_SNAPSHOT_COLUMNS, REQUIRED_SNAPSHOT_COLUMNS

KNOWN_COLUMNS = REQUIRED_SNAPSHOT_COLUMNS + OPTIONAL_SNAPSHOT_COLUMNS


def header_checks(files: DataFrame) -> DataFrame:
    """Per file: its header names, missing required and unknown columns."""
    names = F.split(F.col("header"), ",")
    required = F.array(*[F.lit(c) for c in REQUIRED_SNAPSHOT_COLUMNS])
    return files.select(
        "file_name",
        "modified_at",
        F.array_join(F.filter(required, lambda c: ~F.array_contains(names, c)), ",").alias(
            "missing_columns"
        ),
        F.array_join(F.filter(names, lambda c: ~c.isin(KNOWN_COLUMNS)), ",").alias(
            "unknown_columns"
        ),
        F.array_contains(names, "market_cap").alias("has_market_cap"),
    )


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); repeated copies of a line collapse."""
    return lines.dropDuplicates(["file_name", "line_no"])


def typed_lines(lines: DataFrame, checks: DataFrame) -> DataFrame:
    """Lines with parsed values and per-line validity flags.

    ``market_cap`` falls back to price x volume x 0.001 when the file has no
    market_cap column; an empty cell in a file that has one stays NULL.
    """
    joined = lines.join(checks.select("file_name", "has_market_cap"), "file_name", "left")
    price = parse_snapshot_number("price")
    volume = parse_snapshot_number("volume")
    ts = parse_snapshot_time("timestamp")
    extracted = parse_snapshot_time("extracted_at")
    symbol = null_token_to_null("symbol")
    return joined.select(
        "file_name",
        "line_no",
        F.col("symbol").alias("symbol_text"),
        F.col("timestamp").alias("timestamp_text"),
        symbol.alias("symbol"),
        ts.alias("timestamp"),
        price.alias("price"),
        volume.alias("volume"),
        F.when(F.col("has_market_cap"), parse_snapshot_number("market_cap"))
        .otherwise(price * volume * F.lit(0.001))
        .alias("market_cap"),
        extracted.alias("extracted_at"),
        (ts.isNotNull() & extracted.isNotNull()).alias("times_ok"),
        (symbol.isNotNull() & price.isNotNull()).alias("values_ok"),
    )


def line_problem() -> F.Column:
    """Why a typed line can't be loaded, or NULL."""
    return (
        F.when(F.col("timestamp").isNull(), F.lit("invalid_timestamp"))
        .when(F.col("extracted_at").isNull(), F.lit("invalid_extracted_at"))
        .when(F.col("symbol").isNull(), F.lit("missing_symbol"))
        .when(F.col("price").isNull(), F.lit("missing_price"))
    )


def validate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file with its problems and whether it can load."""
    checks = header_checks(files)
    typed = typed_lines(unique_lines(lines), checks)
    key = F.struct(F.col("symbol_text"), F.col("timestamp"))
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(~F.col("times_ok")).alias("bad_time_lines"),
        F.count_if(~F.col("values_ok")).alias("missing_value_lines"),
        F.count_if(F.col("times_ok")).alias("_timed"),
        F.count_distinct(F.when(F.col("times_ok"), key)).alias("_timed_keys"),
    )
    out = checks.join(per_file, "file_name", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "file_name",
        F.coalesce(F.col("data_lines").cast("long"), zero).alias("data_lines"),
        "missing_columns",
        "unknown_columns",
        F.coalesce(F.col("bad_time_lines").cast("long"), zero).alias("bad_time_lines"),
        F.coalesce(F.col("missing_value_lines").cast("long"), zero).alias("missing_value_lines"),
        F.coalesce((F.col("_timed") - F.col("_timed_keys")).cast("long"), zero).alias(
            "duplicate_lines"
        ),
        (
            (F.col("missing_columns") == "")
            & (F.col("unknown_columns") == "")
            & (F.coalesce(F.col("bad_time_lines"), zero) == 0)
            & (F.coalesce(F.col("missing_value_lines"), zero) == 0)
        ).alias("loadable"),
    )


def duplicate_count(lines: DataFrame) -> DataFrame:
    """Per file with lines: lines before and after keep-first de-duplication.

    The key is the symbol text as written and the timestamp read as a time,
    or its text when it doesn't read; NULL timestamps share one key.
    """
    typed = unique_lines(lines).select(
        "file_name",
        F.struct(
            F.col("symbol"),
            parse_snapshot_time("timestamp").alias("t"),
            F.when(parse_snapshot_time("timestamp").isNull(), F.col("timestamp")).alias("text"),
        ).alias("key"),
    )
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows_before"),
        F.count_distinct("key").cast("long").alias("rows_after"),
    )
    return per_file.withColumn("duplicates_removed", F.col("rows_before") - F.col("rows_after"))


def keep_first_lines(typed: DataFrame) -> DataFrame:
    """Per file and (symbol text, timestamp), the line with the least line_no.

    A grouped ``min_by`` rather than a window, so repeated keys combine before
    the shuffle.
    """
    cols = ["line_no", "symbol", "timestamp", "price", "volume", "market_cap", "extracted_at"]
    first = typed.groupBy("file_name", "symbol_text", "timestamp").agg(
        F.min_by(F.struct(*cols), F.col("line_no")).alias("l")
    )
    return first.select("file_name", *[F.col(f"l.{c}").alias(c) for c in cols])


def scan_lines(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed rows of every readable file, plus quarantined lines and skipped files.

    Returns ``(rows, quarantine, skipped)``. A file is skipped whole when its
    header lacks a required column or has an unknown one; a line is
    quarantined when a time is invalid or symbol, timestamp, price or
    extracted_at is missing. Nothing is de-duplicated.
    """
    checks = header_checks(files)
    readable = checks.where((F.col("missing_columns") == "") & (F.col("unknown_columns") == ""))
    skipped = checks.where(
        (F.col("missing_columns") != "") | (F.col("unknown_columns") != "")
    ).select("file_name", "missing_columns", "unknown_columns")
    typed = typed_lines(unique_lines(lines).join(readable.select("file_name"), "file_name", "left_semi"), checks)
    problem = line_problem()
    rows = typed.where(problem.isNull()).select(
        "file_name", "line_no", "symbol", "timestamp", "price", "volume", "market_cap", "extracted_at"
    )
    quarantine = typed.where(problem.isNotNull()).select(
        "file_name", "line_no", problem.alias("reason")
    )
    return rows, quarantine, skipped


def price_revisions(lines: DataFrame) -> DataFrame:
    """Points that different files report with different prices.

    Symbols are trimmed and upper-cased, times parsed; lines without a time
    or price are skipped; each file keeps its first line per key.
    """
    typed = unique_lines(lines).select(
        "file_name",
        "line_no",
        F.upper(F.trim("symbol")).alias("symbol"),
        parse_snapshot_time("timestamp").alias("timestamp"),
        parse_snapshot_number("price").alias("price"),
    ).where(F.col("timestamp").isNotNull() & F.col("price").isNotNull())
    per_file = typed.groupBy("symbol", "timestamp", "file_name").agg(
        F.min_by("price", "line_no").alias("price")
    )
    return (
        per_file.groupBy("symbol", "timestamp")
        .agg(
            F.count(F.lit(1)).cast("long").alias("files"),
            F.count_distinct("price").cast("long").alias("distinct_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where((F.col("files") >= 2) & (F.col("distinct_prices") >= 2))
    )


def latest_file(files: DataFrame) -> DataFrame:
    """The file modified last (ties: greatest name); no row when there are none."""
    best = files.agg(
        F.max_by(F.struct("file_name", "modified_at"), F.struct("modified_at", "file_name")).alias("f")
    )
    return best.where(F.col("f").isNotNull()).select("f.file_name", "f.modified_at")

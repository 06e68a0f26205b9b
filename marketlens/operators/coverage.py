"""How complete the loaded price history is: missing dates, and what quotes knew of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import normalize_symbol, quality_flag, seconds_between
from marketlens.operators.series import greatest_until


def missing_ranges(staged: DataFrame, coin_map: DataFrame) -> DataFrame:
    """Per coin, the unbroken runs of dates without a staged price.

    Dates run from the first to the last staged one. Each symbol's dates, with one
    before and one after them all, are compared with their predecessors: a step of
    more than a day is a run. Coins without prices have only those two dates, so
    their run is the whole span.
    """
    span = staged.agg(F.to_date(F.min("price_timestamp")).alias("first"), F.to_date(F.max("price_timestamp")).alias("last")).first()
    edges = F.array(F.date_sub(F.lit(span.first), 1), F.date_add(F.lit(span.last), 1))
    tickers = coin_map.select("symbol").distinct()
    days = (
        staged.select("symbol", F.to_date("price_timestamp").alias("day"))
        .join(tickers, "symbol", "left_semi")
        .distinct()
        .unionByName(tickers.where(F.lit(span.first is not None)).select("symbol", F.explode(edges).alias("day")))
    )
    # a symbol has at most one row per date here
    before = F.lag("day").over(Window.partitionBy("symbol").orderBy("day"))
    runs = days.withColumn("_before", before).where(F.date_diff("day", "_before") > 1).select(
        "symbol",
        F.date_add("_before", 1).alias("first_missing"),
        F.date_sub("day", 1).alias("last_missing"),
        (F.date_diff("day", "_before") - 1).cast("long").alias("missing_days"),
    )
    return coin_map.select("coin_id", "symbol").join(runs, "symbol").select(
        "coin_id", "symbol", "first_missing", "last_missing", "missing_days"
    )


def recovered_prices(missing: DataFrame, extracted: DataFrame, scanned: DataFrame) -> DataFrame:
    """Prices on missing dates that some landed response or snapshot file already holds.

    ``missing`` has the ranges of :func:`missing_ranges`, ``extracted`` rows of price-history
    responses, ``scanned`` typed snapshot lines. All valid points of a missing date are
    taken, each from the candidate extracted last; of equal ones a response goes before a
    file, and the earlier row before the later.
    """
    days = missing.select("symbol", F.explode(F.sequence("first_missing", "last_missing")).alias("day")).distinct()
    values = ["timestamp", "price", "volume", "market_cap", "extracted_at"]
    symbol = normalize_symbol("symbol").alias("symbol")
    responses = extracted.select(
        symbol, *values, F.lit("response").alias("source"), F.struct("response_id", "point_index").alias("_row"))
    lines = scanned.select(symbol, *values, F.lit("file").alias("source"), F.struct("file_name", "line_no").alias("_line"))
    valid = F.col("price").isNotNull() & (quality_flag("price", "volume") == "valid")
    candidates = (
        responses.unionByName(lines, allowMissingColumns=True)
        .where(valid)
        .withColumn("day", F.to_date("timestamp"))
        .join(days, ["symbol", "day"], "left_semi")
    )
    age = F.timestamp_diff("MICROSECOND", F.col("extracted_at"), F.lit("1970-01-01").cast("timestamp_ntz"))
    best = F.min_by(F.struct(*values[1:], "source"), F.struct(age, F.col("source") == "file", "_row", "_line"))
    return candidates.groupBy("symbol", "timestamp").agg(best.alias("best")).select("symbol", "timestamp", "best.*")


def quote_staleness(quotes: DataFrame, staged: DataFrame) -> DataFrame:
    """Per quote, the newest staged point that had been loaded when the quote was fetched.

    Points count by the time they were loaded, whatever their own time. All points
    of one load shrink to the newest before they are lined up with the quotes.
    ``staged`` must carry ``loaded_at``; rows without it never count.
    """
    loads = staged.where(F.col("loaded_at").isNotNull())
    newest = loads.groupBy("symbol", "loaded_at").agg(F.max("price_timestamp").alias("newest_point"))
    matched = greatest_until(
        quotes.select("quote_id", "coin_id", "symbol", "fetched_at"), newest, "symbol", "fetched_at", "loaded_at",
        "newest_point",
    )
    return matched.withColumn("ahead_seconds", seconds_between("fetched_at", "newest_point"))

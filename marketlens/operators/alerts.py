"""Alerts on quotes whose price has moved far from that of the coin's last alert."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.series import ordered_slices
from marketlens.session import cut_lineage

# Ship this module's task code by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLACE = ["fetched_at", "quote_id"]
ALERTS = (
    "quote_id long, coin_id string, symbol string, fetched_at timestamp_ntz, price_usd double, "
    "base_price double, change_pct double"
)


def _change_pct(price: float, base: float) -> float:
    return (price / base - 1) * 100


def _alerts_of_slice(quotes: pd.DataFrame, threshold_pct: float) -> pd.DataFrame:
    """Alerts within one slice of a coin's quotes, whose ``start`` is the base price before it."""
    quotes = quotes.sort_values(PLACE, ignore_index=True)
    base, hits, bases = quotes["start"].iloc[0], [], []
    for at, price in enumerate(quotes["price_usd"].tolist()):
        if abs(_change_pct(price, base)) > threshold_pct:
            hits.append(at)
            bases.append(base)
            base = price
    found = quotes.iloc[hits].assign(base_price=pd.Series(bases, index=hits, dtype="float64"))
    return found.assign(change_pct=_change_pct(found["price_usd"], found["base_price"]))


def _follow_slices(slices: pd.DataFrame, threshold_pct: float) -> pd.DataFrame:
    """Correct the base prices before a coin's slices, given what each slice made of its own."""
    slices = slices.sort_values("_slice", ignore_index=True)
    base, starts = slices["start"].iloc[0], []
    for row in slices.itertuples():
        starts.append(base)
        quiet = _change_pct(row.high, base) <= threshold_pct and _change_pct(row.low, base) >= -threshold_pct
        if not quiet and not pd.isna(row.end):
            base = row.end
    return slices.assign(moved=slices["start"] != starts, start=starts)


def price_alerts(quotes: DataFrame, threshold_pct: float = 5.0) -> DataFrame:
    """Quotes priced more than ``threshold_pct`` percent above or below their coin's base price.

    The base is the price of the coin's last alert. ``quotes`` carry the one from before
    them as ``base``; where it is NULL, the coin's first quote sets it. Prices must be
    above 0.

    Every alert depends on the one before, but a coin's quotes are still worked on in
    slices of bounded size: all slices start from a guessed base, and those whose guess
    proves wrong are followed again. Few rounds are needed, since a slice mostly ends
    at the same alert whatever base it started from.
    """
    part = ["coin_id", "_slice"]
    rows = ordered_slices(quotes, ["coin_id"], PLACE)
    slices = rows.groupBy(*part).agg(
        F.min("price_usd").alias("low"),
        F.max("price_usd").alias("high"),
        F.min_by(F.struct("price_usd", "base"), F.struct(*PLACE)).alias("_first"),
    )
    earliest = slices.groupBy("coin_id").agg(F.min("_slice").alias("_earliest"))
    known = F.when(F.col("_slice") == F.col("_earliest"), F.col("_first.base"))
    starts = cut_lineage(
        slices.join(earliest, "coin_id").select(*part, "low", "high", F.coalesce(known, "_first.price_usd").alias("start"))
    )
    schema = f"{ALERTS}, _slice int"
    columns = [name.split()[0] for name in schema.split(", ")]
    while True:
        found = cut_lineage(
            rows.join(starts.select(*part, "start"), part)
            .groupBy(*part)
            .applyInPandas(lambda quotes: _alerts_of_slice(quotes, threshold_pct)[columns], schema)
        )
        ends = found.groupBy(*part).agg(F.max_by("price_usd", F.struct(*PLACE)).alias("end"))
        followed = cut_lineage(
            starts.drop("moved").join(ends, part, "left").groupBy("coin_id").applyInPandas(
                lambda slices: _follow_slices(slices, threshold_pct)[[*part, "low", "high", "start", "moved"]],
                "coin_id string, _slice int, low double, high double, start double, moved boolean",
            )
        )
        if followed.where("moved").isEmpty():
            return found.drop("_slice")
        starts = followed

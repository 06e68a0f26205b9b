"""Order helpers, cut into many slices, against plain windows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.series import (
    ordered_slices,
    with_max_before,
    with_position,
    with_previous,
    with_running_total,
)


def _frame(spark, n=3000):
    # made-up keyed series: three keys, ids shuffled against the value order
    return spark.range(n).select(
        (F.col("id") % 3).cast("string").alias("k"),
        ((F.col("id") * 7919) % n).alias("o"),
        ((F.col("id") * 31) % 101).cast("double").alias("v"),
    )


def test_position_range_partitioned(spark):
    df = _frame(spark).repartition(5)
    got = with_position(df, [F.col("o").desc()]).select("o", "position").toPandas()
    got = got.sort_values("position")
    assert list(got.position) == list(range(1, len(got) + 1))
    assert list(got.o) == sorted(got.o, reverse=True)


def test_sliced_helpers_equal_plain(spark):
    # rows without a key are a series of their own
    df = _frame(spark).withColumn("k", F.when(F.col("k") != "1", F.col("k")))
    w = Window.partitionBy("k").orderBy("o")
    plain = df.select(
        "*",
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("most"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.lag("v").over(w).alias("prev_v"),
        F.lag(F.lit(True), 1, False).over(w).alias("has_prev"),
    ).orderBy("o").toPandas()
    for sliced in (
        with_max_before(df, "v", ["k"], "o", "most", slices=16),
        with_running_total(df, "v", ["k"], ["o"], "total", slices=16),
        with_previous(df, ["v"], ["k"], ["o"], slices=16),
    ):
        got = sliced.orderBy("o").toPandas()
        for column in got.columns:
            assert got[column].fillna(-1).tolist() == plain[column].fillna(-1).tolist()


def test_one_dominant_key_is_split(spark):
    # made-up series: one key holds nine tenths of the rows, most within a short burst
    df = spark.range(20_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(-1).cast("string").alias("k"),
        F.when(F.col("id") < 100, F.col("id") * 1_000_000).otherwise(F.col("id")).alias("o"),
    )
    rows = ordered_slices(df, ["k"], ["o"], slices=20).toPandas()
    assert rows.groupby("_slice").size().max() < 2 * len(rows) / 20
    assert all(group["_slice"].is_monotonic_increasing for _, group in rows.sort_values("o").groupby("k"))

"""Order-dependent helpers that never put a whole series in one task.

A plain ``Window.partitionBy(symbol)`` sends every row of a symbol to one
task; with a hot symbol that task holds a large share of the data. These
helpers cut the ordered rows into slices of about equal size, work within
(key, slice), and carry what crosses a slice boundary through one small
summary row per slice. A short series is simply one slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import join_null_safe
from marketlens.session import cut_lineage


def ordered_slices(
    df: DataFrame, keys: list[str], order: list[str], slices: int | None = None, name: str = "_slice"
) -> DataFrame:
    """Add a slice number that never decreases along ``order`` within ``keys``.

    Slices are the partitions of a range partitioning by key and order, so they
    hold about equally many rows however the keys are spread; only rows equal
    in all of these columns stay together. Their number is the session's
    number of shuffle partitions, less where adaptive execution merges small
    ones, or ``slices``. The result is materialised, as the cuts are sampled.
    """
    columns = [*keys, *order]
    ranged = df.repartitionByRange(slices, *columns) if slices else df.repartitionByRange(*columns)
    return cut_lineage(ranged.withColumn(name, F.spark_partition_id()))


def with_previous(
    df: DataFrame,
    columns: list[str],
    keys: list[str],
    order: list[str],
    prefix: str = "prev_",
    slices: int | None = None,
) -> DataFrame:
    """Add each row's predecessor values (``prev_<col>``) and ``has_prev``.

    The predecessor is the row just before in ``order`` among rows with the
    same ``keys``.
    """
    sliced = ordered_slices(df, keys, order, slices)
    part = [*keys, "_slice"]
    w = Window.partitionBy(*part).orderBy(*order)
    inner = sliced.select(
        "*",
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in columns],
        (F.row_number().over(w) == 1).alias("_slice_first"),
    )
    last = sliced.groupBy(*part).agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("_last")
    )
    wb = Window.partitionBy(*keys).orderBy("_slice") if keys else Window.orderBy("_slice")
    carry = last.select(*part, F.lag("_last").over(wb).alias("_carry"))
    joined = join_null_safe(inner, carry, part, "left")
    first = F.col("_slice_first")
    return joined.select(
        *df.columns,
        *[
            F.when(first, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}")
            for c in columns
        ],
        F.when(first, F.col("_carry").isNotNull()).otherwise(F.lit(True)).alias("has_prev"),
    )


def with_max_before(
    df: DataFrame, value_col: str, keys: list[str], order_col: str, out_col: str, slices: int | None = None
) -> DataFrame:
    """Add the greatest ``value_col`` over earlier rows (by ``order_col``) with the same keys.

    NULL for a key's first row. ``order_col`` must be unique within a key.
    """
    sliced = ordered_slices(df, keys, [order_col], slices)
    part = [*keys, "_slice"]
    w = Window.partitionBy(*part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = sliced.select("*", F.max(value_col).over(w).alias("_within"))
    per_slice = sliced.groupBy(*part).agg(F.max(value_col).alias("_slice_max"))
    wb = Window.partitionBy(*keys).orderBy("_slice") if keys else Window.orderBy("_slice")
    carry = per_slice.select(
        *part, F.max("_slice_max").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    joined = join_null_safe(inner, carry, part, "left")
    return joined.select(*df.columns, F.greatest("_carry", "_within").alias(out_col))


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in a total ``order`` without one-task sorting.

    Rows are range-partitioned and sorted within partitions; a row's number is
    the count of rows in earlier partitions plus its place in its own. The
    per-partition counts are one row per partition, so broadcasting them is
    bounded by the partition count.
    """
    # Computed once into the checkpoint folder: the sampling of the ranges and
    # the partitioning then read the same rows instead of re-running the input plan.
    df = cut_lineage(df)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    # Materialise once in the shared checkpoint folder so the counts and the
    # numbering read the very same partitions.
    ranged = cut_lineage(ranged.withColumn("_part", F.shiftright("_mono", 33)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        (F.col("_offset") + (F.col("_mono") - F.shiftleft("_part", 33)) + 1).alias(name),
    )
    return numbered


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_tiebreak: str,
    carry: list[str],
    slices: int | None = None,
) -> DataFrame:
    """As-of join: each left row gets the latest right row with the same key at or before its time.

    The latest right row is the greatest (``right_time``, ``right_tiebreak``)
    with ``right_time <= left_time``; its ``carry`` columns are added with an
    ``asof_`` prefix (NULL when there is none). Both sides are merged into one
    time-ordered stream per (key, slice); a left row that finds no right
    row earlier in its own slice takes the last right row of the nearest
    earlier slice holding one, from one summary row per slice. No key's whole
    history is held by one task, and no pairs are formed.
    """
    payload = F.struct(*[F.col(c) for c in carry])
    payload_type = right.select(payload.alias("p")).schema["p"].dataType
    row = F.struct(*[F.col(c) for c in left.columns])
    row_type = left.select(row.alias("r")).schema["r"].dataType
    rights = right.select(
        F.col(key).alias("_key"),
        F.col(right_time).alias("_t"),
        F.lit(0).alias("_side"),
        F.col(right_tiebreak).cast("long").alias("_tb"),
        payload.alias("_payload"),
        F.lit(None).cast(row_type).alias("_left"),
    )
    lefts = left.select(
        F.col(key).alias("_key"),
        F.col(left_time).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast("long").alias("_tb"),
        F.lit(None).cast(payload_type).alias("_payload"),
        row.alias("_left"),
    )
    merged = ordered_slices(rights.unionByName(lefts), ["_key"], ["_t", "_side", "_tb"], slices)
    part = ["_key", "_slice"]
    w = (
        Window.partitionBy(*part)
        .orderBy("_t", "_side", "_tb")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within = merged.select(
        *part,
        "_side",
        "_left",
        F.last("_payload", ignorenulls=True).over(w).alias("_in"),
    ).where(F.col("_side") == 1)
    per_slice = merged.groupBy(*part).agg(
        F.max_by(
            "_payload", F.when(F.col("_side") == 0, F.struct("_t", "_tb"))
        ).alias("_slice_last")
    )
    wb = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select(
        *part, F.last("_slice_last", ignorenulls=True).over(wb).alias("_before")
    )
    matched = join_null_safe(within, carried, part, "left").select(
        "_left", F.coalesce("_in", "_before").alias("_match")
    )
    return matched.select(
        *[F.col("_left")[c].alias(c) for c in left.columns],
        *[F.col("_match")[c].alias(f"asof_{c}") for c in carry],
    )


def greatest_until(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, value: str, slices: int | None = None
) -> DataFrame:
    """Add the greatest ``value`` of all right rows with the same key up to each left row's time.

    Both sides are merged in order of time. Within a slice the greatest value so far is a
    running maximum; earlier slices add theirs from one summary row per slice.
    """
    row = F.struct(*[F.col(c) for c in left.columns])
    lefts = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_t"), F.lit(1).alias("_side"), row.alias("_left"))
    rights = right.select(F.col(key).alias("_key"), F.col(right_time).alias("_t"), F.lit(0).alias("_side"), value)
    merged = ordered_slices(
        rights.unionByName(lefts, allowMissingColumns=True), ["_key"], ["_t", "_side"], slices
    )
    part, upto = ["_key", "_slice"], Window.unboundedPreceding
    within = F.max(value).over(Window.partitionBy(*part).orderBy("_t", "_side").rowsBetween(upto, 0))
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(upto, -1)
    carried = merged.groupBy(*part).agg(F.max(value).alias("_greatest")).select(
        *part, F.max("_greatest").over(before).alias("_carried")
    )
    found = merged.withColumn("_within", within).where(F.col("_side") == 1)
    return join_null_safe(found, carried, part, "left").select(
        *[F.col("_left")[c].alias(c) for c in left.columns], F.greatest("_within", "_carried").alias(value)
    )


def with_running_total(
    df: DataFrame, value_col: str, keys: list[str], order: list[str], out_col: str, slices: int | None = None
) -> DataFrame:
    """Add the sum of ``value_col`` over this row and all earlier ones with the same keys.

    ``order`` must be a total order within a key. Slices add the totals of
    earlier slices, taken from one summary row per slice.
    """
    upto = Window.unboundedPreceding
    sliced = ordered_slices(df, keys, order, slices)
    part = [*keys, "_slice"]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(upto, 0)
    inner = sliced.select("*", F.sum(value_col).over(w).alias("_within"))
    per_slice = sliced.groupBy(*part).agg(F.sum(value_col).alias("_slice_sum"))
    wb = Window.partitionBy(*keys).orderBy("_slice") if keys else Window.orderBy("_slice")
    carry = per_slice.select(
        *part, F.sum("_slice_sum").over(wb.rowsBetween(upto, -1)).alias("_carry")
    )
    joined = join_null_safe(inner, carry, part, "left")
    return joined.select(
        *df.columns, (F.coalesce("_carry", F.lit(0)) + F.col("_within")).alias(out_col)
    )

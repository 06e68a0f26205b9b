"""Keep the returns table current as staged rows arrive in batches.

A new point changes its own row and every later row of its symbol (running
peak, trailing windows), never an earlier one. So each batch recomputes, per
symbol it touches, only the time slices from the earliest new point on, using
the sliced returns model with the stored history as context.

Storage is versioned by batch so every step is idempotent:

* ``staging/batch=N`` holds the staged rows of batch N;
* ``returns/batch=N/bucket=S`` holds the full content of slice S as rewritten
  by batch N. A slice's current content is its folder with the greatest N.

Re-running batch N overwrites exactly the folders batch N owns, so a retry
or a restart after a stop neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.fs import committed, list_dirs
from marketlens.operators.returns import compute_returns, slice_of
from marketlens.operators.series import with_position
from marketlens.params import DEFAULT_BUCKET_DAYS, DEFAULT_RETURN_PARAMS, ReturnParams
from marketlens.schemas import RETURNS_COLUMNS, STAGED_PRICES
from marketlens.session import cut_lineage

STAGING_COLUMNS = [f.name for f in STAGED_PRICES.fields]


class IncrementalReturns:
    """A returns table under ``root`` updated one batch of staged rows at a time."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        params: ReturnParams = DEFAULT_RETURN_PARAMS,
        bucket_days: int = DEFAULT_BUCKET_DAYS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.params = params
        self.bucket_days = bucket_days

    @property
    def staging_path(self) -> str:
        return f"{self.root}/staging"

    @property
    def returns_path(self) -> str:
        return f"{self.root}/returns"

    def _staging_up_to(self, batch_id: int) -> DataFrame:
        return (
            self.spark.read.parquet(self.staging_path)
            .where(F.col("batch") <= batch_id)
            .select(*STAGING_COLUMNS)
        )

    @property
    def base_path(self) -> str:
        return f"{self.root}/base"

    def _newest_base(self, before: int | None = None) -> int | None:
        """Batch up to which the newest finished compaction reaches."""
        marks = [
            int(name.split("=", 1)[1])
            for name in list_dirs(self.spark, self.base_path)
            if name.startswith("upto=") and committed(self.spark, f"{self.base_path}/{name}")
        ]
        marks = [m for m in marks if before is None or m < before]
        return max(marks) if marks else None

    def _slice_versions(self, before: int | None = None) -> list[tuple[int, str]]:
        """(bucket, folder) of each slice's newest version, from folder listings.

        Slices come from the newest finished compaction, overridden by later
        finished batches (before ``before`` when given). Listing reads
        directory entries, one per slice version, never the rows.
        """
        done = self.finished_batches()
        base = self._newest_base(before)
        newest: dict[int, tuple[int, str]] = {}
        if base is not None:
            folder = f"{self.base_path}/upto={base}"
            for sname in list_dirs(self.spark, folder):
                if sname.startswith("bucket="):
                    newest[int(sname.split("=", 1)[1])] = (base, f"{folder}/{sname}")
        for name in list_dirs(self.spark, self.returns_path):
            if not name.startswith("batch="):
                continue
            batch = int(name.split("=", 1)[1])
            if batch not in done or (before is not None and batch >= before):
                continue
            if base is not None and batch <= base:
                continue
            for sname in list_dirs(self.spark, f"{self.returns_path}/{name}"):
                if sname.startswith("bucket="):
                    bucket = int(sname.split("=", 1)[1])
                    if batch > newest.get(bucket, (-1, ""))[0]:
                        newest[bucket] = (batch, f"{self.returns_path}/{name}/{sname}")
        return sorted((bucket, path) for bucket, (_, path) in newest.items())

    def _read_versions(self, versions: list[tuple[int, str]]) -> DataFrame | None:
        if not versions:
            return None
        frames = []
        for base in (self.base_path, self.returns_path):
            paths = [p for _, p in versions if p.startswith(base + "/")]
            if paths:
                frames.append(
                    self.spark.read.option("basePath", f"{paths[0].rsplit('/', 2)[0]}")
                    .parquet(*paths)
                    .select(*RETURNS_COLUMNS, "bucket")
                )
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def compact(self) -> None:
        """Write every current slice into one new base version.

        Later reads start from it and skip the batch folders it covers, so
        reading stays proportional to the slices, not to the batches seen.
        Older folders stay in place for the operator to remove.
        """
        done = self.finished_batches()
        if not done:
            return
        upto = max(done)
        current = self._read_versions(self._slice_versions(before=upto + 1))
        if current is None:
            return
        current.write.mode("errorifexists").partitionBy("bucket").parquet(
            f"{self.base_path}/upto={upto}"
        )

    def apply(self, staged_batch: DataFrame, batch_id: int) -> None:
        """Fold one batch of staged rows into the returns table."""
        staged_batch.select(*STAGING_COLUMNS).write.mode("overwrite").parquet(
            f"{self.staging_path}/batch={batch_id}"
        )
        arrived = self.spark.read.parquet(f"{self.staging_path}/batch={batch_id}")
        affected = cut_lineage(
            arrived.groupBy("symbol").agg(
                F.min(slice_of("price_timestamp", self.bucket_days)).alias("from_bucket")
            )
        )
        if affected.isEmpty():
            self._mark_done(batch_id)
            return
        fresh = compute_returns(
            self._staging_up_to(batch_id),
            params=self.params,
            bucket_days=self.bucket_days,
            only=affected,
        ).select(*RETURNS_COLUMNS, "bucket")
        folder = f"{self.returns_path}/batch={batch_id}"
        fresh.write.mode("overwrite").partitionBy("bucket").parquet(folder)
        touched = {int(name.split("=", 1)[1]) for name in list_dirs(self.spark, folder) if name.startswith("bucket=")}
        previous = self._read_versions([v for v in self._slice_versions(before=batch_id) if v[0] in touched])
        if previous is not None:
            # rows of touched slices that this batch does not recompute
            carried = (
                previous.join(F.broadcast(affected), "symbol", "left")
                .where(F.col("from_bucket").isNull() | (F.col("bucket") < F.col("from_bucket")))
                .select(*RETURNS_COLUMNS, "bucket")
            )
            carried.write.mode("append").partitionBy("bucket").parquet(folder)
        self._mark_done(batch_id)

    def _mark_done(self, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], "done int").coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/progress/batch={batch_id}"
        )

    def current(self) -> DataFrame:
        """The returns table now: every slice at its latest finished version."""
        stored = self._read_versions(self._slice_versions())
        if stored is None:
            return self.spark.createDataFrame([], _returns_schema())
        return stored.select(*RETURNS_COLUMNS)

    def finished_batches(self) -> set[int]:
        """Batches that were folded in completely (their progress marker was written)."""
        progress = f"{self.root}/progress"
        return {
            int(name.split("=", 1)[1])
            for name in list_dirs(self.spark, progress)
            if name.startswith("batch=") and committed(self.spark, f"{progress}/{name}")
        }


def split_by_id_rank(raw: DataFrame, parts: int = 10) -> DataFrame:
    """Add ``part`` 1..parts: the tenth (for parts=10) of the row's ascending id rank.

    Only the ids are ranked, by range-partitioned counting; each part's last id
    then tells the parts of the rows. Rows that share an id share a part, and
    rows without one are in the first.
    """
    ranked = with_position(raw.select("id"), [F.col("id").asc()], "_rank")
    part = (F.floor((F.col("_rank") - 1) * parts / F.lit(max(raw.count(), 1))) + 1).cast("int")
    # one row per part
    lasts = ranked.groupBy(part.alias("part")).agg(F.max("id").alias("last")).orderBy("part").collect()
    found = [F.when(F.col("id") <= row.last, F.lit(row.part)) for row in lasts if row.last is not None]
    return raw.withColumn("part", F.coalesce(*found, F.lit(1)))


def _returns_schema():
    strings = {"symbol", "trend_signal", "risk_category", "market_regime"}
    fields = []
    for c in RETURNS_COLUMNS:
        if c == "id":
            fields.append(T.StructField(c, T.LongType()))
        elif c == "price_timestamp":
            fields.append(T.StructField(c, T.TimestampNTZType()))
        elif c in strings:
            fields.append(T.StructField(c, T.StringType()))
        else:
            fields.append(T.StructField(c, T.DoubleType()))
    return T.StructType(fields)

"""Load jobs: snapshot files into the raw table, with audit rows.

``SnapshotLoader`` owns a raw table and its load log in a
:class:`~marketlens.plans.layers.LayerStore`. Validation runs before anything
is written, and a new raw version only becomes current after it is complete,
so a failed load leaves every table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import wall_time
from marketlens.operators.series import with_position
from marketlens.plans.layers import LayerStore
from marketlens.schemas import LOAD_LOG, RAW_PRICES
from marketlens.session import cut_lineage
from marketlens.sources import snapshots

RAW_COLUMNS = [f.name for f in RAW_PRICES.fields]


class SnapshotLoadError(RuntimeError):
    """A snapshot file failed validation; nothing was written."""


def utc_now_seconds() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _number_lines(kept: DataFrame, order: list[str], first_id: int, loaded_at: dt.datetime,
                  source_file=None) -> DataFrame:
    """Raw rows with ids ``first_id``, ``first_id + 1``, ... in ``order``.

    ``source_file`` (a column or name) records which file each row came from,
    so a load interrupted between writing rows and its audit row can be
    completed on restart instead of loaded twice.
    """
    numbered = with_position(kept, [F.col(c) for c in order], "_pos")
    if source_file is None:
        source_file = F.lit(None).cast("string")
    elif isinstance(source_file, str):
        source_file = F.lit(source_file)
    return numbered.select(
        (F.col("_pos") + F.lit(first_id - 1)).cast("long").alias("id"),
        "symbol",
        "timestamp",
        "price",
        "volume",
        "market_cap",
        "extracted_at",
        wall_time(loaded_at).alias("loaded_at"),
        source_file.alias("source_file"),
    )


class SnapshotLoader:
    """Loads snapshot files into ``raw`` and records each load in ``load_log``."""

    def __init__(self, store: LayerStore, data_source: str = "primary_api"):
        self.store = store
        self.spark: SparkSession = store.spark
        self.data_source = data_source

    # -- validation -------------------------------------------------------
    def check_file(self, files: DataFrame, lines: DataFrame, file_name: str, head=None) -> DataFrame:
        """Validate one file and return its typed lines; raise naming the cause.

        ``head`` may carry the file's header check when the caller already has it.
        """
        checks = snapshots.header_checks(files.where(F.col("file_name") == file_name))
        if head is None:
            head = checks.select("missing_columns", "unknown_columns").first()
        if head is None:
            raise SnapshotLoadError(f"{file_name}: no such snapshot file")
        if head.missing_columns:
            raise SnapshotLoadError(f"{file_name}: missing required columns {head.missing_columns}")
        if head.unknown_columns:
            raise SnapshotLoadError(f"{file_name}: unknown columns {head.unknown_columns}")
        typed = snapshots.typed_lines(
            snapshots.unique_lines(lines.where(F.col("file_name") == file_name)), checks
        )
        problems = typed.agg(
            F.count_if(~F.col("times_ok")).alias("bad_times"),
            F.count_if(~F.col("values_ok")).alias("missing_values"),
        ).first()
        if problems.bad_times:
            raise SnapshotLoadError(f"{file_name}: {problems.bad_times} lines with an invalid time")
        if problems.missing_values:
            raise SnapshotLoadError(
                f"{file_name}: {problems.missing_values} lines missing symbol or price"
            )
        return typed

    # -- audit ------------------------------------------------------------
    def _audit(self, rows: list[tuple[str, int, dt.datetime]]) -> None:
        next_id = self.max_id("load_log") + 1
        records = [
            (next_id + i, name, count, when, self.data_source)
            for i, (name, count, when) in enumerate(rows)
        ]
        # a handful of rows: one file, not one per default partition
        self.store.append("load_log", self.spark.createDataFrame(records, LOAD_LOG).coalesce(1))

    def max_id(self, table: str) -> int:
        if not self.store.exists(table):
            return 0
        value = self.store.read(table).agg(F.max("id")).first()[0]
        return int(value or 0)

    def loaded_files(self) -> set[str]:
        if not self.store.exists("load_log"):
            return set()
        return {r.filename for r in self.store.read("load_log").select("filename").distinct().collect()}

    # -- loads --------------------------------------------------------------
    def replace_with_latest(self, files: DataFrame, lines: DataFrame,
                            load_time: dt.datetime | None = None) -> DataFrame:
        """Validate the newest file, replace raw with its kept lines, audit it."""
        # newest file and its header check in one small job
        latest = snapshots.header_checks(files).agg(
            F.max_by(
                F.struct("file_name", "missing_columns", "unknown_columns"),
                F.struct("modified_at", "file_name"),
            ).alias("f")
        ).first().f
        if latest is None:
            raise SnapshotLoadError("no snapshot files to load")
        load_time = load_time or utc_now_seconds()
        typed = self.check_file(files, lines, latest.file_name, head=latest)
        kept = snapshots.keep_first_lines(typed)
        raw = self.store.write(
            "raw", _number_lines(kept, ["line_no"], 1, load_time, latest.file_name)
        )
        self._audit([(latest.file_name, raw.count(), load_time)])
        return self.raw()

    def replace_with_rows(self, rows: DataFrame, order: list[str], file_name: str,
                          load_time: dt.datetime | None = None) -> DataFrame:
        """Replace raw with already-typed rows taken as one file in ``order``."""
        load_time = load_time or utc_now_seconds()
        cols = ["symbol", "timestamp", "price", "volume", "market_cap", "extracted_at"]
        bad = rows.agg(
            F.count_if(
                F.col("symbol").isNull() | F.col("timestamp").isNull()
                | F.col("price").isNull() | F.col("extracted_at").isNull()
            )
        ).first()[0]
        if bad:
            raise SnapshotLoadError(f"{file_name}: {bad} rows missing a required value")
        extra = [c for c in order if c not in cols]
        first = rows.groupBy("symbol", "timestamp").agg(
            F.min_by(F.struct(*cols, *extra), F.struct(*order)).alias("r")
        ).select("r.*")
        raw = self.store.write("raw", _number_lines(first, order, 1, load_time, file_name))
        self._audit([(file_name, raw.count(), load_time)])
        return self.raw()

    def raw(self) -> DataFrame:
        """The current raw table with its public columns."""
        return self.store.read("raw").select(*RAW_COLUMNS)

    # -- batches ------------------------------------------------------------
    def _reject_all(self, rows: list[tuple[str, str, dt.datetime]]) -> None:
        if not rows:
            return
        frame = self.spark.createDataFrame(
            rows, "file_name string, reason string, rejected_at timestamp_ntz"
        ).coalesce(1)
        self.store.append("rejected_files", frame)

    def rejected_files(self) -> set[str]:
        if not self.store.exists("rejected_files"):
            return set()
        return {r.file_name for r in self.store.read("rejected_files").select("file_name").collect()}

    def _visiting_order(self, files: DataFrame) -> list[str]:
        """File names by modification time, then name (one row per file)."""
        listing = files.select("file_name", "modified_at").orderBy("modified_at", "file_name")
        return [r.file_name for r in listing.collect()]

    def _finish_interrupted(self, done: set[str], batch_time: dt.datetime) -> set[str]:
        """Audit files whose rows reached raw but whose audit row did not."""
        if not self.store.exists("raw"):
            return done
        stored = self.store.read("raw").groupBy("source_file").count().collect()
        missing = [(r.source_file, r["count"], batch_time) for r in stored
                   if r.source_file is not None and r.source_file not in done]
        if missing:
            self._audit(missing)
        return done | {m[0] for m in missing}

    def append_batches(self, files: DataFrame, lines: DataFrame,
                       batch_time: dt.datetime | None = None) -> DataFrame:
        """Append files in visiting order, rejecting a whole file that fails
        validation or repeats a stored (symbol, timestamp).

        All pending files are validated and typed in one pass; which of them
        repeat each other's keys is settled between their keys alone. Files
        already audited or rejected are skipped, so a stopped run resumes
        where it left off.
        """
        batch_time = batch_time or utc_now_seconds()
        visits, accepted = self._judge_pending(files, lines, batch_time)
        if accepted:
            kept = cut_lineage(self._kept_lines(files, lines, visits, accepted))
            keys = kept.select("visit", "symbol", "timestamp").distinct()
            if self.store.exists("raw"):
                stored = self.store.read("raw").select("symbol", "timestamp", F.lit(-1).alias("visit"))
                keys = keys.unionByName(stored)
            repeating = _repeating_visits(keys)
            names = {r.visit: r.file_name for r in visits.collect()}
            self._reject_all([
                (names[v], f"{names[v]}: repeats a stored (symbol, timestamp)", batch_time) for v in sorted(repeating)
            ])
            fresh = [name for visit, name in names.items() if name in accepted and visit not in repeating]
            self._append_rows(kept.where(F.col("file_name").isin(fresh)), fresh, batch_time)
        return self._raw_or_empty()

    def merge_batches(self, files: DataFrame, lines: DataFrame,
                      batch_time: dt.datetime | None = None) -> DataFrame:
        """Merge pending files in visiting order, inserting only keys not yet stored.

        All pending files are merged in one pass: each new (symbol text,
        timestamp) takes the values of its first occurrence by (visit, line),
        and ids continue in that order. Invalid files are recorded and
        skipped whole; each accepted file gets an audit row with the rows it
        inserted. Stored rows never change.
        """
        batch_time = batch_time or utc_now_seconds()
        visits, accepted = self._judge_pending(files, lines, batch_time)
        if accepted:
            cols = ["symbol", "timestamp", "price", "volume", "market_cap", "extracted_at", "file_name", "visit", "line_no"]
            first = self._kept_lines(files, lines, visits, accepted).groupBy("symbol", "timestamp").agg(
                F.min_by(F.struct(*cols), F.struct("visit", "line_no")).alias("r")
            ).select("r.*")
            if self.store.exists("raw"):
                stored = self.store.read("raw").select("symbol", "timestamp")
                first = first.join(stored, ["symbol", "timestamp"], "left_anti")
            self._append_rows(first, accepted, batch_time)
        return self._raw_or_empty()

    def _judge_pending(self, files: DataFrame, lines: DataFrame,
                       batch_time: dt.datetime) -> tuple[DataFrame | None, list[str]]:
        """Place in visiting order of each pending file, and the names of the valid ones.

        Invalid files are recorded with their reasons.
        """
        done = self._finish_interrupted(self.loaded_files() | self.rejected_files(), batch_time)
        order = [n for n in self._visiting_order(files) if n not in done]
        if not order:
            return None, []
        visits = self.spark.createDataFrame(list(enumerate(order)), "visit int, file_name string")
        own_lines = lines.join(visits, "file_name", "left_semi")
        verdicts = snapshots.validate_files(files.join(visits, "file_name", "left_semi"), own_lines).collect()
        self._reject_all([(v.file_name, _why(v), batch_time) for v in verdicts if not v.loadable])
        return visits, [v.file_name for v in verdicts if v.loadable]

    def _kept_lines(self, files, lines, visits, accepted) -> DataFrame:
        """Typed lines of the accepted files, the first per file, symbol and time."""
        good = visits.where(F.col("file_name").isin(accepted))
        checks = snapshots.header_checks(files.join(good, "file_name", "left_semi"))
        typed = snapshots.typed_lines(
            snapshots.unique_lines(lines.join(good, "file_name", "left_semi")), checks
        )
        return snapshots.keep_first_lines(typed).join(good, "file_name")

    def _append_rows(self, rows: DataFrame, accepted: list[str], batch_time: dt.datetime) -> None:
        """Append numbered rows to raw, and an audit row per accepted file."""
        if not accepted:
            return
        numbered = _number_lines(rows, ["visit", "line_no"], self.max_id("raw") + 1, batch_time, F.col("file_name"))
        self.store.append("raw", numbered)
        inserted = {
            r.source_file: r["count"]
            for r in self.store.read("raw").where(F.col("source_file").isin(accepted))
            .groupBy("source_file").count().collect()
        }
        self._audit([(name, inserted.get(name, 0), batch_time) for name in accepted])

    def _raw_or_empty(self) -> DataFrame:
        if not self.store.exists("raw"):
            self.store.write("raw", self.spark.createDataFrame([], RAW_PRICES).withColumn(
                "source_file", F.lit(None).cast("string")))
        return self.raw()


def _repeating_visits(keys: DataFrame) -> set[int]:
    """Visits that hold a key of an earlier visit which doesn't itself repeat one.

    ``keys`` has a row per visit and key; visit -1 stands for rows stored before. In
    each round, visits whose keys have no earlier undecided visit are taken, and all
    later visits that share a key with them repeat it. The driver gets visits, never keys.
    """
    repeating: set[int] = set()
    while True:
        left = keys.where(~F.col("visit").isin(list(repeating)))
        first = left.groupBy("symbol", "timestamp").agg(F.min("visit").alias("first"))
        behind = left.join(first, ["symbol", "timestamp"]).where(F.col("visit") > F.col("first"))
        pairs = [(r.visit, r.first) for r in behind.select("visit", "first").distinct().collect()]
        if not pairs:
            return repeating
        waiting = {visit for visit, _ in pairs}
        taken = {first for _, first in pairs if first not in waiting}
        repeating |= {visit for visit, first in pairs if first in taken}


def _why(verdict) -> str:
    parts = []
    if verdict.missing_columns:
        parts.append(f"missing columns {verdict.missing_columns}")
    if verdict.unknown_columns:
        parts.append(f"unknown columns {verdict.unknown_columns}")
    if verdict.bad_time_lines:
        parts.append(f"{verdict.bad_time_lines} lines with an invalid time")
    if verdict.missing_value_lines:
        parts.append(f"{verdict.missing_value_lines} lines missing symbol or price")
    return f"{verdict.file_name}: " + "; ".join(parts)

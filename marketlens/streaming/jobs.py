"""Structured Streaming jobs over landed tables.

Every job reads its input as a stream of arriving files, keeps its progress
in a checkpoint under the shared folder, processes what is available and
stops; run again, it resumes after the last committed batch. Each job
returns its result table as it stands at the end. ``state_root`` lets a
caller keep one job's checkpoint and tables across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions import seconds_between
from marketlens.functions.columns import wall_time
from marketlens.operators.alerts import ALERTS, price_alerts
from marketlens.operators.series import with_max_before
from marketlens.operators.staging import stage_prices
from marketlens.plans.layers import LayerStore
from marketlens.plans.loading import SnapshotLoader
from marketlens.session import cut_lineage, new_run_folder
from marketlens.sources import payloads
from marketlens.sources.tables import read_table
from marketlens.schemas import EXTRACT_ROWS, RAW_PRICES, STAGED_PRICES
from marketlens.fs import path_exists
from marketlens.streaming.incremental import IncrementalReturns, split_by_id_rank
from marketlens.streaming.sources import landed_stream, run_to_completion


def _root(spark: SparkSession, job: str, state_root: str | None) -> str:
    return (state_root or new_run_folder(spark, job)).rstrip("/")


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows written by batch folders (``path/batch=N``), without the batch column."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch")


def stream_stage_prices_job(spark, data_dir, state_root=None, max_files_per_trigger=None):
    """Stage raw prices as they arrive; the file sink's commit log makes it exactly-once."""
    root = _root(spark, "stream_stage_prices", state_root)
    raw = landed_stream(spark, data_dir, "raw_prices", max_files_per_trigger)
    run_to_completion(stage_prices(raw), f"{root}/checkpoint", sink_path=f"{root}/staging")
    return spark.read.parquet(f"{root}/staging")


def stream_dedup_ticks_job(spark, data_dir, state_root=None, max_files_per_trigger=None):
    """The staged row with the least id per (symbol, second), however the files arrive.

    The kept rows are the de-duplication state. They are stored by day of the
    point, and each batch compares only against the days it touches, so the
    state a batch reads is bounded by event time, while a repeat arriving any
    time later is still recognised.
    """
    root = _root(spark, "stream_dedup_ticks", state_root)
    kept_path = f"{root}/kept"
    raw = landed_stream(spark, data_dir, "raw_prices", max_files_per_trigger)
    staged = stage_prices(raw)
    columns = staged.columns

    def fold(batch: DataFrame, batch_id: int) -> None:
        firsts = (
            batch.groupBy("symbol", "price_timestamp")
            .agg(F.min_by(F.struct(*columns), F.col("id")).alias("r"))
            .select("r.*")
            .withColumn("day", F.to_date("price_timestamp"))
        )
        if path_exists(spark, kept_path):
            days = firsts.select("day").distinct()
            stored = (
                spark.read.parquet(kept_path)
                .where(F.col("batch") < batch_id)
                .join(days, "day", "left_semi")
                .groupBy("symbol", "price_timestamp")
                .agg(F.min("id").alias("_stored"))
            )
            # files may arrive in any order: a smaller id replaces the row kept so far
            firsts = (
                firsts.join(stored, ["symbol", "price_timestamp"], "left")
                .where(F.col("_stored").isNull() | (F.col("id") < F.col("_stored")))
                .drop("_stored")
            )
        firsts.write.mode("overwrite").partitionBy("day").parquet(f"{kept_path}/batch={batch_id}")

    run_to_completion(staged, f"{root}/checkpoint", batch=fold)
    kept = _read_batches(spark, kept_path, staged.schema).select(*columns)
    return (
        kept.groupBy("symbol", "price_timestamp")
        .agg(F.min_by(F.struct(*columns), F.col("id")).alias("r"))
        .select("r.*")
    )


def stream_running_metrics_job(spark, data_dir, state_root=None, max_files_per_trigger=None):
    """Per-symbol running state kept by Spark's streaming aggregation state store."""
    root = _root(spark, "stream_running_metrics", state_root)
    raw = landed_stream(spark, data_dir, "raw_prices", max_files_per_trigger)
    order = F.struct("price_timestamp", "id")
    state = stage_prices(raw).groupBy("symbol").agg(
        F.count(F.lit(1)).cast("long").alias("points"),
        F.min_by("price_usd", order).alias("first_price"),
        F.max_by(F.struct("price_usd", "price_timestamp"), order).alias("_last"),
        F.max("price_usd").alias("peak_price"),
    )
    store = LayerStore(spark, f"{root}/tables")

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write("running_metrics", batch)

    run_to_completion(state, f"{root}/checkpoint", batch=publish, output_mode="complete")
    current = store.read("running_metrics")
    last = F.col("_last.price_usd")
    return current.select(
        "symbol",
        "points",
        "first_price",
        last.alias("last_price"),
        "peak_price",
        F.col("_last.price_timestamp").alias("last_timestamp"),
        (last / F.col("first_price") - 1).alias("cumulative_return"),
        ((last - F.col("peak_price")) / F.col("peak_price") * 100).alias("drawdown_pct"),
    )


def stream_latest_quotes_job(spark, data_dir, state_root=None, max_files_per_trigger=None):
    """Latest priced quote per coin, merged in the streaming state store."""
    root = _root(spark, "stream_latest_quotes", state_root)
    raw = landed_stream(spark, data_dir, "quote_payloads", max_files_per_trigger)
    rows = payloads.quote_rows(raw, read_table(spark, data_dir, "coin_map"))
    cols = ["symbol", "price_usd", "market_cap_usd", "volume_24h_usd", "change_24h_pct",
            "fetched_at", "quote_id"]
    latest = (
        rows.where(F.col("price_usd").isNotNull())
        .groupBy("coin_id")
        .agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "quote_id")).alias("q"))
    )
    store = LayerStore(spark, f"{root}/tables")

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write("latest_quotes", batch)

    run_to_completion(latest, f"{root}/checkpoint", batch=publish, output_mode="complete")
    if not store.exists("latest_quotes"):
        return spark.createDataFrame([], "coin_id string").select(
            "coin_id", *[F.lit(None).alias(c) for c in cols]
        )
    return store.read("latest_quotes").select("coin_id", *[F.col(f"q.{c}").alias(c) for c in cols])


def stream_price_alerts_job(
    spark, data_dir, state_root=None, max_files_per_trigger=None, threshold_pct: float = 5.0
):
    """Alert when a coin's quoted price has moved more than ``threshold_pct`` percent since its last alert.

    Each batch goes on from the coins' last base prices. If quotes arrive that are older
    than some already seen, their coins are followed again from the start, and these
    alerts replace the earlier ones.
    """
    root = _root(spark, "stream_price_alerts", state_root)
    raw = landed_stream(spark, data_dir, "quote_payloads", max_files_per_trigger)
    coin_map = read_table(spark, data_dir, "coin_map")
    place = F.struct("fetched_at", "quote_id")

    def fold(batch: DataFrame, batch_id: int) -> None:
        priced = payloads.quote_rows(batch, coin_map).where(F.col("price_usd") > 0)
        priced.select("coin_id", "symbol", "fetched_at", "quote_id", "price_usd").write.mode("overwrite").parquet(
            f"{root}/quotes/batch={batch_id}"
        )
        quotes = spark.read.parquet(f"{root}/quotes").where(F.col("batch") <= batch_id)
        coins = quotes.where(F.col("batch") == batch_id).groupBy("coin_id").agg(
            F.min(place).alias("first"), F.max(place).alias("last")
        )
        known = _read_batches_before(spark, f"{root}/coins", _ALERT_STATE, batch_id).groupBy("coin_id").agg(
            F.max_by(F.struct("base", "last"), "batch").alias("known")
        )
        again = F.coalesce(F.col("first") < F.col("known.last"), F.lit(False))
        coins = cut_lineage(coins.join(known, "coin_id", "left").select(
            "coin_id",
            again.alias("again"),
            F.when(~again, F.col("known.base")).alias("base"),
            F.greatest("last", "known.last").alias("last"),
        ))
        due = quotes.join(coins.drop("last"), "coin_id").where(F.col("again") | (F.col("batch") == batch_id))
        due = cut_lineage(due.drop("batch", "again"))
        alerts = cut_lineage(price_alerts(due, threshold_pct))
        alerts.write.mode("overwrite").parquet(f"{root}/alerts/batch={batch_id}")
        first_price = due.groupBy("coin_id").agg(F.min_by("price_usd", place).alias("first_price"))
        alerted = alerts.groupBy("coin_id").agg(F.max_by("price_usd", place).alias("alerted"))
        coins.join(first_price, "coin_id").join(alerted, "coin_id", "left").select(
            "coin_id", F.coalesce("alerted", "base", "first_price").alias("base"), "last", "again"
        ).write.mode("overwrite").parquet(f"{root}/coins/batch={batch_id}")

    run_to_completion(raw, f"{root}/checkpoint", batch=fold)
    if not path_exists(spark, f"{root}/alerts"):
        return spark.createDataFrame([], ALERTS)
    restarts = spark.read.parquet(f"{root}/coins").where("again").groupBy("coin_id").agg(F.max("batch").alias("_from"))
    alerts = spark.read.parquet(f"{root}/alerts").join(restarts, "coin_id", "left")
    current = alerts.where(F.col("_from").isNull() | (F.col("batch") >= F.col("_from")))
    return current.select("quote_id", "coin_id", "symbol", "fetched_at", "price_usd", "base_price", "change_pct")


_ALERT_STATE = "coin_id string, base double, last struct<fetched_at:timestamp_ntz,quote_id:bigint>, again boolean, batch int"


def _read_batches_before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows that the batches before ``batch_id`` have written, none if there are no such batches."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("batch") < batch_id)


def stream_payload_unnest_job(spark, data_dir, state_root=None, max_files_per_trigger=None):
    """Unnest price-history responses as they land; rejects are written aside."""
    root = _root(spark, "stream_payload_unnest", state_root)
    raw = landed_stream(spark, data_dir, "chart_payloads", max_files_per_trigger)
    coin_map = read_table(spark, data_dir, "coin_map")

    def fold(batch: DataFrame, batch_id: int) -> None:
        parsed = cut_lineage(payloads.parse_chart_payloads(batch, coin_map))
        payloads.unnest_prices(parsed).write.mode("overwrite").parquet(
            f"{root}/rows/batch={batch_id}"
        )
        payloads.payload_rejects(parsed).write.mode("overwrite").parquet(
            f"{root}/rejects/batch={batch_id}"
        )

    run_to_completion(raw, f"{root}/checkpoint", batch=fold)
    return _read_batches(spark, f"{root}/rows", EXTRACT_ROWS).select(*EXTRACT_ROWS.fieldNames())


def stream_late_quarantine_job(
    spark, data_dir, state_root=None, max_files_per_trigger=None, delay_seconds: int = 86_400
):
    """Quarantine raw rows far behind the newest point seen before them; stage the rest.

    ``newest_before`` is the greatest timestamp over all rows with a smaller
    id, however the files arrive: a batch judges its own rows and again all
    stored rows from its smallest id on, which are none when ids keep rising.
    The newest judgement of a row counts, here and in ``staged_in_time``.
    """
    root = _root(spark, "stream_late_quarantine", state_root)
    raw = landed_stream(spark, data_dir, "raw_prices", max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/rows/batch={batch_id}")
        stored = spark.read.parquet(f"{root}/rows").where(F.col("batch") <= batch_id)
        first = stored.where(F.col("batch") == batch_id).agg(F.min("id")).first()[0]
        if first is None:
            return
        carried = stored.where(F.col("id") < first).agg(F.max("timestamp")).first()[0]
        judged = cut_lineage(stored.where(F.col("id") >= first).select(*batch.columns))
        marked = with_max_before(judged, "timestamp", [], "id", "_within")
        marked = marked.withColumn("newest_before", F.greatest(F.col("_within"), wall_time(carried)))
        late = F.col("newest_before") > F.timestamp_add("SECOND", F.lit(delay_seconds), F.col("timestamp"))
        marked = cut_lineage(marked.withColumn("_late", F.coalesce(late, F.lit(False))))
        marked.where("_late").select(
            "id",
            "symbol",
            "timestamp",
            "newest_before",
            seconds_between("newest_before", "timestamp").alias("behind_seconds"),
        ).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        stage_prices(marked.where(~F.col("_late")).select(*batch.columns)).write.mode(
            "overwrite"
        ).parquet(f"{root}/staging/batch={batch_id}")
        spark.range(1).select(F.lit(first).alias("first")).write.mode("overwrite").parquet(
            f"{root}/judged_from/batch={batch_id}"
        )

    run_to_completion(raw, f"{root}/checkpoint", batch=fold)
    schema = "id bigint, symbol string, timestamp timestamp_ntz, newest_before timestamp_ntz, behind_seconds double"
    return _newest_judgement(spark, root, "quarantine", schema)


def staged_in_time(spark, state_root: str) -> DataFrame:
    """The rows that ``stream_late_quarantine_job`` staged under ``state_root``."""
    return _newest_judgement(spark, state_root.rstrip("/"), "staging", STAGED_PRICES)


def _newest_judgement(spark, root: str, table: str, schema: str | StructType) -> DataFrame:
    """Rows of ``table`` that no later batch has judged again."""
    if not path_exists(spark, f"{root}/judged_from"):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(f"{root}/{table}")
    # one row per batch
    later = Window.orderBy("batch").rowsBetween(1, Window.unboundedFollowing)
    limits = spark.read.parquet(f"{root}/judged_from").select("batch", F.min("first").over(later).alias("_again_from"))
    current = F.col("_again_from").isNull() | (F.col("id") < F.col("_again_from"))
    return rows.join(limits, "batch").where(current).drop("batch", "_again_from")


def stream_returns_job(spark, data_dir, state_root=None, max_files_per_trigger=None):
    """Keep the returns table current as raw prices stream in, late points included."""
    root = _root(spark, "stream_returns", state_root)
    raw = landed_stream(spark, data_dir, "raw_prices", max_files_per_trigger)
    table = IncrementalReturns(spark, f"{root}/tables")

    def fold(batch: DataFrame, batch_id: int) -> None:
        table.apply(stage_prices(batch), batch_id)

    run_to_completion(raw, f"{root}/checkpoint", batch=fold)
    return table.current()


def stream_snapshot_ingest_job(spark, data_dir, state_root=None, max_files_per_trigger=None):
    """Merge snapshot files into the raw table as their listings arrive.

    Files count in order of modification time and name; the load log records every
    accepted file, so a restart skips what was already merged. If a file arrives that
    was modified before one of an earlier batch, a new raw table is built from all
    files so far, since ids and first values may differ.
    """
    root = _root(spark, "stream_snapshot_ingest", state_root)
    listings = landed_stream(spark, data_dir, "snapshot_files", max_files_per_trigger)
    lines = read_table(spark, data_dir, "snapshot_lines")

    def loader(first_batch: int) -> SnapshotLoader:
        return SnapshotLoader(LayerStore(spark, f"{root}/tables/from={first_batch}"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/files/batch={batch_id}")
        arrived = spark.read.parquet(f"{root}/files").where(F.col("batch") <= batch_id)
        rebuilt = _last_late_batch(arrived)
        due = arrived if rebuilt == batch_id else arrived.where(F.col("batch") == batch_id)
        loader(rebuilt).merge_batches(cut_lineage(due.select(*batch.columns)), lines)

    run_to_completion(listings, f"{root}/checkpoint", batch=fold)
    if path_exists(spark, f"{root}/files"):
        current = loader(_last_late_batch(spark.read.parquet(f"{root}/files")))
        if current.store.exists("raw"):
            return current.raw()
    return spark.createDataFrame([], RAW_PRICES)


def _last_late_batch(files: DataFrame) -> int:
    """The last batch with a file that was modified before one of an earlier batch; 0 if there is none."""
    place = F.struct("modified_at", "file_name")
    # one row per batch
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    batches = files.groupBy("batch").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    late = batches.withColumn("_seen", F.max("last").over(earlier)).where(F.col("first") < F.col("_seen"))
    return late.agg(F.max("batch")).first()[0] or 0


def incremental_returns_job(spark, data_dir, state_root=None, parts: int = 10):
    """Update the stored returns table batch by batch: raw rows split into tenths by id rank.

    After each batch the table equals the returns model over all batches so
    far; a rerun continues after the last finished batch.
    """
    root = _root(spark, "incremental_returns", state_root)
    table = IncrementalReturns(spark, f"{root}/tables")
    store = LayerStore(spark, f"{root}/input")
    if not store.exists("batches"):
        store.write("batches", split_by_id_rank(read_table(spark, data_dir, "raw_prices"), parts))
    batches = store.read("batches")
    done = table.finished_batches()
    for k in range(1, parts + 1):
        if k in done:
            continue
        table.apply(stage_prices(batches.where(F.col("part") == k).drop("part")), k)
    return table.current()


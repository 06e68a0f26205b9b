"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall time for zone-less timestamps,
# adaptive execution to coalesce small shuffles, split skewed join partitions
# and turn joins against small runtime results into broadcasts.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # no web UI server; stage and task times come from the event log if needed
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "marketlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the defaults above.

    ``master`` and ``shuffle_partitions`` are left to the cluster unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Layer tables, streaming checkpoints and lineage cuts all live below it, so
    they survive the loss of any executor. When the session names no
    checkpoint folder, the warehouse folder the cluster configures for
    managed tables is used instead, and registered as the checkpoint folder
    so ``DataFrame.checkpoint()`` works too.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every node can reach"
            )
        base = f"{warehouse.rstrip('/')}/marketlens-work"
        spark.sparkContext.setCheckpointDir(f"{base}/checkpoints")
    return base.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under :func:`shared_root`."""
    stamp = time.strftime("%Y%m%d_%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/marketlens/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Used where one result is read several times, so its plan runs once and
    the copy survives the loss of the executors that computed it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()

"""Reading the collection's tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlens.session import new_run_folder

# In force while an intermediate result is written: its shuffle files go as soon
# as the table stands, and a Python task gets a bounded amount of text at once.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Apply the settings for intermediate results while one is written."""
    before = {key: spark.conf.get(key) for key in WRITE_SETTINGS}
    for key, value in WRITE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and go on from the written table.

    Its plan then runs once however often the result is read, and the copy
    outlives the executors that computed it.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, name)
    with writing(spark):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def whole_groups(
    batches: Iterable[pa.RecordBatch], key: str, work: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]]
) -> Iterator[pa.RecordBatch]:
    """Feed ``work`` tables that hold only complete groups of ``key``.

    The rows must arrive sorted by ``key``; ``work`` also gets the positions at
    which groups begin, followed by the number of rows.
    """
    waiting: list[pa.RecordBatch] = []
    last = None

    def flush():
        table = pa.Table.from_batches(waiting).combine_chunks()
        keys = table[key].to_numpy()
        cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return work(table, np.r_[cuts, len(keys)])

    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key).to_numpy()
        if keys[0] != last and waiting:
            yield from flush()
            waiting = []
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        cut = int(changes[-1]) if len(changes) else 0
        if cut:
            waiting.append(batch.slice(0, cut))
            yield from flush()
            waiting = []
        waiting.append(batch.slice(cut))
        last = keys[-1]
    if waiting:
        yield from flush()

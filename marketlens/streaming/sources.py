"""Streaming sources over landed tables and a small runner for restartable queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.fs import is_directory


def landed_stream(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A landed Parquet table as a stream of arriving files.

    A table stored as a folder streams its part files; a single-file table
    streams from its folder with a file-name filter. The schema is taken
    from the table as it stands, never inferred per batch.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def run_to_completion(
    stream: DataFrame,
    checkpoint: str,
    batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    sink_path: str | None = None,
    name: str | None = None,
) -> None:
    """Process everything available now, then stop.

    With ``batch``, each micro-batch goes to that function (which must write
    idempotently by batch id); otherwise rows go to a Parquet file sink at
    ``sink_path``, whose commit log gives exactly-once output. Progress lives
    in ``checkpoint``, so a rerun resumes after the last committed batch.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if batch is not None:
        writer = writer.foreachBatch(batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

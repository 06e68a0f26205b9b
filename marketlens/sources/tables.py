"""Readers for the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a data folder holds, one Parquet file or folder each.
LANDED_TABLES = [
    "raw_prices",
    "snapshot_files",
    "snapshot_lines",
    "chart_payloads",
    "quote_payloads",
    "load_log",
    "coin_map",
    "asset_meta",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; Parquet keeps pushdown and column pruning."""
    return spark.read.parquet(table_path(data_dir, name))

"""Joins that keep rows whose key is missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` in which NULL equals NULL; the keys come from ``left``."""
    named = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    same = reduce(lambda a, b: a & b, [left[key].eqNullSafe(named[f"_right_{key}"]) for key in keys])
    return left.join(named, same, how).drop(*[f"_right_{key}" for key in keys])

"""Comparison helpers: Spark results against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        sample = out[c].dropna()
        if out[c].dtype == object and len(sample) and isinstance(sample.iloc[0], datetime.date):
            out[c] = pd.to_datetime(out[c])
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None,
                        rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same rows (matched by ``key``, or as sorted multisets), floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normal(actual), _normal(expected)
    sort_cols = key or list(a.columns)
    a = a.sort_values(sort_cols, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(sort_cols, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xv = pd.to_numeric(x, errors="coerce").to_numpy(float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(float)
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"{c}: {int((~ok).sum())} differ, e.g. {xv[~ok][:3]} vs {yv[~ok][:3]}"
        else:
            xs = x.astype(object).where(x.notna(), None).astype(str)
            ys = y.astype(object).where(y.notna(), None).astype(str)
            bad = xs != ys
            assert not bad.any(), f"{c}: {int(bad.sum())} differ, e.g. {list(xs[bad][:3])} vs {list(ys[bad][:3])}"


def assert_matches_sql(df, sql: str, data_dir: str, key: list[str] | None, **tol) -> None:
    actual = df.toPandas()
    expected = duck(data_dir).execute(sql).df()
    assert_frames_match(actual, expected[list(actual.columns)], key, **tol)

"""Helpers to compare a Spark DataFrame with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import os
import re

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "lending_tx",
    "pool_events",
    "asset_units",
    "score_weights",
    "model_features",
    "model_components",
    "model_centroids",
    "model_bands",
    "review_wallets",
]


#: Columns that subtract amounts: their rounding errors have the size of the amounts.
DIFFERENCES = re.compile(r"net_|std_|mean_z|goodness|.*volatility|.*shift")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _plain(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    return v


def _normalise(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].map(lambda v: None if pd.isna(v) else pd.Timestamp(v).isoformat())
        elif out[c].dtype == object:
            out[c] = out[c].map(_plain)
    order = key or list(out.columns)
    return out.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    got, expected = _normalise(got, key), _normalise(expected, key)
    floats = [c for c in expected.columns if pd.api.types.is_float_dtype(expected[c]) and "ratio" not in c]
    amounts = np.nan_to_num(np.abs(expected[floats].to_numpy(float)), posinf=0.0).max(axis=1, initial=0.0)
    for c in got.columns:
        a, b = got[c], expected[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = a.astype(float).to_numpy()
            b = b.astype(float).to_numpy()
            # Each value is held against its own size; a difference against the row's amounts.
            scale = amounts if DIFFERENCES.match(c) else 0.0
            with np.errstate(invalid="ignore"):
                same = (np.abs(a - b) <= rel * np.maximum(np.abs(b), scale) + 1e-12) | (a == b) | (np.isnan(a) & np.isnan(b))
            assert same.all(), f"{c}: {a[~same][:5]} vs {b[~same][:5]}"
        else:
            left = a.astype(object).where(a.notna(), None).tolist()
            right = b.astype(object).where(b.notna(), None).tolist()
            mismatch = [(x, y) for x, y in zip(left, right) if not (x == y or (x is None and y is None))]
            assert not mismatch, f"{c}: {mismatch[:5]}"

"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("demand_history", "labelled_rows", "scoring_rows", "candidate_forecasts")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> None:
    """Same columns, same key set, and equal values (floats within a relative tolerance)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    if keys:
        assert not actual.duplicated(keys).any(), "duplicate keys in result"
        a = actual.sort_values(keys, kind="mergesort").reset_index(drop=True)
        e = expected.sort_values(keys, kind="mergesort").reset_index(drop=True)
    else:
        a, e = actual.reset_index(drop=True), expected.reset_index(drop=True)
    for col in a.columns:
        x, y = a[col], e[col]
        if pd.api.types.is_numeric_dtype(x) or pd.api.types.is_numeric_dtype(y):
            xf = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yf = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            assert (np.isnan(xf) == np.isnan(yf)).all(), f"null pattern differs in {col}"
            ok = ~np.isnan(xf)
            np.testing.assert_allclose(xf[ok], yf[ok], rtol=tol, atol=tol, err_msg=col)
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            assert xs == ys, f"values differ in {col}"

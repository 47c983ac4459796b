"""Compare a Spark result with a DuckDB definition over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "appearances", "injuries", "players", "player_changes", "fixtures", "match_conditions",
    "weather_raw", "injury_pages", "app_log", "runs", "teams",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return out


def assert_same(spark_df, sql: str, root: str, *, tol: float = 1e-9, sort: bool = True) -> int:
    got = _norm(spark_df.toPandas())
    want = _norm(duck(root).execute(sql).df())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if sort:
        keys = list(got.columns)
        got = got.sort_values(keys, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
        want = want.sort_values(keys, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = pd.to_numeric(a, errors="coerce").astype(float)
            b = pd.to_numeric(b, errors="coerce").astype(float)
            ok = (np.isclose(a, b, rtol=tol, atol=tol)) | (a.isna() & b.isna())
        else:
            ok = (a.astype(object).where(a.notna(), None) == b.astype(object).where(b.notna(), None)) | (
                a.isna() & b.isna()
            )
        assert bool(ok.all()), f"column {c}: {int((~ok).sum())} rows differ\n{got[~ok].head()}\n{want[~ok].head()}"
    return len(got)


def read_sql(path: str) -> str:
    with open(path) as fh:
        return fh.read()

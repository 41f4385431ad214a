"""Run a Spark job and a DuckDB statement over the same tables and compare."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from ephysflow.sources.tables import LAB_TABLES, table_path


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LAB_TABLES:
        path = table_path(root, name)
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (list, tuple)) or hasattr(value, "tolist") and not isinstance(value, str):
        seq = value.tolist() if hasattr(value, "tolist") else value
        if isinstance(seq, (list, tuple)):
            return tuple(_norm(v) for v in seq)
        return _norm(seq)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, pd.Timestamp) or hasattr(value, "isoformat"):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec))
    return sorted(out, key=repr)


def spark_frame(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)


def assert_same(spark_df, duck_df: pd.DataFrame, columns: list[str] | None = None):
    columns = columns or list(spark_df.columns)
    got = rows(spark_frame(spark_df), columns)
    want = rows(duck_df, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n duckdb {w}"

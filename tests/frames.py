"""Helpers to compare Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "symbols", "ticks", "rates", "history_deals", "history_orders", "positions",
    "accounts", "snapshot_runs", "account_snapshots", "terminal_snapshots", "position_snapshots",
    "clock_observations", "trade_requests", "history_files",
]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm_value(x) for x in list(v))
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else pd.Timestamp(v).to_datetime64()
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, dt.date):
        return pd.Timestamp(v).to_datetime64()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns]
    return [tuple(_norm_value(v) for v in rec) for rec in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    pdf = sdf.toPandas()
    cols = list(pdf.columns)
    return cols, normalise(pdf, cols)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    pdf = con.execute(sql).fetchdf()
    return normalise(pdf, columns)


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"{label}: row {i} differs:\n  got  {a}\n  want {b}")


def assert_matches_sql(sdf, sql: str, base_dir: str, label: str = "") -> None:
    """Assert that a Spark result equals the SQL's result over the tables of ``base_dir``."""
    cols, got = spark_rows(sdf)
    want = duck_rows(duck(base_dir), sql, cols)
    assert_same_rows(got, want, label)

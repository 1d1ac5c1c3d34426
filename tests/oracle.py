"""Comparison of a Spark job with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

LANDED_TABLES = (
    "telemetry_readings",
    "maintenance_logs",
    "vehicle_usage",
    "weather_obs",
    "energy_prices",
    "plan_documents",
    "bronze_file_log",
    "route_changes",
    "unit_positions",
    "weather_stations",
    "station_weather",
)


def duckdb_rows(tables_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``query`` over the landed tables of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(query)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalized(rows, idx) -> list[tuple]:
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=repr)


def assert_same_rows(spark_df, tables_dir: str, query: str, columns=None, check_columns=True):
    """The job's rows equal the reference SQL's rows as multisets (floats to 1e-6)."""
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    want_cols, want = duckdb_rows(tables_dir, query)
    cols = list(columns or got_cols)
    if check_columns and columns is None:
        assert want_cols == got_cols, f"columns differ: sql {want_cols} vs job {got_cols}"
    g = normalized(got, [got_cols.index(c) for c in cols])
    w = normalized(want, [want_cols.index(c) for c in cols])
    assert len(g) == len(w), f"row counts differ: job {len(g)} vs sql {len(w)}"
    mism = [(a, b) for a, b in zip(g, w) if a != b]
    assert not mism, f"{len(mism)} rows differ, e.g. {mism[:3]}"

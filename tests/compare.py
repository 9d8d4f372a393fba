"""Order-insensitive comparison of Spark results with expected results written as DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["web_sessions", "training_snapshots", "prediction_snapshots", "score_history",
          "lookup_requests", "model_registry", "config_parameters", "run_schedule", "events"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if abs(v) < 1e-9:
            # Summation order alone moves values near zero by ~1e-15.
            return 0.0
        # Seven significant digits: far above float noise from summation order.
        return float(f"{v:.7g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict().values())
    return v


def rows_of(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def spark_rows(df) -> list:
    return rows_of(df.collect())


def sql_rows(con, sql: str) -> list:
    return rows_of(con.sql(sql).fetchall())

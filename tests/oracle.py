"""Compare a Spark result with a DuckDB query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ["order_lines", "customer_extracts", "subscription_events", "claims", "products", "geo", "channels"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize() + 0, "f") if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.9g}"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple("" if x is None else str(x) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalised([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, normalised(rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    """Spark DataFrame and SQL agree on column names and on the multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if s_rows != d_rows:
        only_s = [r for r in s_rows if r not in d_rows][:5]
        only_d = [r for r in d_rows if r not in s_rows][:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; spark only {only_s}; sql only {only_d}")

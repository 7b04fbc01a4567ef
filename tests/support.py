"""Helpers shared by tests: DuckDB evaluation of reference statements and result comparison."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from orderlens.sources.tables import SCHEMAS


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute("SET threads=4")
    for name in SCHEMAS:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')"
        )
    return con


def duckdb_over_frames(frames: dict) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each Spark frame registered as a view (via Arrow)."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, df in frames.items():
        con.register(name, df.toArrow())
    return con


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, type(x).__name__, str(x)) for x in r))


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, norm_rows(cur.fetchall())

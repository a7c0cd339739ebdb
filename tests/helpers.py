"""Shared test helpers: DuckDB views over source folders and row comparison."""

from __future__ import annotations

from decimal import Decimal

import duckdb

SOURCE_TABLES = [
    "categories",
    "customers",
    "suppliers",
    "sellers",
    "products",
    "sales_orders",
    "sales_items",
    "state_regions",
    "customer_history",
    "product_history",
    "late_items",
]


def duck_over(folder: str):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_over_frames(frames: dict):
    """DuckDB views over small pandas frames built by a test."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(f"_{name}", pdf)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)


def dec(s: str) -> Decimal:
    return Decimal(s)

"""Comparing a Spark result with the same result computed by DuckDB.

Rows compare as multisets, so neither side's order matters; values are
normalised to plain Python values first (DuckDB gives ``Decimal`` and naive
``datetime`` just as Spark does).
"""

from __future__ import annotations

import collections
import decimal

import duckdb

TABLES = ("retail_products", "retail_sales", "load_marks", "product_dim", "payment_dim", "sales_log", "product_changes")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each retail table of ``folder`` as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def differences(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> list[str]:
    """Up to ``limit`` rows present more often on one side, described; empty when equal."""
    a, b = collections.Counter(spark_rows), collections.Counter(duck_rows)
    out = []
    for row, n in (a - b).items():
        out.append(f"spark only x{n}: {row}")
        if len(out) >= limit:
            break
    for row, n in (b - a).items():
        out.append(f"duckdb only x{n}: {row}")
        if len(out) >= 2 * limit:
            break
    return out

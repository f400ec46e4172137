"""Compare a Spark job's rows with the DuckDB reference SQL of the same job."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from decimal import Decimal

import duckdb

TABLES = (
    "customers",
    "products",
    "prices",
    "invoices",
    "invoice_lines",
    "mart_customers",
    "mart_products",
    "mart_time",
    "mart_sales",
)


def duckdb_rows(sql: str, tables_dir: str, tables: Sequence[str] = TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def row_differences(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5):
    """Rows only in one side, as (only_spark, only_sql); empty when equal."""
    a = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b

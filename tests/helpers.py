"""Shared helpers for comparing DataFrames with plain SQL results."""

from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["company", "ward", "product_group", "product", "price_list", "client", "animal", "doc_header",
          "doc_line", "cart_line", "stay", "invoice_snapshot", "zoned_snapshot"]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def rows_of(df):
    return [tuple(r) for r in df.collect()]

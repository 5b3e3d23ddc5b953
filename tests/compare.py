"""Helpers that compare a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

SOURCE_TABLES = [
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_loc_a101",
    "erp_cust_az12",
    "erp_px_cat_g1v2",
    "extract_lines",
]


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        p = Path(source_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, sql: str, source_dir: str, limit: int = 5) -> str | None:
    """None when the Spark frame and the SQL give the same columns and row multiset."""
    cols, expected = duckdb_rows(sql, source_dir)
    actual = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    a, e = normalise(actual), normalise(expected)
    if a == e:
        return None
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"rows differ: spark {len(actual)} vs sql {len(expected)}; missing {missing}; extra {extra}"

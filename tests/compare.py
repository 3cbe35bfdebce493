"""Order-blind comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

REVIEW_TABLES = ("reviews_main", "reviews_extra_a", "reviews_extra_b", "products", "model_scores", "stop_terms")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in REVIEW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, sql: str, data_dir: str, con=None) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against reference SQL."""
    con = con or duck_connection(data_dir)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    a, b = normalize_rows(got), normalize_rows(expected)
    if a == b:
        return True, f"{len(got)} rows equal"
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    return False, (f"spark {len(got)} rows, sql {len(expected)} rows; only in spark: {only_spark}; "
                   f"only in sql: {only_sql}")

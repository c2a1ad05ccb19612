"""Helpers to compare a Spark result with a DuckDB query as a bag of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("visits", "site_catalog", "ip_dictionary", "site_dictionary", "pair_lines", "vector_lines", "load_lines")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    if hasattr(v, "item"):
        return _canon(v.item(), digits)
    return v


def bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_canon(v, digits) for v in r) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 9) -> None:
    cols, expected = duck_rows(data_dir, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    a, b = bag(got, digits), bag(expected, digits)
    if a != b:
        only_got = list((a - b).items())[:5]
        only_exp = list((b - a).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; only in Spark: {only_got}; only in SQL: {only_exp}")

"""Helpers to compare a Spark result with reference SQL run in DuckDB.

Used by the test suite; DuckDB is imported lazily so the library itself does
not depend on it.
"""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def normalized_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def duckdb_rows(sql: str, folder: str, tables: tuple[str, ...]):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def compare_with_sql(df: DataFrame, sql: str, folder: str, tables: tuple[str, ...] = ("loan_listings",),
                     digits: int = 6) -> tuple[Counter, Counter]:
    """Rows only in Spark's result and rows only in DuckDB's, after rounding
    doubles to ``digits`` places; both empty means equal multisets."""
    names, expected = duckdb_rows(sql, folder, tables)
    actual = df.select(*names).collect()
    a, e = normalized_rows(actual, digits), normalized_rows(expected, digits)
    return a - e, e - a

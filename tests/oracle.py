"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

SOURCES = ("products", "customers", "order_lines")


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same(spark_df, source_dir: str, sql: str, digits: int = 6, rel: float | None = None):
    """Same columns and the same multiset of rows (floats compared to ``digits`` places)."""
    cols, rows = duckdb_rows(source_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got = sorted((tuple(_norm(v, digits) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        if rel is None:
            assert g == w, (g, w)
        else:
            for a, b in zip(g, w):
                if isinstance(a, float) and isinstance(b, float):
                    assert abs(a - b) <= rel * max(1.0, abs(b)), (g, w)
                else:
                    assert a == b, (g, w)

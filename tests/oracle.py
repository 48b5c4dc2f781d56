"""Compare Spark results with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["order_events", "order_state", "event_files"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def rows_of_sql(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in res.fetchall()), key=_key)


def assert_same(df, con, sql, columns=None, tol=1e-6):
    cols = columns or df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_sql(con, sql, cols)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        for a, b, c in zip(g, w, cols):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (c, g, w)
            else:
                assert a == b, (c, g, w)

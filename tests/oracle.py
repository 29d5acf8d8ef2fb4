"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if hasattr(v, "timestamp"):
        return round(v.timestamp(), 6)
    return v


def rows_of_spark(df, places=6):
    cols = df.columns
    return cols, [tuple(_norm(r[c], places) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, places=6):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v, places) for v in row) for row in res.fetchall()]


def assert_same(df, sql, tables_dir, places=6, ordered=False):
    s_cols, s_rows = rows_of_spark(df, places)
    d_cols, d_rows = rows_of_duck(duck_connection(tables_dir), sql, places)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    if ordered:
        assert s_rows == d_rows
    else:
        missing = Counter(d_rows) - Counter(s_rows)
        extra = Counter(s_rows) - Counter(d_rows)
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])

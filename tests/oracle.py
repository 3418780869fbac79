"""Compare a Spark result with the same result stated in SQL and run on DuckDB."""

from __future__ import annotations

import glob
import json
import math
import os

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, json_cols: bool):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 7)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, json_cols) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, json_cols)) for k, x in v.items()))
    if json_cols and isinstance(v, str) and v.startswith("{"):
        try:
            return _norm(json.loads(v), json_cols)
        except ValueError:
            return v
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _coarse(v):
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _sort_key(row) -> str:
    return repr(tuple(_coarse(x) for x in row))


def assert_same_rows(spark_df, folder: str, sql: str, json_cols: bool = False) -> int:
    """Same columns and the same bag of rows, doubles within a relative 1e-6."""
    cols, expected = duck_rows(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v, json_cols) for v in row) for row in spark_df.collect()]
    want = [tuple(_norm(v, json_cols) for v in row) for row in expected]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
    return len(got)

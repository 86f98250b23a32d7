"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalise(rows, digits: int) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def spark_rows(df, digits: int = 6):
    return list(df.columns), normalise(df.collect(), digits)


def duck_rows(con, sql: str, digits: int = 6):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalise(cur.fetchall(), digits)


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    s_cols, s_rows = spark_rows(df, digits)
    d_cols, d_rows = duck_rows(con, sql, digits)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        assert a == b, f"first differing row: spark {a} vs duckdb {b}"

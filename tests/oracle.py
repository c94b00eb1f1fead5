"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from shoplens.tables import table_path

TABLES = ["shop_info", "shop_staged", "shop_lines", "user_pay", "user_view", "pay_lines", "view_lines",
          "pay_messages", "city_codes", "opening_totals"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = table_path(folder, name)
        if os.path.isdir(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        elif os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) if not isinstance(v, tuple) else (False, "t", str(v)) for v in row)


def spark_rows(df):
    return [norm(tuple(r)) for r in df.collect()]


def duck_rows(con, sql):
    return [norm(tuple(r)) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered=False):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert close(a, b), f"row {i}: {a} != {b}"


def close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b

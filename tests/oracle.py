"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["temperature_readings", "precipitation_readings", "stations", "region_stations", "reading_lines",
          "forecast_requests"]


def duckdb_rows(sql: str, tables: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables, name)}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, sql: str, tables: str, rel_tol: float = 1e-9) -> int:
    cols, expected = duckdb_rows(sql, tables)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    got_n = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    exp_n = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    for a, b in zip(got_n, exp_n):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
    return len(got_n)

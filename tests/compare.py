"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb

TABLES = ["airports_dat", "routes_dat", "feed_fetches", "feed_lines"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, bool) and not isinstance(v, int):
        return round(float(v), 4)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def same_rows(spark_rows, duck_rows, rel_tol: float = 1e-9) -> tuple[bool, str]:
    a, b = normalized(spark_rows), normalized(duck_rows)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return False, f"row {i} widths differ"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-3):
                    return False, f"row {i}: {x} != {y}"
            elif u != v:
                return False, f"row {i}: {x} != {y}"
    return True, ""

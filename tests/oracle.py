"""Run reference SQL on DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["ratings", "movies", "rating_lines", "movie_lines", "rec_requests", "archives"]


def duck(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows_differ(spark_rows: list[tuple], duck_rows: list[tuple], digits: int = 6) -> list:
    """Rows present in one multiset but not the other, after rounding floats."""
    left = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    right = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    return list((left - right).items())[:5] + list((right - left).items())[:5]


def close_rows(spark_rows: list[tuple], duck_rows: list[tuple], tol: float = 1e-7) -> bool:
    """Same multiset of rows, floats equal within ``tol`` once sorted on their exact fields."""
    if len(spark_rows) != len(duck_rows):
        return False

    def key(row):
        return tuple((0, "") if isinstance(v, float) or v is None else (1, str(v)) for v in row)

    for a, b in zip(sorted(spark_rows, key=key), sorted(duck_rows, key=key)):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                    return False
            elif _norm(x, 9) != _norm(y, 9):
                return False
    return True


def compare(frame, sql: str, base: str, digits: int = 6) -> list:
    """Differences between a Spark DataFrame and the SQL's rows (empty when equal)."""
    cols, expected = duck(sql, base)
    got = [tuple(r) for r in frame.select(*cols).collect()]
    diff = rows_differ(got, expected, digits)
    if diff and close_rows(got, expected):
        return []
    return diff

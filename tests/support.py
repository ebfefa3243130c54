"""Helpers shared by the tests: DuckDB over the feed tables and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

FEEDS = ("call_log", "brokers", "stocks", "stock_prices", "fx_rates", "price_updates", "past_investors", "new_investors")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _sort_key(row):
    # Floats are rounded for ordering so rows that compare equal sort alike.
    return tuple(
        (0, "") if v is None else (1, f"{v:.6e}") if isinstance(v, float) else (1, str(v)) for v in row
    )


def diff(got: tuple[list[str], list[tuple]], want: tuple[list[str], list[tuple]], limit: int = 5) -> list[str]:
    """Differences between two results, as readable lines; empty when they agree."""
    problems = []
    if got[0] != want[0]:
        problems.append(f"columns {got[0]} != {want[0]}")
        return problems
    a, b = sorted(got[1], key=_sort_key), sorted(want[1], key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    bad = 0
    for ra, rb in zip(a, b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            bad += 1
            if bad <= limit:
                problems.append(f"got {ra}\n   want {rb}")
    if bad:
        problems.append(f"{bad} differing row(s)")
    return problems

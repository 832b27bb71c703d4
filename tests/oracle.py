"""Compare a Spark job's result with the rows its reference SQL returns in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = (
    "customer_orders runner_orders pizza_recipes pizza_toppings subscriptions customer_nodes "
    "customer_transactions weekly_sales web_events users page_hierarchy interest_metrics interest_map "
    "lineitem orders part customer runners ratings"
).split()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_matches(df, sql: str, data_dir: str, ordered: bool = False, min_rows: int = 1):
    """Spark rows of ``df`` equal DuckDB rows of ``sql`` (as multisets unless ``ordered``)."""
    con = duck(data_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert len(got) >= min_rows, "empty result"
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), f"row {g} != {e}"

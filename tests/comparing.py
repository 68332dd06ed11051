"""Helpers to compare a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from dabba.sources.schemas import SCHEMAS
from dabba.sources.tables import table_path


def normalize(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{round(v, 3):.3f}" if isinstance(v, float) else repr(v)) for v in row
    )


def normalized(rows) -> list[tuple]:
    out = [tuple(normalize(v) for v in row) for row in rows]
    return sorted(out, key=_sort_key)


def assert_same_rows(actual, expected, *, rel=1e-9, abs_tol=1e-6):
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, (int, float)) and isinstance(ve, (int, float)) and not isinstance(va, bool):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over views named after the tables under ``root``."""
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con.execute(sql).fetchall()

"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable

import duckdb

from pitwall.schemas import INPUT_TABLES


def canonical(value):
    """A hashable, order-free form of a result value; floats to 9 digits."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9) + 0.0
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dict):
        return ("map", tuple(sorted(((canonical(k), canonical(v)) for k, v in value.items()), key=repr)))
    if hasattr(value, "asDict"):
        return canonical(value.asDict())
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, (datetime.date, datetime.datetime)):
        return value.isoformat()
    return value


def canonical_rows(rows: Iterable) -> list:
    return sorted((tuple(canonical(v) for v in tuple(r)) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()

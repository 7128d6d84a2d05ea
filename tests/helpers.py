"""Multiset comparison of result rows, with doubles compared to a relative tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["ticks", "tick_topic", "bronze_lines", "ticker_frames", "alert_state"]


def _key(v):
    """A sort key in which doubles are coarsely rounded, so nearly equal values sort together."""
    if v is None:
        return (0,)
    if isinstance(v, bool):
        return (1, v)
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        if math.isinf(v):
            return (2, "inf" if v > 0 else "-inf")
        return (3, float(f"{v:.6g}"))
    if isinstance(v, datetime.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (5, bytes(v))
    return (6, v)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return _key(a) == _key(b)


def canon(rows) -> list:
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(_key(x) for x in r))


def assert_same_rows(actual, expected, label: str = "") -> None:
    """Equal as multisets; doubles equal to a relative tolerance of 1e-9, NaN equal to NaN."""
    a, b = canon(actual), canon(expected)
    assert len(a) == len(b), f"{label}: {len(a)} rows vs {len(b)} expected"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y)):
            raise AssertionError(f"{label}: first difference {x} vs expected {y}")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    res = duck(folder).execute(sql)
    return [d[0] for d in res.description], res.fetchall()

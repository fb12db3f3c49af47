"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb


def normalise(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) if abs(value) < 1e6 else float(f"{value:.{digits}e}")
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if hasattr(value, "item"):
        return normalise(value.item(), digits)
    return value


def bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(normalise(v, digits) for v in row) for row in rows)


def duckdb_rows(sql: str, data_dir: str, names) -> list[tuple]:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _split(row):
    exact, approx = [], []
    for v in row:
        if hasattr(v, "item") and not isinstance(v, (str, bytes)):
            v = v.item()
        if isinstance(v, float):
            approx.append(v)
            exact.append("~")
        else:
            exact.append(normalise(v))
    return tuple(exact), tuple(approx)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=rel)


def assert_same_bag(spark_df, expected_rows, digits: int = 9, rel: float = 1e-9):
    """Rows equal as bags; floating-point columns compared with a relative tolerance."""
    got_rows = [tuple(r) for r in spark_df.collect()]
    got, want = {}, {}
    for rows, into in ((got_rows, got), (expected_rows, want)):
        for row in rows:
            key, approx = _split(row)
            into.setdefault(key, []).append(approx)
    missing = [k for k in want if len(want[k]) != len(got.get(k, []))]
    extra = [k for k in got if k not in want]
    assert not missing and not extra, (
        f"rows differ: missing {missing[:5]}; extra {extra[:5]}; counts got {len(got_rows)} want {len(expected_rows)}"
    )
    for key, values in want.items():
        for a, b in zip(sorted(values, key=repr), sorted(got[key], key=repr)):
            assert all(_close(x, y, rel) for x, y in zip(a, b)), f"{key}: want {a}, got {b}"

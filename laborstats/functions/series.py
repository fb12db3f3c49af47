"""Decoding of 13-character series ids such as ``CES9000000010``.

Layout: ``CE``, the seasonal adjustment flag (``S`` adjusted, ``U`` not),
the two-digit sector code, a six-digit industry code and a two-digit
measure code (``01`` all employees, ``06`` production employees,
``10`` women employees).  Parts are plain substrings, so short or malformed
ids give shorter or empty parts rather than errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_EMPLOYEES = "01"
PRODUCTION_EMPLOYEES = "06"
WOMEN_EMPLOYEES = "10"
WOMEN_IN_GOVERNMENT = "CES9000000010"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def adjustment_flag(series_id: Column | str = "series_id") -> Column:
    """Character 3: ``S`` for seasonally adjusted, ``U`` for unadjusted."""
    return F.substring(_col(series_id), 3, 1)


def sector_code(series_id: Column | str = "series_id") -> Column:
    """Characters 4-5, the supersector code (leading zeros kept)."""
    return F.substring(_col(series_id), 4, 2)


def industry_code(series_id: Column | str = "series_id") -> Column:
    """Characters 6-11, the detailed industry code."""
    return F.substring(_col(series_id), 6, 6)


def measure_code(series_id: Column | str = "series_id") -> Column:
    """The last two characters, the data type (measure) code."""
    return F.right(_col(series_id), F.lit(2))


def twin_base_id(series_id: Column | str = "series_id") -> Column:
    """The id with the adjustment flag replaced by ``_``; adjusted and
    unadjusted twins share it."""
    s = _col(series_id)
    return F.overlay(s, F.lit("_"), F.lit(3), F.lit(1))

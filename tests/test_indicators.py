"""The history of published figures, and the briefing of a release."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from laborstats.plans.indicators import release_briefing
from laborstats.schemas import FILE_LINES, OBSERVATIONS, SECTORS

HEADER = "series_id\tyear\tperiod\tvalue\tfootnote_codes"


def day(month: int, n: int = 1) -> dt.datetime:
    return dt.datetime(2026, month, n, tzinfo=dt.timezone.utc)


def delivered(spark, files):
    rows = [(name, i, line, at) for name, at, lines in files for i, line in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, FILE_LINES)


def test_briefing_gives_the_change_and_its_revision(spark):
    a, b = "CES0500000001", "CES0600000001"
    obs = spark.createDataFrame(
        [(a, 2025, "M12", D(10), None), (a, 2026, "M01", D(12), None), (b, 2026, "M01", D(3), None)], OBSERVATIONS)
    lines = delivered(spark, [("a", day(3), [f"{a}\t2026\tM01\t13\t", f"{a}\t2026\tM02\t20\t"]),
                              ("later", day(5), [f"{a}\t2026\tM03\t99\t"])])
    sectors = spark.createDataFrame([("05", "Private"), ("05", "All private")], SECTORS)
    rows = release_briefing(obs, lines, sectors, day(2), day(4)).collect()
    assert [tuple(r) for r in rows] == [("05", "Private", 2026, 2, D(7), D(3), D(2), D(1))]

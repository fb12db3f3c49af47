"""Constraint checks on hand-built rows, including odd ones."""

from __future__ import annotations

from decimal import Decimal

import pytest

from laborstats.plans import quality
from laborstats.schemas import OBSERVATIONS
from pyspark.sql.types import StructType


def rows(spark, data):
    loose = StructType([f.__class__(f.name, f.dataType, True) for f in OBSERVATIONS.fields])
    return spark.createDataFrame(data, loose)


def test_first_broken_rule_in_order(spark):
    df = rows(spark, [
        ("CES9000000010", 2020, "M01", Decimal("1"), None),
        (None, None, "M01", Decimal("1"), None),
        ("CES9000000010", None, None, None, None),
        ("CES9000000010", 2020, "M14", Decimal("1"), None),
        ("CES9000000010", 2020, "Q01", Decimal("1"), None),
        ("CES90000000", 2020, "M13", Decimal("1"), None),
        ("XES9000000010", 2020, "M05", Decimal("1"), "P"),
        ("XES9000000010", 2020, "M05", Decimal("1"), "P"),
    ])
    got = sorted((r.series_id or "", r.reason) for r in quality.validate_observations(df).collect())
    assert got == sorted([("", "null_series_id"), ("CES9000000010", "null_year"),
                          ("CES9000000010", "bad_period"), ("CES9000000010", "bad_period"),
                          ("CES90000000", "bad_series_id"), ("XES9000000010", "bad_series_id"),
                          ("XES9000000010", "bad_series_id")])


def test_enforcement_fails_or_quarantines(spark):
    good = ("CES9000000010", 2020, "M01", Decimal("1"), None)
    df = rows(spark, [good, ("CES9000000010", 2020, "M00", Decimal("1"), None)])
    with pytest.raises(quality.ConstraintViolation):
        quality.enforce_constraints(df)
    valid, bad = quality.enforce_constraints(df, on_violation="quarantine")
    assert [tuple(r) for r in valid.collect()] == [good]
    assert [r.reason for r in bad.collect()] == ["bad_period"]


def test_duplicates_treat_null_footnotes_as_equal(spark):
    df = rows(spark, [
        ("CES1000000001", 2020, "M01", Decimal("1"), None),
        ("CES1000000001", 2020, "M01", Decimal("1"), None),
        ("CES1000000001", 2020, "M02", Decimal("1"), None),
        ("CES1000000001", 2020, "M02", Decimal("1"), "P"),
        ("CES1000000001", 2020, "M03", Decimal("1"), "P"),
        ("CES1000000001", 2020, "M03", Decimal("2"), "P"),
        ("CES1000000001", 2020, "M04", Decimal("2"), "P"),
    ])
    got = {r.period: (r.copies, r.distinct_values, r.conflicting) for r in quality.duplicate_observations(df).collect()}
    assert got == {"M01": (2, 1, False), "M02": (2, 1, True), "M03": (2, 2, True)}

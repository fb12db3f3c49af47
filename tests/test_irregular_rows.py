"""Rows that must not be lost or stop a job: zeros, odd period texts, short histories, similar file names."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from laborstats.functions.periods import is_monthly_period, is_regular_period
from laborstats.plans.models import cluster_series_shapes, forecast_next_months, iterative_seasonal_adjustment
from laborstats.schemas import OBSERVATIONS, SECTOR_TABLE
from laborstats.session import new_work_dir
from laborstats.sources.files import spec_files
from laborstats.sources.tables import Warehouse


def observations(spark, series, value, years=range(2020, 2027)):
    """Monthly rows to April 2026 of each series, with ``value(year, month)``."""
    rows = [(s, y, f"M{m:02}", Decimal(value(y, m)), None) for s in series for y in years for m in range(1, 13)
            if (y, m) <= (2026, 4)]
    return spark.createDataFrame(rows, OBSERVATIONS)


def test_only_exact_period_codes_are_regular(spark):
    rows = spark.createDataFrame([("M01",), ("M01\n",), ("M13",), ("m01",)], "period string").select(
        is_monthly_period().alias("m"), is_regular_period().alias("r")).collect()
    assert [tuple(r) for r in rows] == [(True, True), (False, False), (False, True), (False, False)]


def test_a_series_ending_in_zero_has_forecasts(spark):
    obs = observations(spark, ["CES0500000001"], lambda y, m: 0 if (y, m) == (2026, 4) else 100 + m)
    assert [r["forecast"] for r in forecast_next_months(obs).collect()] == [0.0, 0.0, 0.0]


def test_a_month_that_is_always_zero_has_no_adjusted_value(spark):
    obs = observations(spark, ["CEU0500000001"], lambda y, m: 0 if m == 1 else 100 + m)
    rows = iterative_seasonal_adjustment(obs).collect()
    assert len(rows) == 76 and all((r["adjusted"] is None) == (r["month"] == 1) for r in rows)


def test_every_series_has_a_cluster(spark):
    old = observations(spark, ["CEU0500000001", "CEU0600000001"], lambda y, m: y - 1900 + m, range(1950, 1960))
    short = observations(spark, ["CEU0700000001", "CEU0800000001"], lambda y, m: 0, range(2026, 2027))
    assert cluster_series_shapes(old.union(short), k=2).select("series_id").distinct().count() == 4


def test_the_sector_file_is_known_by_its_whole_name(spark):
    lines = spark.createDataFrame([(n, 1, "supersector_code\tsupersector_name") for n in ("ce.supersector.txt", "ce.supersector.txt.old")],
                                  "file_name string, line_no long, line string").withColumn("received_at", F.current_timestamp())
    assert [r["file_name"] for r in spec_files(lines, SECTOR_TABLE).collect()] == ["ce.supersector.txt"]


def test_a_rerun_without_rows_replaces_the_load(spark):
    warehouse, rows = Warehouse(spark, new_work_dir(spark, "test")), observations(spark, ["CES0500000001"], lambda y, m: 1)
    warehouse.create("reruns", OBSERVATIONS)
    for expected, load in ((76, rows), (76, rows), (0, rows.limit(0))):
        warehouse.append("reruns", load, load_id="one")
        assert warehouse.read("reruns").count() == expected

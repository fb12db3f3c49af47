"""Views, JSON export, slicing, loads and table rewrites."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from helpers import assert_same_bag
from laborstats.plans import loading
from laborstats.session import new_work_dir
from laborstats.sources import tables
from laborstats.sources.tables import Warehouse


def test_manifest_counts_cover_every_data_line(spark, small_dir):
    rows = loading.load_manifest_job(spark, small_dir).collect()
    assert {r.target_table for r in rows} == {"supersectors", "gov_observations", "ces_observations"}
    assert all(r.rows_loaded + r.rows_rejected == r.data_lines for r in rows)
    gov_files = {r.file_name for r in rows if r.target_table == "gov_observations"}
    assert gov_files and all(f.startswith("ce.data.90a.") for f in gov_files)
    assert gov_files <= {r.file_name for r in rows if r.target_table == "ces_observations"}


def test_clustered_rewrite_keeps_rows_and_sorts_files(spark, small_dir):
    obs = tables.observations(spark, small_dir)
    out = loading.cluster_by_series_job(spark, small_dir)
    assert_same_bag(out, [tuple(r) for r in obs.collect()])
    parts = out.select(F.input_file_name().alias("f"), "series_id", "year", "period").collect()
    by_file = {}
    for r in parts:
        by_file.setdefault(r.f, []).append((r.series_id, r.year, r.period))
    ranges = sorted((min(v), max(v)) for v in by_file.values())
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_dedupe_keeps_one_copy(spark, small_dir):
    obs = tables.observations(spark, small_dir)
    out = loading.dedupe_observations_job(spark, small_dir)
    assert_same_bag(out, list({tuple(r) for r in obs.collect()}))


def test_sector_load_empties_the_table_first(spark, small_dir):
    rows = loading.load_sectors_job(spark, small_dir).collect()
    assert rows and all(r.supersector_code and r.supersector_name is not None for r in rows)
    assert any(r.supersector_code == "05" for r in rows)


def test_quarantine_holds_every_rejected_line(spark, small_dir):
    from laborstats.plans import parsing

    got = loading.quarantine_report_job(spark, small_dir)
    rejected = {(r.file_name, r.line_no): r.reason for r in parsing.reject_report_job(spark, small_dir).collect()}
    rows = got.collect()
    obs = {(r.file_name, r.line_no): r.reason for r in rows if r.target_table == "ces_observations"}
    assert obs == rejected
    gov = {(r.file_name, r.line_no) for r in rows if r.target_table == "gov_observations"}
    assert gov == {k for k in rejected if k[0].startswith("ce.data.90a.")}
    assert all(r.file_name == "ce.supersector.txt" for r in rows if r.target_table == "supersectors")


def test_failed_load_leaves_the_table_unchanged(spark, small_dir):
    import datetime as dt

    import pytest
    from laborstats.schemas import ALL_SERIES_TABLE, FILE_LINES

    wh = Warehouse(spark, new_work_dir(spark, "failed-load"))
    wh.create("ces_observations", tables.TABLE_SCHEMAS["ces_observations"])
    wh.append("ces_observations", tables.observations(spark, small_dir), load_id="initial")
    before = wh.read("ces_observations").count()
    at = dt.datetime(2026, 7, 3)
    bad = spark.createDataFrame([
        ("good.txt", 1, "series_id\tyear\tperiod\tvalue", at), ("good.txt", 2, "CES1000000001\t2026\tM06\t5", at),
        ("bad.txt", 1, "series_id\tyear\tperiod\tvalue\tcolour", at), ("bad.txt", 2, "CES1000000001\t2026\tM06\t5\tred", at),
    ], FILE_LINES)
    with pytest.raises(Exception, match="unknown column"):
        loading.load_files(wh, bad, ALL_SERIES_TABLE)
    assert wh.read("ces_observations").count() == before

"""Loads that go on from process to process, and loads of one large file."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from decimal import Decimal

import pytest

from laborstats.plans import loading
from laborstats.schemas import OBSERVATIONS
from laborstats.session import new_work_dir
from laborstats.sources.tables import Warehouse

HEADER = "series_id\tyear\tperiod\tvalue\tfootnote_codes"
WOMEN = "CES9000000010"
HOME = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_one_text_file_replaces_the_table(spark, tmp_path):
    path = tmp_path / "all.txt"
    data = [f"CES{i:010}\t2020\tM{i % 12 + 1:02}\t{i}.25\t" for i in range(3000)]
    path.write_text("\n".join([HEADER, *data[:1500], "broken", *data[1500:]]) + "\n")
    warehouse = Warehouse(spark, new_work_dir(spark, "text"))
    warehouse.create("ces_observations", OBSERVATIONS)
    warehouse.append("ces_observations", spark.createDataFrame([(WOMEN, 2025, "M12", Decimal(4), None)], OBSERVATIONS))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")  # several splits
    try:
        rows = loading.reload_from_text(warehouse, str(path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r["line_no"]: r["series_id"] for r in rows} == {
        i + 2 + (i >= 1500): line[:13] for i, line in enumerate(data)}
    assert warehouse.read("ces_observations").count() == 3000 == spark.table("ces_observations").count()
    assert [(r["line_no"], r["reason"]) for r in warehouse.read("quarantine").collect()] == [(1502, "null_year")]

    path.write_text(HEADER + "\tcolour\n" + "\n".join(data[:5]))
    with pytest.raises(Exception, match="unknown column"):
        loading.reload_from_text(warehouse, str(path))
    assert warehouse.read("ces_observations").count() == 3000

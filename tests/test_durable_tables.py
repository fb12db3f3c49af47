"""Tables that outlive their session, and text files read in splits and streamed."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from laborstats.schemas import OBSERVATIONS
from laborstats.session import new_work_dir
from laborstats.sources.files import read_text_files
from laborstats.sources.tables import Warehouse

HEADER = "series_id\tyear\tperiod\tvalue\tfootnote_codes"
WOMEN = "CES9000000010"


def row(month: str, value: int) -> tuple:
    return (WOMEN, 2026, month, Decimal(value), None)


def test_another_session_finds_the_newest_version(spark):
    root = new_work_dir(spark, "durable")
    first = Warehouse(spark, root)
    first.create("ces_observations", OBSERVATIONS)
    first.append("ces_observations", spark.createDataFrame([row("M01", 1)], OBSERVATIONS), load_id="a")
    first.replace("ces_observations", spark.createDataFrame([row("M02", 2)], OBSERVATIONS))

    other = spark.newSession()
    later = Warehouse(other, root)
    assert not later.has("supersectors")
    later.append("ces_observations", other.createDataFrame([row("M03", 3)], OBSERVATIONS), load_id="b")
    assert sorted(r["period"] for r in later.read("ces_observations").collect()) == ["M02", "M03"]
    assert first.read("ces_observations").count() == 2


def test_lines_are_numbered_across_splits(spark, tmp_path):
    for name, size in (("a b#1.txt", 5000), ("short.txt", 1)):
        (tmp_path / name).write_bytes("".join(f"line {i}\r\n" for i in range(1, size + 1)).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        rows = read_text_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 5001 and {r["file_name"] for r in rows} == {"a b#1.txt", "short.txt"}
    assert all(r["line"] == f"line {r['line_no']}" for r in rows)


def test_a_failed_rerun_keeps_the_rows_of_the_first_run(spark):
    tables = Warehouse(spark, new_work_dir(spark, "rerun"))
    tables.create("ces_observations", OBSERVATIONS)
    rows = spark.createDataFrame([row(f"M0{m}", m) for m in range(1, 10)], OBSERVATIONS)
    tables.append("ces_observations", rows, load_id="day")
    tables.append("ces_observations", rows.limit(1), load_id="other day")
    broken = rows.withColumn("value", F.when(F.col("value") > 8, F.raise_error(F.lit("lost"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="lost"):
        tables.append("ces_observations", broken.repartition(3), load_id="day")
    assert tables.read("ces_observations").count() == 10
    tables.append("ces_observations", rows.limit(0), load_id="day")
    assert tables.read("ces_observations").count() == 1 == spark.table("ces_observations").count()


def test_another_process_reads_the_tables(spark):
    root = new_work_dir(spark, "process")
    tables = Warehouse(spark, root)
    tables.create("ces_observations", OBSERVATIONS)
    tables.append("ces_observations", spark.createDataFrame([row("M01", 1)], OBSERVATIONS))
    tables.replace("ces_observations", spark.createDataFrame([row("M02", 2), row("M03", 3)], OBSERVATIONS))
    read = ("import sys; from laborstats.session import build_session; from laborstats.sources.tables import Warehouse; "
            "tables = Warehouse(build_session('local[1]'), sys.argv[1]); "
            "print('rows', sorted(r['period'] for r in tables.read('ces_observations').collect()))")
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", read, root], cwd=home, capture_output=True, text=True, timeout=300)
    assert "rows ['M02', 'M03']" in done.stdout, done.stderr[-2000:]

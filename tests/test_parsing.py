"""The file parser against a line-at-a-time statement of its rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from line_parser import parse_files
from laborstats.plans import parsing
from laborstats.schemas import FILE_LINES, SECTOR_TABLE
from laborstats.sources import tables
from laborstats.sources.files import accepted_rows, parse_lines, rejected_lines

T0 = dt.datetime(2026, 1, 1, 12, 0)
HEADER = "series_id        \tyear\tperiod\t       value\tfootnote_codes"

# Invented lines covering the irregular shapes delivered files contain.
ODD_LINES = [
    "K1    \t2001\tM01\t     12.5\t",
    "K1\t2001\tM01\t7\tP",
    "K1\t2001\tM01\t\tP",
    "K1  2001  M01  7",
    "\t2001\tM01\t7\tP",
    "K1\t2001\tM01\t7\tP\tX",
    "K1\t2001\tM01\t-",
    "K1\t2001.0\tM01\t7",
    "K1\t2001\tM01\t1.23456",
    "",
    "K1\t2001\tM01\t1,234.5",
    "K1   \t2001\tM01\t7",
    '"K""1"\t2001\tM01\t7',
    '""\t2001\tM01\t7',
    "K1\t99999999999\tM01\t7",
    "K1\t2001\tM 01\t7",
    HEADER,
    "   ",
    "K1\t+2001\tM01\t-7.5\t",
    "K1\t2001\tM01\t123456789012345\t",
]


def lines_df(spark, files: dict[str, list[str]]):
    rows = []
    for i, (name, lines) in enumerate(files.items()):
        for no, line in enumerate(lines, start=1):
            rows.append((name, no, line, T0 + dt.timedelta(hours=i)))
    return spark.createDataFrame(rows, FILE_LINES)


@pytest.mark.parametrize("dialect", ["aligned", "tab"])
def test_odd_lines_match_line_at_a_time_rules(spark, dialect):
    files = {
        "obs.txt": [HEADER, *ODD_LINES],
        "reordered.txt": ["series_id\tperiod\tyear\tvalue", "K2      M02  2002        3.5", "K2\tM03\t2002\t4"],
        "header_only.txt": [HEADER],
        "names.txt": ["supersector_code\tsupersector_name", "11\tAlpha"],
    }
    df = lines_df(spark, files)
    want_ok, want_bad = parse_files([(r.file_name, r.line_no, r.line) for r in df.collect()], dialect)
    parsed = parse_lines(df, dialect=dialect)
    got_ok = {(r.file_name, r.line_no): (r.series_id, r.year, r.period, r.value, r.footnote_codes)
              for r in accepted_rows(parsed).collect()}
    got_bad = {(r.file_name, r.line_no): r.reason for r in rejected_lines(parsed).collect()}
    assert got_ok == want_ok
    assert got_bad == want_bad


def test_documented_cases(spark):
    df = lines_df(spark, {"obs.txt": [HEADER, *ODD_LINES]})
    ok = {r.line_no: r for r in accepted_rows(parse_lines(df, dialect="aligned")).collect()}
    bad = {r.line_no: r.reason for r in rejected_lines(parse_lines(df, dialect="aligned")).collect()}
    assert ok[2].value == Decimal("12.5") and ok[2].footnote_codes is None
    assert bad[4] == "bad_value"           # the footnote shifts into value
    assert ok[5].series_id == "K1" and ok[5].year == 2001
    assert bad[6] == "bad_year"            # an empty first field is lost
    assert bad[7] == "too_many_fields"
    assert bad[9] == "bad_year" and bad[10] == "bad_value"
    assert bad[11] == "null_series_id"     # blank line
    assert ok[14].series_id == 'K"1'
    assert ok[15].series_id == ""          # a quoted empty field is not NULL
    assert 18 not in ok and 18 not in bad  # a repeated header is skipped
    assert ok[20].year == 2001 and ok[20].value == Decimal("-7.5")
    assert bad[21] == "bad_value"          # 15 integer digits


def test_unknown_header_column_fails(spark):
    df = lines_df(spark, {"bad.txt": ["series_id\tyear\tperiod\tvalue\tcolour", "K1\t2001\tM01\t7\tred"]})
    with pytest.raises(Exception, match="unknown column"):
        parse_lines(df).collect()


def test_sector_file_rules(spark):
    # Invented sector names.
    df = lines_df(spark, {"ce.supersector.txt": [
        "supersector_code\tsupersector_name", "05\tPrivate  payrolls", "11\tAlpha beta",
        '12\t"x""y"', "13\t\"\"", "14\tTrailing   ", "",
    ]})
    parsed = parse_lines(df, SECTOR_TABLE, "aligned")
    ok = {r.line_no: (r.supersector_code, r.supersector_name) for r in accepted_rows(parsed, SECTOR_TABLE).collect()}
    bad = {r.line_no: r.reason for r in rejected_lines(parsed).collect()}
    assert bad == {2: "too_many_fields", 7: "null_supersector_code"}
    assert ok == {3: ("11", "Alpha beta"), 4: ("12", 'x"y'), 5: ("13", ""), 6: ("14", "Trailing")}


@pytest.mark.parametrize("dialect", ["aligned", "tab"])
def test_delivered_files_match_line_at_a_time_rules(spark, small_dir, dialect):
    raw = duckdb.sql(f"SELECT file_name, line_no, line FROM '{small_dir}/file_lines.parquet'").fetchall()
    want_ok, want_bad = parse_files(raw, dialect)
    lines = tables.file_lines(spark, small_dir)
    parsed = parse_lines(lines, dialect=dialect)
    got_ok = {(r.file_name, r.line_no): (r.series_id, r.year, r.period, r.value, r.footnote_codes)
              for r in accepted_rows(parsed).collect()}
    assert got_ok == want_ok
    got_bad = {(r.file_name, r.line_no): r.reason for r in rejected_lines(parsed).collect()}
    assert got_bad == want_bad


def test_dialect_disagreements_are_exactly_the_differing_lines(spark, small_dir):
    raw = duckdb.sql(f"SELECT file_name, line_no, line FROM '{small_dir}/file_lines.parquet'").fetchall()
    a_ok, a_bad = parse_files(raw, "aligned")
    t_ok, t_bad = parse_files(raw, "tab")
    keys = set(a_ok) | set(a_bad)
    want = {k for k in keys if a_ok.get(k) != t_ok.get(k)}
    got = {(r.file_name, r.line_no) for r in parsing.dialect_disagreements_job(spark, small_dir).collect()}
    assert got == want


def test_reading_text_files_numbers_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text(HEADER + "\nK1\t2001\tM01\t7\t\n\nK2\t2001\tM02\t8")
    (tmp_path / "b.txt").write_text(HEADER + "\r\nK3\t2001\tM01\t9\r\n")
    from laborstats.sources.files import read_text_files

    rows = sorted((r.file_name, r.line_no, r.line) for r in read_text_files(spark, str(tmp_path)).collect())
    assert rows == [
        ("a.txt", 1, HEADER), ("a.txt", 2, "K1\t2001\tM01\t7\t"), ("a.txt", 3, ""),
        ("a.txt", 4, "K2\t2001\tM02\t8"), ("b.txt", 1, HEADER), ("b.txt", 2, "K3\t2001\tM01\t9"),
    ]


@pytest.mark.parametrize("dialect", ["aligned", "tab"])
def test_render_then_parse_returns_the_table(spark, small_dir, dialect):
    """The table written out as a padded delivery parses back to the same rows."""
    from pyspark.sql import functions as F

    from helpers import assert_same_bag

    obs = tables.observations(spark, small_dir)
    numbered = obs.withColumn("line_no", F.monotonically_increasing_id() + 2)
    body = numbered.select(
        F.lit("render.txt").alias("file_name"), "line_no",
        F.concat_ws("\t", F.rpad("series_id", 17, " "), F.col("year").cast("string"), "period",
                    F.lpad(F.col("value").cast("string"), 12, " "),
                    F.coalesce("footnote_codes", F.lit(""))).alias("line"),
        F.lit(T0).cast("timestamp").alias("received_at"))
    header = spark.createDataFrame([("render.txt", 1, HEADER, T0)], FILE_LINES)
    parsed = parse_lines(header.unionByName(body), dialect=dialect)
    assert rejected_lines(parsed).count() == 0
    back = accepted_rows(parsed).drop("file_name", "line_no")
    assert_same_bag(back, [tuple(r) for r in obs.collect()])


def test_long_expressions_of_the_parser_are_compiled(spark):
    """Java compiles no method beyond 8000 bytes, so Spark must not generate longer ones."""
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    parse_lines(lines_df(spark, {"obs.txt": [HEADER, "K1\t2001\tM01\t7\tP"]}), dialect="tab")
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000

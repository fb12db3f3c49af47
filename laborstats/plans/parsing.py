"""Parsing reports over delivered observation files.

Both tokenising dialects run over the same line table.  The batch
(``aligned``) dialect splits on runs of tabs or of two or more whitespace
characters; the stream (``tab``) dialect on every tab.  See
:mod:`laborstats.sources.files` for the rules shared by both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstats.schemas import ALL_SERIES_TABLE, OBSERVATION_COLUMNS
from laborstats.sources import tables
from laborstats.sources.files import (
    LINE_COLUMNS,
    accepted_rows,
    bind_headers,
    binding_columns,
    keep_where,
    parse_bound,
    parse_lines,
    rejected_lines,
)

PARSED_COLUMNS = ["file_name", "line_no", *OBSERVATION_COLUMNS]


def parse_aligned_lines(lines: DataFrame) -> DataFrame:
    """Accepted observation rows in the batch dialect, with file and line number."""
    return accepted_rows(parse_lines(lines, ALL_SERIES_TABLE, "aligned"))


def parse_tab_lines(lines: DataFrame) -> DataFrame:
    """Accepted observation rows in the stream dialect, with file and line number."""
    return accepted_rows(parse_lines(lines, ALL_SERIES_TABLE, "tab"))


def reject_report(lines: DataFrame, dialect: str = "aligned") -> DataFrame:
    """Every rejected data line of the observation files, with the first reason."""
    return rejected_lines(parse_lines(lines, ALL_SERIES_TABLE, dialect))


def dialect_disagreements(lines: DataFrame) -> DataFrame:
    """Data lines on which the two dialects give different outcomes.

    Both dialects parse the same bound lines in one pass (one scan, no
    join): the aligned outcome is packed into a struct, then the tab parse
    runs on the same rows and the two outcomes are compared.
    """
    spec = ALL_SERIES_TABLE
    bound = bind_headers(lines, spec)
    aligned = parse_bound(bound, spec, "aligned", keep=binding_columns(spec)).select(
        *LINE_COLUMNS, *binding_columns(spec),
        F.col("reason").isNull().alias("_a_ok"),
        F.struct(*OBSERVATION_COLUMNS).alias("_a_row"),
    )
    both = parse_bound(aligned, spec, "tab", keep=["_a_ok", "_a_row"]).select(
        "file_name", "line_no", "line", "_a_ok", "_a_row",
        F.col("reason").isNull().alias("_t_ok"),
        F.struct(*OBSERVATION_COLUMNS).alias("_t_row"),
    )
    differs = (F.col("_a_ok") != F.col("_t_ok")) | (
        F.col("_a_ok") & F.col("_t_ok") & ~F.col("_a_row").eqNullSafe(F.col("_t_row"))
    )
    return keep_where(both, differs, ["file_name", "line_no", "line", "_a_ok", "_t_ok"]).select(
        "file_name", "line_no", "line",
        F.col("_a_ok").alias("aligned_accepted"), F.col("_t_ok").alias("tab_accepted"),
    )


def parse_aligned_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_aligned_lines(tables.file_lines(spark, data_dir))


def parse_tab_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_tab_lines(tables.file_lines(spark, data_dir))


def reject_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reject_report(tables.file_lines(spark, data_dir))


def dialect_disagreements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dialect_disagreements(tables.file_lines(spark, data_dir))

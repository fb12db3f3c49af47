"""Intermediate stages of the loaders and reports, as inspectable jobs.

When a delivered file parses unexpectedly, or a report row looks wrong, it
helps to see each step on its own: the stripped line, the raw fields of
each dialect, the fields after trimming, collapsing, padding, nulling and
unquoting, the typed values, the measure sums before the ratio, and the
arithmetic of the ratio.  Each job here runs one such step over the whole
tables with the same column expressions the loaders and reports use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstats.functions.arithmetic import round_half_away_ratio
from laborstats.functions.cleaning import (
    WHOLLY_QUOTED,
    header_names,
    split_fields,
    strip_edges,
    tidy_field,
    tidy_split_field,
    unquote_field,
)
from laborstats.functions.periods import ANNUAL_PERIOD, month_label, month_name, month_of_period
from laborstats.functions.series import (
    ALL_EMPLOYEES,
    PRODUCTION_EMPLOYEES,
    WOMEN_IN_GOVERNMENT,
    measure_code,
    sector_code,
)
from laborstats.operators.monthly import sector_measure_sums, sector_totals
from laborstats.schemas import ALL_SERIES_TABLE
from laborstats.sources import tables
from laborstats.sources.files import (
    bind_headers,
    file_headers,
    is_observation_header,
    keep_where,
    parse_bound,
)

COLUMNS = ALL_SERIES_TABLE.columns


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.file_lines(spark, data_dir)


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line of every file after its header, repeated headers excluded."""
    headers = file_headers(lines).select("file_name", "header_line")
    joined = lines.join(F.broadcast(headers), "file_name")
    return joined.where((F.col("line_no") != 1) & (F.col("line") != F.col("header_line"))).select(
        "file_name", "line_no", "line")


def header_binding(lines: DataFrame) -> DataFrame:
    """Per file: the column names its header declares and whether it holds observations."""
    headers = lines.where(F.col("line_no") == 1)
    return headers.select(
        "file_name",
        F.array_join(header_names(F.col("line")), ",").alias("column_names"),
        F.size(header_names(F.col("line"))).alias("num_columns"),
        is_observation_header(F.col("line")).alias("observation_file"),
    )


def _bound(spark, data_dir):
    return bind_headers(_lines(spark, data_dir), ALL_SERIES_TABLE)


def _tokens(spark, data_dir, dialect):
    return _bound(spark, data_dir).select(
        "file_name", "line_no", "_width", *[f"_pos_{c}" for c in COLUMNS],
        split_fields(F.col("line"), dialect).alias("fields"))


def _bound_fields(spark, data_dir):
    """The five table columns bound by header position, trimmed and collapsed."""
    toks = _tokens(spark, data_dir, "aligned")
    return toks.select("file_name", "line_no", *[
        F.when(F.col(f"_pos_{c}") > 0, tidy_split_field(F.get(F.col("fields"), F.col(f"_pos_{c}") - 1), "aligned")).alias(c)
        for c in COLUMNS])


def scan_flat_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_lines(_lines(spark, data_dir))


def bind_header_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_binding(_lines(spark, data_dir))


def strip_line_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bound(spark, data_dir).select("file_name", "line_no", strip_edges(F.col("line")).alias("stripped"))


def split_aligned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens(spark, data_dir, "aligned").select("file_name", "line_no", "fields")


def split_tab_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens(spark, data_dir, "tab").select("file_name", "line_no", "fields")


def trim_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    toks = _tokens(spark, data_dir, "aligned")
    return toks.select("file_name", "line_no", F.transform("fields", strip_edges).alias("fields"))


def collapse_whitespace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    toks = _tokens(spark, data_dir, "aligned")
    return toks.select("file_name", "line_no", F.transform("fields", tidy_field).alias("fields"))


def pad_short_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields bound to columns by header position; missing trailing fields are NULL."""
    return _bound_fields(spark, data_dir)


def empty_to_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound fields with empty unquoted text turned into NULL (quotes still removed)."""
    return _bound_fields(spark, data_dir).select("file_name", "line_no", *[unquote_field(F.col(c)).alias(c) for c in COLUMNS])


def unquote_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines holding a quoted field, with the fields after unquoting."""
    quoted = [F.coalesce(F.col(c).startswith('"') & F.col(c).rlike(WHOLLY_QUOTED), F.lit(False)) for c in COLUMNS]
    rows = keep_where(_bound_fields(spark, data_dir), reduce(Column.__or__, quoted), ["file_name", "line_no", *COLUMNS])
    return rows.select("file_name", "line_no", *[unquote_field(F.col(c)).alias(c) for c in COLUMNS])


def cast_to_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed values and the first broken rule of every data line (batch dialect)."""
    return parse_bound(_bound(spark, data_dir), ALL_SERIES_TABLE, "aligned").drop("line", "received_at")


def enforce_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per file and reason."""
    parsed = parse_bound(_bound(spark, data_dir), ALL_SERIES_TABLE, "aligned")
    return keep_where(parsed, F.col("reason").isNotNull(), ["file_name", "reason"]).groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"))


def filter_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = tables.observations(spark, data_dir)
    return obs.where(F.col("series_id") == WOMEN_IN_GOVERNMENT)


def exclude_annual_job(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = tables.observations(spark, data_dir)
    return obs.where(F.col("period") != ANNUAL_PERIOD)


def filter_measure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = tables.observations(spark, data_dir)
    return obs.where(F.col("series_id").endswith(ALL_EMPLOYEES))


def _pair_sums(obs: DataFrame) -> DataFrame:
    return sector_measure_sums(obs, {"all_employees": ALL_EMPLOYEES, "production_employees": PRODUCTION_EMPLOYEES})


def align_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-employee totals with the production totals of the same sector and
    month beside them (NULL where production is missing), as the left join of
    the ratio report gives them; computed in one aggregation."""
    sums = _pair_sums(tables.observations(spark, data_dir)).where(F.col("all_employees").isNotNull())
    return sums.select("category", month_label("year", "month").alias("date"),
                       "all_employees", "production_employees")


def drop_null_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector-months the ratio report leaves out because a measure is missing."""
    sums = _pair_sums(tables.observations(spark, data_dir))
    return sums.where(F.col("all_employees").isNull() | F.col("production_employees").isNull()).select(
        "category", month_label("year", "month").alias("date"), "all_employees", "production_employees")


def lookup_sector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector codes used by series, with their names (NULL when unknown, repeated when listed twice)."""
    codes = tables.observations(spark, data_dir).select(sector_code("series_id").alias("category")).distinct()
    names = tables.sectors(spark, data_dir).select(
        F.col("supersector_code").alias("category"), F.col("supersector_name").alias("sectorName"))
    return codes.join(names, "category", "left")


def sum_all_employees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_totals(tables.observations(spark, data_dir), ALL_EMPLOYEES).select(
        "category", "date", F.col("total").alias("all_employees"))


def sum_production_employees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_totals(tables.observations(spark, data_dir), PRODUCTION_EMPLOYEES).select(
        "category", "date", F.col("total").alias("production_employees"))


def sort_sector_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sum_all_employees_job(spark, data_dir).orderBy("category", "date")


def series_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct series ids with their sector and measure codes."""
    obs = tables.observations(spark, data_dir).select("series_id").distinct()
    return obs.select("series_id", sector_code("series_id").alias("sector_code"),
                      measure_code("series_id").alias("measure_code"))


def month_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (year, period) read by the reports with its digits, month, name and label."""
    obs = tables.observations(spark, data_dir).where(F.col("period") != ANNUAL_PERIOD)
    keys = obs.select("year", "period").distinct()
    month = month_of_period("period")
    return keys.select("year", "period", F.substr("period", F.lit(2)).alias("digits"),
                       month.alias("month"), month_name(month).alias("month_name"),
                       month_label("year", month).alias("date"))


def ratio_arithmetic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and month: the supervisory count, the decimal ratio and the rounded rate."""
    sums = _pair_sums(tables.observations(spark, data_dir)).where(
        F.col("all_employees").isNotNull() & F.col("production_employees").isNotNull()
        & (F.col("all_employees") != F.col("production_employees")))
    supervisory = F.col("all_employees") - F.col("production_employees")
    return sums.select(
        "category", month_label("year", "month").alias("date"),
        supervisory.alias("supervisory"),
        (F.col("production_employees") / supervisory).alias("decimal_ratio"),
        round_half_away_ratio(F.col("production_employees"), supervisory).alias("rate"),
    )


def scan_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.observations(spark, data_dir)


# --------------------------------------------------------------------------
# Check SQL (DuckDB dialect) for the steps whose result SQL states directly.
# --------------------------------------------------------------------------
_LABEL = "strftime(make_date(2000, CAST(substr(period, 2) AS INTEGER), 1), '%B') || ' ' || CAST(year AS VARCHAR)"

ORACLE_SQL = {
    "filter_series": "SELECT * FROM ces_observations WHERE series_id = 'CES9000000010'",
    "exclude_annual": "SELECT * FROM ces_observations WHERE period <> 'M13'",
    "filter_measure": "SELECT * FROM ces_observations WHERE ends_with(series_id, '01')",
    "sum_all_employees": f"""
        SELECT substr(series_id, 4, 2), {_LABEL}, sum(value) FROM ces_observations
        WHERE ends_with(series_id, '01') AND period <> 'M13' GROUP BY substr(series_id, 4, 2), year, CAST(substr(period, 2) AS INTEGER), 2""",
    "sum_production_employees": f"""
        SELECT substr(series_id, 4, 2), {_LABEL}, sum(value) FROM ces_observations
        WHERE ends_with(series_id, '06') AND period <> 'M13' GROUP BY substr(series_id, 4, 2), year, CAST(substr(period, 2) AS INTEGER), 2""",
    "sector_code": """
        SELECT DISTINCT series_id, substr(series_id, 4, 2), right(series_id, 2) FROM ces_observations""",
    "scan_table": "SELECT * FROM ces_observations",
}

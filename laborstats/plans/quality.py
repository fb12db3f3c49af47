"""Data quality checks on the loaded tables.

Constraints declared on the tables (required columns, period and series id
formats) are not enforced by Parquet storage, so these jobs find the rows
and keys that break them, reconcile the two fact tables, and describe the
completeness of every series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborstats.functions.periods import (
    ANNUAL_PERIOD,
    REGULAR_PERIODS,
    is_monthly_period,
    month_label,
    month_of_period,
)
from laborstats.functions.series import WOMEN_IN_GOVERNMENT, measure_code, sector_code
from laborstats.plans.parsing import parse_aligned_lines
from laborstats.sources import tables

KEY = ["series_id", "year", "period"]


def validate_observations(obs: DataFrame) -> DataFrame:
    """Rows breaking a declared rule, with the first broken rule as ``reason``."""
    checked = obs.select("series_id", "year", "period", "value", _first_broken_rule().alias("reason"))
    return checked.where(F.col("reason").isNotNull())


class ConstraintViolation(ValueError):
    """Raised when a table breaks its declared constraints."""


def enforce_constraints(obs: DataFrame, on_violation: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Check ``obs`` against its declared rules before it is used or stored.

    With ``on_violation='fail'`` any violating row raises
    :class:`ConstraintViolation` (one cheap job that stops at the first
    violation); with ``'quarantine'`` the valid rows and the violations (with
    their reason) are returned for separate storage.
    """
    violations = validate_observations(obs)
    if on_violation == "fail":
        first = violations.limit(1).collect()
        if first:
            raise ConstraintViolation(f"table breaks its constraints, e.g. {first[0].asDict()}")
        return obs, violations
    if on_violation != "quarantine":
        raise ValueError("on_violation must be 'fail' or 'quarantine'")
    checked = obs.select("*", _first_broken_rule().alias("_reason"))
    valid = checked.where(F.col("_reason").isNull()).drop("_reason")
    return valid, violations


def _first_broken_rule():
    rules = [
        (F.col("series_id").isNull(), "null_series_id"),
        (F.col("year").isNull(), "null_year"),
        (F.col("period").isNull(), "null_period"),
        (F.col("value").isNull(), "null_value"),
        (~F.col("period").isin(*REGULAR_PERIODS), "bad_period"),
        (~((F.length("series_id") == 13) & F.col("series_id").startswith("CE")), "bad_series_id"),
    ]
    reason = F.lit(None).cast("string")
    for test, name in reversed(rules):
        reason = F.when(test, F.lit(name)).otherwise(reason)
    return reason


def duplicate_observations(obs: DataFrame) -> DataFrame:
    """Natural keys held by two or more rows, and whether the copies agree.

    Rows are counted per key and value first, then per key, so distinct
    values need no per-key set.  Footnotes differ when their min and max
    differ, or when some copies carry one and others none.
    """
    per_value = obs.groupBy(*KEY, "value").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count("footnote_codes").alias("_with_note"),
        F.min("footnote_codes").alias("_min_note"),
        F.max("footnote_codes").alias("_max_note"),
    )
    grouped = per_value.groupBy(*KEY).agg(
        F.sum("_copies").alias("copies"),
        F.count("value").alias("distinct_values"),
        F.sum("_with_note").alias("_with_note"),
        F.min("_min_note").alias("_min_note"),
        F.max("_max_note").alias("_max_note"),
    )
    notes_differ = (F.col("_min_note") != F.col("_max_note")) | (
        (F.col("_with_note") > 0) & (F.col("_with_note") < F.col("copies"))
    )
    return grouped.where(F.col("copies") >= 2).select(
        *KEY, F.col("copies").cast("long").alias("copies"), F.col("distinct_values").cast("long").alias("distinct_values"),
        ((F.col("distinct_values") > 1) | F.coalesce(notes_differ, F.lit(False))).alias("conflicting"),
    )


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """Distinct rows over all five columns (NULL footnotes compare equal)."""
    return obs.distinct()


def _greatest_per_key(df: DataFrame, keys: list, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.max("value").alias(name))


def compare_government_sources(obs: DataFrame, gov: DataFrame) -> DataFrame:
    """Months where the two women-in-government views disagree."""
    def side(df: DataFrame, name: str) -> DataFrame:
        rows = df.where((F.col("series_id") == WOMEN_IN_GOVERNMENT) & (F.col("period") != ANNUAL_PERIOD))
        return rows.groupBy("year", month_of_period("period").alias("month")).agg(
            F.max("value").alias(name)
        )

    both = side(obs, "value_v1").join(side(gov, "value_v2"), ["year", "month"], "full_outer")
    status = (
        F.when(F.col("value_v1").isNull(), F.lit("only_v2"))
        .when(F.col("value_v2").isNull(), F.lit("only_v1"))
        .when(F.col("value_v1") != F.col("value_v2"), F.lit("different"))
    )
    return both.select(
        "year", "month", month_label("year", "month").alias("date"),
        "value_v1", "value_v2",
        (F.col("value_v2") - F.col("value_v1")).cast("decimal(19,4)").alias("difference"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())


def government_table_consistency(obs: DataFrame, gov: DataFrame) -> DataFrame:
    """Reconcile the government table with the sector-90 rows of all series."""
    left = _greatest_per_key(obs.where(sector_code("series_id") == "90"), KEY, "ces_value")
    right = _greatest_per_key(gov, KEY, "gov_value")
    both = left.join(right, KEY, "full_outer")
    status = (
        F.when(F.col("ces_value").isNull(), F.lit("only_gov"))
        .when(F.col("gov_value").isNull(), F.lit("only_ces"))
        .when(F.col("ces_value") == F.col("gov_value"), F.lit("same"))
        .otherwise(F.lit("revised"))
    )
    return both.select(*KEY, "ces_value", "gov_value", status.alias("status"))


def orphan_sector_codes(obs: DataFrame, sectors: DataFrame) -> DataFrame:
    """Sector codes used by series but missing from the sector table."""
    per_series = obs.groupBy(sector_code("series_id").alias("sector_code"), "series_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_code = per_series.groupBy("sector_code").agg(
        F.sum("_rows").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("series_count"),
    )
    known = sectors.select(F.col("supersector_code").alias("sector_code")).distinct()
    return per_code.join(known, "sector_code", "left_anti")


def sector_dimension_check(sectors: DataFrame, obs: DataFrame) -> DataFrame:
    """Per sector code: rows in the table, distinct names, and whether any series uses it."""
    dim = sectors.groupBy("supersector_code").agg(
        F.count(F.lit(1)).alias("dimension_rows"),
        F.count_distinct("supersector_name").alias("name_count"),
    )
    used = obs.select(sector_code("series_id").alias("supersector_code")).distinct() \
        .withColumn("_used", F.lit(True))
    joined = dim.join(used, "supersector_code", "left")
    return joined.select(
        "supersector_code", "dimension_rows", "name_count",
        F.coalesce(F.col("_used"), F.lit(False)).alias("has_series"),
    )


def series_coverage(obs: DataFrame) -> DataFrame:
    """Span and completeness of every series.

    Rows are first counted per ``(series_id, year, period)`` (combining
    repeats map-side); each monthly key is then one present month and each
    ``M13`` key one annual row, so the per-series step needs no distinct
    counts.
    """
    per_key = obs.groupBy("series_id", "year", "period").agg(F.count(F.lit(1)).alias("_n"))
    idx = F.when(is_monthly_period("period"), F.col("year") * 12 + F.substring("period", 2, 2).cast("int"))
    grouped = per_key.groupBy("series_id").agg(
        F.min(idx).alias("_first"),
        F.max(idx).alias("_last"),
        F.count(idx).alias("months_present"),
        F.count(F.when(F.col("period") == ANNUAL_PERIOD, F.lit(1))).alias("annual_rows"),
        F.sum("_n").alias("rows"),
    )
    span = F.coalesce(F.col("_last") - F.col("_first") + 1, F.lit(0))
    return grouped.select(
        "series_id",
        F.floor((F.col("_first") - 1) / 12).cast("int").alias("first_year"),
        ((F.col("_first") - 1) % 12 + 1).cast("int").alias("first_month"),
        F.floor((F.col("_last") - 1) / 12).cast("int").alias("last_year"),
        ((F.col("_last") - 1) % 12 + 1).cast("int").alias("last_month"),
        F.col("months_present").cast("long").alias("months_present"),
        (span - F.col("months_present")).cast("long").alias("months_missing"),
        F.col("annual_rows").cast("long").alias("annual_rows"),
        F.col("rows").cast("long").alias("rows"),
    )


def present_months(obs: DataFrame) -> DataFrame:
    """Distinct ``(series_id, idx)`` of monthly rows, ``idx = year*12 + month``."""
    return obs.where(is_monthly_period("period")).select(
        "series_id", (F.col("year") * 12 + F.substring("period", 2, 2).cast("int")).alias("idx")
    ).distinct()


def series_gaps(obs: DataFrame) -> DataFrame:
    """Maximal runs of missing months inside each series' span.

    After reducing to distinct months, a series holds at most one row per
    calendar month, so the per-series window is bounded by the calendar.
    """
    months = present_months(obs)
    w = Window.partitionBy("series_id").orderBy("idx")
    with_prev = months.select("series_id", "idx", F.lag("idx").over(w).alias("_prev"))
    gaps = with_prev.where(F.col("idx") - F.col("_prev") > 1)
    start = F.col("_prev") + 1
    end = F.col("idx") - 1
    return gaps.select(
        "series_id",
        F.floor((start - 1) / 12).cast("int").alias("gap_start_year"),
        ((start - 1) % 12 + 1).cast("int").alias("gap_start_month"),
        F.floor((end - 1) / 12).cast("int").alias("gap_end_year"),
        ((end - 1) % 12 + 1).cast("int").alias("gap_end_month"),
        (end - start + 1).cast("int").alias("months"),
    )


def annual_average_check(obs: DataFrame) -> DataFrame:
    """Stored annual averages (M13) against the mean of the year's months."""
    per_key = obs.groupBy(*KEY).agg(F.max("value").alias("value"))
    monthly = is_monthly_period("period")
    per_year = per_key.groupBy("series_id", "year").agg(
        F.max(F.when(F.col("period") == ANNUAL_PERIOD, F.col("value"))).alias("annual_value"),
        F.count(F.when(monthly, F.lit(1))).cast("int").alias("months"),
        F.sum(F.when(monthly, F.col("value"))).alias("_sum"),
    )
    with_annual = per_year.where(F.col("annual_value").isNotNull())
    # The sum is exact; dividing once in double keeps the mean and the
    # difference accurate to double precision.
    full = F.col("months") >= 12
    mean = F.col("_sum").cast("double") / F.col("months")
    difference = (F.col("annual_value") * F.col("months") - F.col("_sum")).cast("double") / F.col("months")
    return with_annual.select(
        "series_id", "year", F.col("annual_value").cast("decimal(18,4)").alias("annual_value"),
        "months", F.when(full, mean).alias("monthly_mean"), F.when(full, difference).alias("difference"),
    )


def period_and_footnote_summary(obs: DataFrame, parsed_rows: DataFrame) -> DataFrame:
    """Row counts by source, period, footnote and measure."""
    cols = ["period", "footnote_codes", measure_code("series_id").alias("measure")]
    both = obs.select(F.lit("table").alias("source"), *cols).unionByName(
        parsed_rows.select(F.lit("files").alias("source"), *cols)
    )
    counted = both.groupBy("source", "period", "footnote_codes", "measure").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.withColumn("regular", F.coalesce(F.col("period").isin(*REGULAR_PERIODS), F.lit(False)))


# --------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------
def validate_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_observations(tables.observations(spark, data_dir))


def duplicate_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_observations(tables.observations(spark, data_dir))


def compare_government_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_government_sources(tables.observations(spark, data_dir), tables.government(spark, data_dir))


def government_table_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return government_table_consistency(tables.observations(spark, data_dir), tables.government(spark, data_dir))


def orphan_sector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_sector_codes(tables.observations(spark, data_dir), tables.sectors(spark, data_dir))


def sector_dimension_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_dimension_check(tables.sectors(spark, data_dir), tables.observations(spark, data_dir))


def series_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_coverage(tables.observations(spark, data_dir))


def series_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_gaps(tables.observations(spark, data_dir))


def annual_average_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_average_check(tables.observations(spark, data_dir))


def period_and_footnote_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_and_footnote_summary(
        tables.observations(spark, data_dir), parse_aligned_lines(tables.file_lines(spark, data_dir))
    )


# --------------------------------------------------------------------------
# Check SQL (DuckDB dialect) stating what the checks return, over tables
# registered under their names; tests compare the checks with it.
# --------------------------------------------------------------------------
VALIDATE_OBSERVATIONS_SQL = """
SELECT * FROM (
  SELECT series_id, year, period, value,
         CASE WHEN series_id IS NULL THEN 'null_series_id'
              WHEN year IS NULL THEN 'null_year'
              WHEN period IS NULL THEN 'null_period'
              WHEN value IS NULL THEN 'null_value'
              WHEN NOT regexp_full_match(period, 'M(0[1-9]|1[0-3])') THEN 'bad_period'
              WHEN NOT (length(series_id) = 13 AND starts_with(series_id, 'CE')) THEN 'bad_series_id'
         END AS reason
  FROM ces_observations) WHERE reason IS NOT NULL
"""

DUPLICATE_OBSERVATIONS_SQL = """
SELECT series_id, year, period, count(*) AS copies, count(DISTINCT value) AS distinct_values,
       count(DISTINCT value) > 1 OR count(DISTINCT coalesce(footnote_codes, chr(0))) > 1 AS conflicting
FROM ces_observations GROUP BY ALL HAVING count(*) >= 2
"""

DEDUPE_OBSERVATIONS_SQL = "SELECT DISTINCT * FROM ces_observations"

COMPARE_GOVERNMENT_SOURCES_SQL = """
WITH v1 AS (SELECT year, CAST(substr(period, 2) AS INTEGER) AS month, max(value) AS value_v1
            FROM ces_observations WHERE series_id = 'CES9000000010' AND period <> 'M13' GROUP BY 1, 2),
     v2 AS (SELECT year, CAST(substr(period, 2) AS INTEGER) AS month, max(value) AS value_v2
            FROM gov_observations WHERE series_id = 'CES9000000010' AND period <> 'M13' GROUP BY 1, 2),
     j AS (SELECT coalesce(v1.year, v2.year) AS year, coalesce(v1.month, v2.month) AS month, value_v1, value_v2
           FROM v1 FULL OUTER JOIN v2 ON v1.year = v2.year AND v1.month = v2.month)
SELECT year, month, strftime(make_date(2000, month, 1), '%B') || ' ' || CAST(year AS VARCHAR) AS date,
       value_v1, value_v2, value_v2 - value_v1 AS difference,
       CASE WHEN value_v1 IS NULL THEN 'only_v2' WHEN value_v2 IS NULL THEN 'only_v1' ELSE 'different' END AS status
FROM j WHERE value_v1 IS NULL OR value_v2 IS NULL OR value_v1 <> value_v2
"""

GOVERNMENT_TABLE_CONSISTENCY_SQL = """
WITH l AS (SELECT series_id, year, period, max(value) AS v FROM ces_observations
           WHERE substr(series_id, 4, 2) = '90' GROUP BY ALL),
     r AS (SELECT series_id, year, period, max(value) AS v FROM gov_observations GROUP BY ALL)
SELECT coalesce(l.series_id, r.series_id), coalesce(l.year, r.year), coalesce(l.period, r.period),
       l.v, r.v,
       CASE WHEN l.v IS NULL THEN 'only_gov' WHEN r.v IS NULL THEN 'only_ces'
            WHEN l.v = r.v THEN 'same' ELSE 'revised' END
FROM l FULL OUTER JOIN r ON l.series_id = r.series_id AND l.year = r.year AND l.period = r.period
"""

ORPHAN_SECTOR_CODES_SQL = """
SELECT substr(series_id, 4, 2) AS sector_code, count(*) AS row_count, count(DISTINCT series_id) AS series_count
FROM ces_observations
WHERE substr(series_id, 4, 2) NOT IN (SELECT supersector_code FROM supersectors)
GROUP BY 1
"""

SECTOR_DIMENSION_CHECK_SQL = """
SELECT supersector_code, count(*) AS dimension_rows, count(DISTINCT supersector_name) AS name_count,
       supersector_code IN (SELECT substr(series_id, 4, 2) FROM ces_observations) AS has_series
FROM supersectors GROUP BY 1
"""

SERIES_COVERAGE_SQL = """
WITH m AS (SELECT series_id, year * 12 + CAST(substr(period, 2) AS INTEGER) AS idx
           FROM ces_observations WHERE regexp_full_match(period, 'M(0[1-9]|1[0-2])')),
     s AS (SELECT series_id, min(idx) AS f, max(idx) AS l, count(DISTINCT idx) AS present FROM m GROUP BY 1),
     a AS (SELECT series_id, count(DISTINCT CASE WHEN period = 'M13' THEN year END) AS annual_rows,
                  count(*) AS rows FROM ces_observations GROUP BY 1)
SELECT a.series_id, (f - 1) // 12, (f - 1) % 12 + 1, (l - 1) // 12, (l - 1) % 12 + 1,
       coalesce(present, 0), coalesce(l - f + 1 - present, 0), annual_rows, rows
FROM a LEFT JOIN s USING (series_id)
"""

SERIES_GAPS_SQL = """
WITH m AS (SELECT DISTINCT series_id, year * 12 + CAST(substr(period, 2) AS INTEGER) AS idx
           FROM ces_observations WHERE regexp_full_match(period, 'M(0[1-9]|1[0-2])')),
     p AS (SELECT series_id, idx, lag(idx) OVER (PARTITION BY series_id ORDER BY idx) AS prev FROM m)
SELECT series_id, prev // 12, prev % 12 + 1, (idx - 2) // 12, (idx - 2) % 12 + 1, idx - prev - 1
FROM p WHERE idx - prev > 1
"""

ANNUAL_AVERAGE_CHECK_SQL = """
WITH k AS (SELECT series_id, year, period, max(value) AS value FROM ces_observations GROUP BY ALL),
     y AS (SELECT series_id, year,
                  max(CASE WHEN period = 'M13' THEN value END) AS annual_value,
                  count(CASE WHEN regexp_full_match(period, 'M(0[1-9]|1[0-2])') THEN 1 END) AS months,
                  avg(CASE WHEN regexp_full_match(period, 'M(0[1-9]|1[0-2])') THEN CAST(value AS DOUBLE) END) AS mean
           FROM k GROUP BY ALL)
SELECT series_id, year, annual_value, months,
       CASE WHEN months >= 12 THEN mean END, CASE WHEN months >= 12 THEN CAST(annual_value AS DOUBLE) - mean END
FROM y WHERE annual_value IS NOT NULL
"""

ORACLE_SQL = {
    "validate_observations": VALIDATE_OBSERVATIONS_SQL,
    "duplicate_observations": DUPLICATE_OBSERVATIONS_SQL,
    "dedupe_observations": DEDUPE_OBSERVATIONS_SQL,
    "compare_government_sources": COMPARE_GOVERNMENT_SOURCES_SQL,
    "government_table_consistency": GOVERNMENT_TABLE_CONSISTENCY_SQL,
    "orphan_sector_codes": ORPHAN_SECTOR_CODES_SQL,
    "sector_dimension_check": SECTOR_DIMENSION_CHECK_SQL,
    "series_coverage": SERIES_COVERAGE_SQL,
    "series_gaps": SERIES_GAPS_SQL,
    "annual_average_check": ANNUAL_AVERAGE_CHECK_SQL,
}

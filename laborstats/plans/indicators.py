"""Sector indicators that analysts quote with each release: how widespread job
growth is, what sectors pay, and how the last months were revised."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborstats.functions.periods import is_monthly_period
from laborstats.functions.series import ALL_EMPLOYEES, adjustment_flag, measure_code, sector_code
from laborstats.operators.monthly import monthly_values
from laborstats.plans.revisions import figure_history
from laborstats.sources import tables

#: Months over which job growth is compared.
SPANS = (1, 3, 6, 12)
#: Measures of an industry: employees in thousands, weekly hours, hourly pay.
EMPLOYEES, HOURS, PAY = "01", "02", "03"
#: Instants before and after a release.
BEFORE = dt.datetime(2026, 9, 5, tzinfo=dt.timezone.utc)
AFTER = dt.datetime(2026, 10, 3, tzinfo=dt.timezone.utc)


def _adjusted_employment(rows: DataFrame) -> DataFrame:
    return rows.where((adjustment_flag("series_id") == "S") & F.col("series_id").endswith(ALL_EMPLOYEES))


def employment_diffusion_index(obs: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """The share of industries with rising employment over each of ``spans`` months.

    An industry counts in a month if it has a value there and one exactly
    ``span`` months earlier.  At 50 as many industries grow as shrink; each
    weighs the same.
    """
    by_series = Window.partitionBy("series_id").orderBy(F.col("year") * 12 + F.col("month"))
    changes = monthly_values(_adjusted_employment(obs)).select("year", "month", *[
        F.signum(F.col("value") - F.first("value").over(by_series.rangeBetween(-n, -n))).alias(f"_{n}") for n in spans])
    stacked = changes.select("year", "month", F.inline(F.array(*[
        F.struct(F.lit(n).alias("span"), F.col(f"_{n}").alias("sign")) for n in spans]))).where("sign IS NOT NULL")
    counted = stacked.groupBy("year", "month", "span").agg(
        F.count("*").alias("series"), F.count_if(F.col("sign") > 0).alias("rising"),
        F.count_if(F.col("sign") == 0).alias("unchanged"), F.count_if(F.col("sign") < 0).alias("falling"))
    return counted.withColumn("diffusion", F.lit(100.0) * (F.col("rising") + F.col("unchanged") / 2) / F.col("series"))


def sector_pay(obs: DataFrame) -> DataFrame:
    """Weekly payroll (thousands), mean weekly hours and mean hourly pay by adjustment, sector and month.

    Every industry weighs by its employment and hours; one that lacks a
    measure in a month is left out of it.
    """
    figures = {"_e": EMPLOYEES, "_h": HOURS, "_p": PAY}
    industries = (
        obs.where(is_monthly_period("period") & measure_code("series_id").isin(*figures.values()))
        .groupBy(F.expr("left(series_id, length(series_id) - 2)").alias("industry"), "year",
                 F.substring("period", 2, 2).cast("int").alias("month"))
        .agg(*[F.max(F.when(measure_code("series_id") == m, F.col("value"))).cast("double").alias(n)
               for n, m in figures.items()])
        .where("_e IS NOT NULL AND _h IS NOT NULL AND _p IS NOT NULL"))
    hours = F.sum(F.col("_e") * F.col("_h"))
    payroll = F.sum(F.col("_e") * F.col("_h") * F.col("_p"))
    return industries.groupBy(
        adjustment_flag("industry").alias("adjustment"), sector_code("industry").alias("sector_code"), "year", "month",
    ).agg(F.count("*").alias("industries"), payroll.alias("weekly_payroll"),
          F.try_divide(hours, F.sum("_e")).alias("weekly_hours"), F.try_divide(payroll, hours).alias("hourly_pay"))


def release_briefing(obs: DataFrame, lines: DataFrame, sectors: DataFrame, before: dt.datetime = BEFORE,
                     after: dt.datetime = AFTER) -> DataFrame:
    """Each sector's net employment change in the latest month known at ``after``, and
    the change of the month before, as known then and at ``before``.

    Sums cover the series that have both months.  All figures come from one
    parse of the deliveries.
    """
    history = _adjusted_employment(figure_history(obs, lines)).where(is_monthly_period("period"))

    def known(at: dt.datetime):
        valid = (F.coalesce(F.col("known_from") <= F.lit(at), F.lit(True))
                 & F.coalesce(F.col("known_until") > F.lit(at), F.lit(True)))
        return F.max(F.when(valid, F.col("value")))

    index = F.col("year") * 12 + F.substring("period", 2, 2).cast("int")
    values = history.groupBy("series_id", index.alias("at")).agg(known(before).alias("old"), known(after).alias("new"))
    last = Window.partitionBy("series_id").orderBy("at").rangeBetween(-1, -1)
    changes = values.select(sector_code("series_id").alias("sector_code"), "at", "new", *[
        (F.col(c) - F.first(c).over(last)).alias(f"{c}_change") for c in ("old", "new")])
    # one row a sector and month, so that the latest month is found among few rows
    net = changes.groupBy("sector_code", "at").agg(
        F.count("new").alias("figures"), F.sum("old_change").alias("old"), F.sum("new_change").alias("new"))
    latest = F.max(F.when(F.col("figures") > 0, F.col("at"))).over(Window.partitionBy())
    briefing = net.withColumn("latest", latest).groupBy("sector_code", "latest").agg(
        F.max(F.when(F.col("at") == F.col("latest"), F.col("new"))).alias("change"),
        F.max(F.when(F.col("at") == F.col("latest") - 1, F.col("new"))).alias("previous_change"),
        F.max(F.when(F.col("at") == F.col("latest") - 1, F.col("old"))).alias("previous_reported"),
    ).where("change IS NOT NULL")
    names = sectors.groupBy(F.col("supersector_code").alias("sector_code")).agg(
        F.max("supersector_name").alias("sector_name"))
    return briefing.join(names, "sector_code", "left").select(
        "sector_code", "sector_name", F.floor((F.col("latest") - 1) / 12).cast("int").alias("year"),
        ((F.col("latest") - 1) % 12 + 1).cast("int").alias("month"), "change", "previous_change", "previous_reported",
        (F.col("previous_change") - F.col("previous_reported")).alias("revision"))


def employment_diffusion_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employment_diffusion_index(tables.observations(spark, data_dir))


def sector_pay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_pay(tables.observations(spark, data_dir))


def release_briefing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_briefing(tables.observations(spark, data_dir), tables.file_lines(spark, data_dir),
                            tables.sectors(spark, data_dir))


# --------------------------------------------------------------------------
# Check SQL (DuckDB dialect)
# --------------------------------------------------------------------------
_MONTHLY = """
SELECT series_id, year, CAST(substr(period, 2) AS INTEGER) AS month, max(value) AS value FROM ces_observations
WHERE length(period) = 3 AND period BETWEEN 'M01' AND 'M12' AND regexp_full_match(period, 'M[0-9]{2}')
GROUP BY ALL"""

EMPLOYMENT_DIFFUSION_INDEX_SQL = f"""
WITH m AS ({_MONTHLY}), e AS (
  SELECT * FROM m WHERE substr(series_id, 3, 1) = 'S' AND right(series_id, 2) = '01'
), c AS (
  SELECT b.year, b.month, s.span, sign(b.value - a.value) AS d
  FROM (VALUES (1), (3), (6), (12)) s(span) JOIN e b ON true
  JOIN e a ON a.series_id = b.series_id AND a.year * 12 + a.month + s.span = b.year * 12 + b.month)
SELECT year, month, span, count(*), count(*) FILTER (d > 0), count(*) FILTER (d = 0), count(*) FILTER (d < 0),
       100.0::DOUBLE * (count(*) FILTER (d > 0) + count(*) FILTER (d = 0) / 2.0::DOUBLE) / count(*)
FROM c GROUP BY year, month, span"""

SECTOR_PAY_SQL = f"""
WITH m AS ({_MONTHLY}), i AS (
  SELECT left(series_id, length(series_id) - 2) AS id, year, month,
         max(value::DOUBLE) FILTER (right(series_id, 2) = '01') AS e,
         max(value::DOUBLE) FILTER (right(series_id, 2) = '02') AS h,
         max(value::DOUBLE) FILTER (right(series_id, 2) = '03') AS p
  FROM m GROUP BY 1, 2, 3)
SELECT substr(id, 3, 1), substr(id, 4, 2), year, month, count(*), sum(e * h * p),
       CASE WHEN sum(e) <> 0 THEN sum(e * h) / sum(e) END, CASE WHEN sum(e * h) <> 0 THEN sum(e * h * p) / sum(e * h) END
FROM i WHERE e IS NOT NULL AND h IS NOT NULL AND p IS NOT NULL GROUP BY 1, 2, 3, 4"""

ORACLE_SQL = {
    "employment_diffusion_index": EMPLOYMENT_DIFFUSION_INDEX_SQL,
    "sector_pay": SECTOR_PAY_SQL,
}

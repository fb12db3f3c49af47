"""Monthly values and sector totals, the building blocks of the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborstats.functions.periods import ANNUAL_PERIOD, is_monthly_period, month_label, month_of_period
from laborstats.functions.series import measure_code, sector_code


def monthly_values(obs: DataFrame) -> DataFrame:
    """One value per ``(series_id, year, month)``: the greatest of its rows.

    Only strictly monthly periods ``M01``..``M12`` count; repeated and
    conflicting copies of a key collapse to their greatest value.  The
    aggregation combines map-side, so repeated keys never pile up in one task.
    """
    return (
        obs.where(is_monthly_period("period"))
        .groupBy("series_id", "year", F.substring("period", 2, 2).cast("int").alias("month"))
        .agg(F.max("value").alias("value"))
    )


def sector_measure_sums(obs: DataFrame, measures: dict[str, str],
                        strict_monthly: bool = False) -> DataFrame:
    """Sum the values of several measures by sector and month in one scan.

    ``measures`` maps an output column to a two-character measure code.
    Rows with period ``M13`` are dropped; the month is read from the period's
    second character on and a month outside 1-12 fails the job (or, with
    ``strict_monthly``, only ``M01``..``M12`` are read at all).  A column is
    NULL for a group without rows of its measure; every row counts, repeats
    included.  Result: ``category, year, month`` and one column per measure.
    """
    codes = sorted(set(measures.values()))
    rows = obs.where(measure_code("series_id").isin(codes))
    if strict_monthly:
        rows = rows.where(is_monthly_period("period"))
        month = F.substring("period", 2, 2).cast("int")
    else:
        rows = rows.where(F.col("period") != ANNUAL_PERIOD)
        month = month_of_period("period")
    keyed = rows.select(
        sector_code("series_id").alias("category"),
        "year",
        month.alias("month"),
        measure_code("series_id").alias("_measure"),
        "value",
    )
    return keyed.groupBy("category", "year", "month").agg(
        *[F.sum(F.when(F.col("_measure") == code, F.col("value"))).alias(name)
          for name, code in measures.items()]
    )


def sector_totals(obs: DataFrame, measure: str, strict_monthly: bool = False) -> DataFrame:
    """Totals of one measure by ``category`` (sector code), year and month."""
    sums = sector_measure_sums(obs, {"total": measure}, strict_monthly)
    return sums.where(F.col("total").isNotNull()).withColumn(
        "date", month_label("year", "month")
    )

"""Describing and sizing the all-series table.

Series catalogues, counts with subtotals, cheap approximate statistics
(mergeable distinct-count sketches and quantile summaries) and a
reproducible sample of whole series for exploration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstats.functions.periods import is_monthly_period
from laborstats.functions.series import adjustment_flag, industry_code, measure_code, sector_code
from laborstats.sources import tables

# log2 of the number of buckets of the distinct-count sketch: 4096 buckets,
# about 1.6% relative standard error, and exact coupon lists for small sets.
SKETCH_LG_K = 12
# Accuracy of the quantile summaries: rank error about 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000


def series_catalog(obs: DataFrame) -> DataFrame:
    """Every distinct series id decoded into its parts, with its years and size."""
    per_series = obs.groupBy("series_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_series.select(
        "series_id",
        adjustment_flag("series_id").alias("adjustment"),
        sector_code("series_id").alias("sector_code"),
        industry_code("series_id").alias("industry_code"),
        measure_code("series_id").alias("measure"),
        "first_year", "last_year", "rows",
    )


def observation_count_rollup(obs: DataFrame) -> DataFrame:
    """Row counts by sector, measure and year with subtotals at every level.

    Rows are counted at the lowest level first, so only counts are repeated for the levels above.
    """
    counted = obs.groupBy(
        sector_code("series_id").alias("sector_code"), measure_code("series_id").alias("measure"), "year"
    ).agg(F.count(F.lit(1)).alias("rows"))
    rolled = counted.rollup("sector_code", "measure", "year").agg(
        F.sum("rows").alias("rows"), F.grouping_id().alias("_gid")
    )
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return rolled.select("sector_code", "measure", "year", level.cast("int").alias("level"), "rows")


def approx_distinct_series(obs: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct series per sector from a mergeable HLL sketch.

    The sketch of a load can be stored and unioned with later loads'
    sketches (``hll_union_agg``) instead of rescanning the table.
    """
    per_sector = obs.groupBy(sector_code("series_id").alias("sector_code")).agg(
        F.hll_sketch_agg("series_id", lg_k).alias("_sketch"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_sector.select(
        "sector_code", F.hll_sketch_estimate("_sketch").cast("long").alias("series_estimate"), "rows"
    )


def approx_value_quantiles(obs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of monthly values per measure."""
    monthly = obs.where(is_monthly_period("period"))
    q = monthly.groupBy(measure_code("series_id").alias("measure")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "measure", "n",
        *[F.col("_q")[i].cast("decimal(18,4)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def sample_series(obs: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """All rows of a reproducible random sample of series.

    Each series id is chosen independently with probability ``fraction``
    from a seeded 64-bit hash of the id, so the choice needs no shuffle and
    the same seed always picks the same series.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("series_id")), F.lit(buckets))
    return obs.where(h < int(round(fraction * buckets)))


def series_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_catalog(tables.observations(spark, data_dir))


def observation_count_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return observation_count_rollup(tables.observations(spark, data_dir))


def approx_distinct_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_series(tables.observations(spark, data_dir))


def approx_value_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_value_quantiles(tables.observations(spark, data_dir))


def sample_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_series(tables.observations(spark, data_dir))


# --------------------------------------------------------------------------
# Check SQL (DuckDB dialect) for the exact reports of this module.
# --------------------------------------------------------------------------
SERIES_CATALOG_SQL = """
SELECT series_id, substr(series_id, 3, 1), substr(series_id, 4, 2), substr(series_id, 6, 6), right(series_id, 2),
       min(year), max(year), count(*)
FROM ces_observations GROUP BY 1
"""

OBSERVATION_COUNT_ROLLUP_SQL = """
SELECT substr(series_id, 4, 2) AS s, right(series_id, 2) AS m, year,
       CAST(CASE grouping(substr(series_id, 4, 2), right(series_id, 2), year)
            WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER),
       count(*)
FROM ces_observations GROUP BY ROLLUP (substr(series_id, 4, 2), right(series_id, 2), year)
"""

ORACLE_SQL = {
    "series_catalog": SERIES_CATALOG_SQL,
    "observation_count_rollup": OBSERVATION_COUNT_ROLLUP_SQL,
}

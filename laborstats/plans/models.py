"""Statistical models over the monthly series.

* classical seasonal factors by the ratio-to-moving-average method;
* an iterated trend / seasonal filter producing seasonally adjusted values;
* short-term forecasts from a growth model learned across all series;
* k-means clustering of series by the shape of their indexed history.

All of them are window functions and aggregations over the monthly values,
or Spark ML estimators, so they distribute by series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborstats.functions.series import ALL_EMPLOYEES, adjustment_flag
from laborstats.operators.monthly import monthly_values
from laborstats.sources import tables


def _series_months(obs: DataFrame, flag: str, measure: str = ALL_EMPLOYEES) -> DataFrame:
    rows = obs.where((adjustment_flag("series_id") == flag) & F.col("series_id").endswith(measure))
    mv = monthly_values(rows)
    return mv.withColumn("_idx", F.col("year") * 12 + F.col("month")).withColumn(
        "v", F.col("value").cast("double"))


def centred_moving_average(df: DataFrame, value: str = "v") -> F.Column:
    """The centred 2x12 moving average at each month, NULL unless all 13
    months t-6..t+6 exist: ``(v[t-6] + v[t+6]) / 24 + (v[t-5] + ... + v[t+5]) / 12``."""
    w = Window.partitionBy("series_id").orderBy("_idx")
    span = w.rangeBetween(-6, 6)
    ends = F.first(value).over(w.rangeBetween(-6, -6)) + F.first(value).over(w.rangeBetween(6, 6))
    total = F.sum(value).over(span)
    return F.when(F.count(value).over(span) == 13, ends / 24 + (total - ends) / 12)


def seasonal_factors_from(months: DataFrame, value: str = "v") -> DataFrame:
    """Twelve normalised seasonal factors per series from ratios to the trend."""
    with_trend = months.withColumn("_trend", centred_moving_average(months, value))
    ratios = with_trend.where(F.col("_trend").isNotNull() & (F.col("_trend") != 0)).select(
        "series_id", "month", (F.col(value) / F.col("_trend")).alias("_ratio")
    )
    raw = ratios.groupBy("series_id", "month").agg(F.avg("_ratio").alias("_raw"))
    whole = Window.partitionBy("series_id")
    normal = raw.withColumn("_n", F.count("_raw").over(whole)).withColumn("_mean", F.avg("_raw").over(whole))
    return normal.where(F.col("_n") == 12).select(
        "series_id", "month", F.try_divide("_raw", "_mean").alias("factor")
    )


def seasonal_factors(obs: DataFrame) -> DataFrame:
    """Seasonal factors of every unadjusted all-employee series."""
    return seasonal_factors_from(_series_months(obs, "U"))


def iterative_seasonal_adjustment(obs: DataFrame, iterations: int = 3) -> DataFrame:
    """Seasonally adjusted values of unadjusted all-employee series.

    Start from factors against the 2x12 trend of the raw values; then
    repeatedly re-estimate the trend from the adjusted series (a smoother
    trend, free of the seasonal swing), take the ratios of the raw values to
    it and re-estimate the factors.  Output per series and month: the raw
    value, the final factor and ``adjusted = value / factor``, NULL where the
    factor is 0 (a month in which the series is always 0).
    """
    months = _series_months(obs, "U").select("series_id", "year", "month", "_idx", "v")
    factors = seasonal_factors_from(months)
    for _ in range(max(iterations - 1, 0)):
        adjusted = months.join(factors, ["series_id", "month"]).withColumn(
            "_sa", F.coalesce(F.try_divide("v", "factor"), "v"))
        trend = adjusted.withColumn("_trend", centred_moving_average(adjusted, "_sa"))
        ratios = trend.where(F.col("_trend").isNotNull() & (F.col("_trend") != 0)).select(
            "series_id", "month", (F.col("v") / F.col("_trend")).alias("_ratio"))
        raw = ratios.groupBy("series_id", "month").agg(F.avg("_ratio").alias("_raw"))
        whole = Window.partitionBy("series_id")
        factors = raw.withColumn("_n", F.count("_raw").over(whole)).withColumn(
            "_mean", F.avg("_raw").over(whole)).where(F.col("_n") == 12).select(
            "series_id", "month", F.try_divide("_raw", "_mean").alias("factor"))
    out = months.join(factors, ["series_id", "month"])
    return out.select(
        "series_id", "year", "month", F.col("v").alias("value"),
        F.col("factor").alias("seasonal_factor"), (F.try_divide("v", "factor")).alias("adjusted"),
    )


def forecast_next_months(obs: DataFrame, last_year: int = 2026, last_month: int = 4,
                         horizon: int = 3, min_history: int = 36, lookback: int = 6) -> DataFrame:
    """Forecasts for the months after (``last_year``, ``last_month``) of every
    adjusted all-employee series.

    Model: next-month log growth is proportional to the series' mean log
    growth over the previous ``lookback`` months; the coefficient is fitted
    by least squares across all series and months (two sums, one
    aggregation).  The forecast compounds that growth from the last value.
    Growth is defined between positive values only; a series without it keeps its last value.
    """
    end = last_year * 12 + last_month
    months = _series_months(obs, "S").where(F.col("_idx") <= end)
    w = Window.partitionBy("series_id").orderBy("_idx")
    growth = months.withColumn(
        "_g", F.when(
            (F.lag("_idx").over(w) == F.col("_idx") - 1) & (F.col("v") > 0) & (F.lag("v").over(w) > 0),
            F.log(F.col("v")) - F.log(F.lag("v").over(w))))
    trailing = w.rowsBetween(-(lookback - 1), 0)
    feats = growth.withColumn("_x", F.avg("_g").over(trailing)).withColumn(
        "_nx", F.count("_g").over(trailing)).withColumn("_y", F.lead("_g").over(w)).withColumn(
        "_next_idx", F.lead("_idx").over(w))
    train = feats.where((F.col("_nx") == lookback) & (F.col("_next_idx") == F.col("_idx") + 1)
                        & F.col("_y").isNotNull())
    beta_row = train.agg(F.try_divide(F.sum(F.col("_x") * F.col("_y")), F.sum(F.col("_x") * F.col("_x"))).alias("beta"))
    history = months.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.when(F.col("_idx") == end, F.col("v"))).alias("_last"))
    last_growth = feats.where(F.col("_idx") == end).select(
        "series_id", F.when(F.col("_nx") == lookback, F.col("_x")).otherwise(F.lit(0.0)).alias("_xl"))
    base = history.where((F.col("_n") >= min_history) & F.col("_last").isNotNull()).join(
        last_growth, "series_id", "left")
    fitted = beta_row.first()["beta"]
    beta = float(fitted) if fitted is not None else 0.0
    steps = base.select("series_id", "_last", F.coalesce("_xl", F.lit(0.0)).alias("_xl"),
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    target = F.lit(end) + F.col("_h")
    return steps.select(
        "series_id",
        F.floor((target - 1) / 12).cast("int").alias("year"),
        ((target - 1) % 12 + 1).cast("int").alias("month"),
        (F.col("_last") * F.exp(F.lit(beta) * F.col("_xl") * F.col("_h"))).alias("forecast"),
    )


def cluster_series_shapes(obs: DataFrame, k: int = 6, parts: int = 20, seed: int = 7,
                          max_iter: int = 50) -> DataFrame:
    """Cluster all-employee series by the shape of their indexed history.

    Each series' own span, however long, is cut into ``parts`` stretches of
    time.  Their mean values, indexed to the series' mean (100), make its
    vector, so neither size nor length counts; a stretch without months
    stands at 100, as does a series that is 0 throughout.  Spark ML's k-means
    iterates until the centres settle.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    months = monthly_values(obs.where(F.col("series_id").endswith(ALL_EMPLOYEES))).select(
        "series_id", (F.col("year") * 12 + F.col("month")).alias("_idx"), F.col("value").cast("double").alias("v"))
    spans = months.groupBy("series_id").agg(
        F.min("_idx").alias("_first"), (F.max("_idx") - F.min("_idx") + 1).alias("_length"), F.avg("v").alias("_mean"))
    part = F.floor((F.col("_idx") - F.col("_first")) * parts / F.col("_length")).cast("int")
    means = (months.join(spans, "series_id").withColumn("_part", part)
             .groupBy("series_id", "_mean").pivot("_part", list(range(parts))).agg(F.avg("v")))
    indexed = [F.coalesce(F.try_divide(100 * F.col(str(p)), F.col("_mean")), F.lit(100.0)) for p in range(parts)]
    vectors = means.select("series_id", array_to_vector(F.array(*indexed)).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("series_id", F.col("cluster").cast("int").alias("cluster"))


def seasonal_factors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_factors(tables.observations(spark, data_dir))


def iterative_seasonal_adjustment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return iterative_seasonal_adjustment(tables.observations(spark, data_dir))


def forecast_next_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_next_months(tables.observations(spark, data_dir))


def cluster_series_shapes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_series_shapes(tables.observations(spark, data_dir))

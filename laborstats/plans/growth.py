"""How employment moves: turning points of industries, growth like for like, and women's share.

Folds run over a series' or a sector's months in order, which the calendar
bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstats.functions.series import ALL_EMPLOYEES, adjustment_flag, sector_code
from laborstats.operators.monthly import monthly_values
from laborstats.sources import tables

#: Women employees, the last two characters of a series id.
WOMEN = "10"
#: A fall or rise counts once it is larger than one part in so many of the value it starts from.
TURN_PARTS = 20
#: Effects on women's share below this size are rounding errors.
NO_EFFECT = 1e-9

_MONTH = "struct<year:int,month:int,value:decimal(18,4)>"


def _adjusted(obs: DataFrame, *measures: str) -> DataFrame:
    """Seasonally adjusted rows of the given measures."""
    return obs.where((adjustment_flag("series_id") == "S") & F.substring("series_id", -2, 2).isin(*measures))


def employment_turning_points(obs: DataFrame, parts: int = TURN_PARTS) -> DataFrame:
    """The peaks and troughs of every adjusted all-employee series.

    A peak is the highest value since the last trough (or the first month), a
    trough the lowest since the last peak; the earliest month counts among equal
    ones.  Each is confirmed by the first later value that lies more than one part in
    ``parts`` of its absolute value beyond it, in exact decimals.  A series
    that never moves so far has no rows.
    """
    months = monthly_values(_adjusted(obs, ALL_EMPLOYEES)).groupBy("series_id").agg(
        F.array_sort(F.collect_list(F.struct("year", "month", "value"))).alias("months"))
    turn = f"struct<kind:string,at:{_MONTH},confirmed:{_MONTH}>"
    state = f"struct<seeks:string,high:{_MONTH},low:{_MONTH},turns:array<{turn}>>"

    def step(so_far: Column, month: Column) -> Column:
        value = month["value"]
        high = F.when(value > so_far["high"]["value"], month).otherwise(F.coalesce(so_far["high"], month))
        low = F.when(value < so_far["low"]["value"], month).otherwise(F.coalesce(so_far["low"], month))
        peak = (so_far["seeks"] != "trough") & ((high["value"] - value) * parts > F.abs(high["value"]))
        trough = (so_far["seeks"] != "peak") & ((value - low["value"]) * parts > F.abs(low["value"]))
        found = F.when(peak, F.struct(F.lit("peak"), high, month)).when(trough, F.struct(F.lit("trough"), low, month))
        return F.struct(
            F.when(peak, "trough").when(trough, "peak").otherwise(so_far["seeks"]).alias("seeks"),
            F.when(peak | trough, month).otherwise(high).alias("high"),
            F.when(peak | trough, month).otherwise(low).alias("low"),
            F.when(peak | trough, F.array_append(so_far["turns"], found.cast(turn))).otherwise(so_far["turns"]).alias("turns"),
        ).cast(state)

    start = F.struct(F.lit("either"), F.lit(None), F.lit(None), F.array()).cast(state)
    turns = F.aggregate("months", start, step, lambda end: end["turns"])
    return months.select("series_id", F.inline(turns)).select(
        "series_id", "at.year", "at.month", "kind", "at.value",
        F.col("confirmed.year").alias("confirmed_year"), F.col("confirmed.month").alias("confirmed_month"))


def _with_earlier(values: DataFrame, keys: list[str], months: int, *columns: str) -> DataFrame:
    """``values`` with the given columns of so many months earlier, NULL where there are none."""
    earlier = values.select(*keys, (F.col("at") + months).alias("at"), *[F.col(c).alias(f"{c}_before") for c in columns])
    return values.join(earlier, [*keys, "at"], "left")


def chained_sector_index(obs: DataFrame) -> DataFrame:
    """Each sector's employment growth from month to month over the series that both months have.

    ``matched`` counts these series and ``link`` is the ratio of their sums, NULL
    without any or if the earlier sum is zero.  ``index`` multiplies the links up,
    and starts at 100 in each month without one.
    """
    sector = sector_code("series_id").alias("sector_code")
    values = monthly_values(_adjusted(obs, ALL_EMPLOYEES)).select(
        sector, "series_id", (F.col("year") * 12 + F.col("month") - 1).alias("at"), "value")
    both = F.col("value_before").isNotNull()
    before = F.sum("value_before")
    links = _with_earlier(values, ["sector_code", "series_id"], 1, "value").groupBy("sector_code", "at").agg(
        F.count("value_before").alias("matched"),
        F.when(before != 0, F.sum(F.when(both, F.col("value"))).cast("double") / before.cast("double")).alias("link"))
    linked = "array<struct<at:int,matched:bigint,link:double,index:double>>"
    months = links.groupBy("sector_code").agg(F.array_sort(F.collect_list(F.struct("at", "matched", "link"))).alias("months"))
    chained = F.aggregate("months", F.array().cast(linked), lambda done, m: F.array_append(done, F.struct(
        m["at"], m["matched"], m["link"], F.coalesce(F.get(done, F.size(done) - 1)["index"] * m["link"], F.lit(100.0))
    ).cast("struct<at:int,matched:bigint,link:double,index:double>")))
    return months.select("sector_code", F.inline(chained)).select(
        "sector_code", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).alias("month"),
        "matched", "link", "index")


def women_share_drivers(obs: DataFrame) -> DataFrame:
    """What changed women's share of employment within twelve months, by month and sector.

    Over the industries that report all and women employees in both months:
    ``share_effect`` is what they employed relatively more women for, and
    ``size_effect`` what they grew or shrank for, in percentage points.  Over all
    sectors both add up to the change in the share.
    """
    measure = F.substring("series_id", -2, 2)
    values = (monthly_values(_adjusted(obs, ALL_EMPLOYEES, WOMEN))
              .groupBy(F.expr("left(series_id, length(series_id) - 2)").alias("industry"),
                       (F.col("year") * 12 + F.col("month") - 1).alias("at"))
              .agg(F.max(F.when(measure == ALL_EMPLOYEES, F.col("value"))).alias("all"),
                   F.max(F.when(measure == WOMEN, F.col("value"))).alias("women"))
              .where("all > 0 AND women IS NOT NULL"))
    both = _with_earlier(values, ["industry"], 12, "all", "women").where("all_before IS NOT NULL")
    totals = both.groupBy("at").agg(*[F.sum(c).cast("double").alias(f"total_{c}")
                                      for c in ("all", "women", "all_before", "women_before")])
    number = {c: F.col(c).cast("double") for c in ("all", "women", "all_before", "women_before")}
    share, share_before = number["women"] / number["all"], number["women_before"] / number["all_before"]
    size, size_before = number["all"] / F.col("total_all"), number["all_before"] / F.col("total_all_before")
    overall = (F.col("total_women") / F.col("total_all") + F.col("total_women_before") / F.col("total_all_before")) / 2
    effects = {"share_effect": (share - share_before) * (size + size_before) / 2,
               "size_effect": (size - size_before) * ((share + share_before) / 2 - overall)}
    summed = both.join(totals, "at").groupBy("at", sector_code("industry").alias("sector_code")).agg(
        F.count("*").alias("industries"), *[(100 * F.sum(e)).alias(n) for n, e in effects.items()])
    return summed.select(
        F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).alias("month"), "sector_code",
        "industries", *[F.when(F.abs(n) < NO_EFFECT, 0.0).otherwise(F.col(n)).alias(n) for n in effects])


# --------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------
def employment_turning_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employment_turning_points(tables.observations(spark, data_dir))


def chained_sector_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chained_sector_index(tables.observations(spark, data_dir))


def women_share_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return women_share_drivers(tables.observations(spark, data_dir))

"""Period codes and month labels.

Monthly periods are ``M01``..``M12``; ``M13`` is the annual average.  The
published reports read the month from the period's second character on and
do not check the letter, so ``Q01`` and ``M1`` also mean January.  A month
outside 1-12 in a row a report reads is an error that fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANNUAL_PERIOD = "M13"
MONTHLY_PERIODS = tuple(f"M{m:02}" for m in range(1, 13))
REGULAR_PERIODS = (*MONTHLY_PERIODS, ANNUAL_PERIOD)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of_period(period: Column | str = "period") -> Column:
    """Month number written in the period from its second character on.

    Raises (fails the query) when the text is not a month number 1-12, so a
    bad period can never silently join a group.
    """
    p = _col(period)
    digits = F.substr(p, F.lit(2))
    month = F.trim(digits).try_cast("int")
    return F.when(month.between(1, 12), month).otherwise(
        F.raise_error(F.concat(F.lit("period is not a month 1-12: "), F.coalesce(p, F.lit("NULL"))))
    ).cast("int")


def is_monthly_period(period: Column | str = "period") -> Column:
    """True for exactly ``M01``..``M12``."""
    return _col(period).isin(*MONTHLY_PERIODS)


def is_regular_period(period: Column | str = "period") -> Column:
    """True for exactly ``M01``..``M13``."""
    return _col(period).isin(*REGULAR_PERIODS)


def monthly_month(period: Column | str = "period") -> Column:
    """Month number of a strictly monthly period (``M01``..``M12``), else NULL."""
    p = _col(period)
    return F.when(is_monthly_period(p), F.substring(p, 2, 2).cast("int"))


def month_name(month: Column | str) -> Column:
    """English month name of a month number, e.g. ``January``."""
    return F.date_format(F.make_date(F.lit(2000), _col(month), F.lit(1)), "MMMM")


def month_label(year: Column | str, month: Column | str) -> Column:
    """``<Month name> <year>``, e.g. ``January 1964``."""
    return F.concat_ws(" ", month_name(month), _col(year).cast("string"))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0: ``year * 12 + month``; consecutive months differ by 1."""
    return _col(year) * 12 + _col(month)


def year_month_number(year: Column | str, month: Column | str) -> Column:
    """``year * 100 + month``, e.g. 202604."""
    return (_col(year) * 100 + _col(month)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))

"""Exact decimal arithmetic for the ratio reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away_ratio(numerator: Column, denominator: Column) -> Column:
    """``round(numerator / denominator)`` to a whole number, halves away from zero.

    Computed with exact integral division of decimals, never through a
    rounded intermediate quotient: ``(2|n| + |d|) div (2|d|)``, negated when
    the signs differ.  A zero denominator fails the query.
    """
    n_abs = F.abs(numerator)
    d_abs = F.abs(denominator)
    checked = F.when(
        denominator == 0,
        F.raise_error(F.lit("division by zero: the denominator of the ratio is zero")),
    ).otherwise(d_abs)
    whole = F.call_function("div", n_abs * 2 + d_abs, checked * 2)
    negative = (numerator < 0) != (denominator < 0)
    return F.when(negative, -whole).otherwise(whole).cast("bigint")


def double_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is zero or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))

"""Column expressions used across the reports and loaders.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM and whole-stage code generation; none needs a Python UDF.
"""

from laborstats.functions.series import (
    adjustment_flag,
    industry_code,
    measure_code,
    sector_code,
    twin_base_id,
)
from laborstats.functions.periods import (
    is_monthly_period,
    month_index,
    month_label,
    month_name,
    month_of_period,
    monthly_month,
)
from laborstats.functions.arithmetic import round_half_away_ratio, double_ratio
from laborstats.functions.json import json_object

__all__ = [
    "adjustment_flag",
    "industry_code",
    "measure_code",
    "sector_code",
    "twin_base_id",
    "is_monthly_period",
    "month_index",
    "month_label",
    "month_name",
    "month_of_period",
    "monthly_month",
    "round_half_away_ratio",
    "double_ratio",
    "json_object",
]

"""JSON rendering of report rows, as the view gateway delivered them.

Objects are compact, keys keep the view's column names and order, NULL is
written as ``null`` and decimals carry no padding (``3640``, ``12.5``):
decimals go through the ``variant`` type, whose JSON form is the shortest
exact representation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def json_object(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A compact JSON object of the given columns of ``df`` (all by default)."""
    names = columns or df.columns
    fields = []
    for name in names:
        c = F.col(f"`{name}`")
        if isinstance(df.schema[name].dataType, DecimalType):
            c = c.cast("variant")
        fields.append(c.alias(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

"""Table schemas of the employment data model.

Observation tables hold one value per series, year and period, in long form.
The natural key is ``(series_id, year, period)``; it is not enforced by the
storage, so tables are bags of rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Values are exact decimals with at most 14 integer and 4 fractional digits.
VALUE_TYPE = DecimalType(18, 4)
# Sums of values keep the scale and widen the precision, as Spark's sum does.
TOTAL_TYPE = DecimalType(28, 4)

OBSERVATIONS = StructType(
    [
        StructField("series_id", StringType(), False),
        StructField("year", IntegerType(), False),
        StructField("period", StringType(), False),
        StructField("value", VALUE_TYPE, False),
        StructField("footnote_codes", StringType(), True),
    ]
)

SECTORS = StructType(
    [
        StructField("supersector_code", StringType(), False),
        StructField("supersector_name", StringType(), False),
    ]
)

# Raw lines of delivered text files, one row per line.
FILE_LINES = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
        StructField("received_at", TimestampType(), False),
    ]
)

OBSERVATION_COLUMNS = [f.name for f in OBSERVATIONS.fields]
SECTOR_COLUMNS = [f.name for f in SECTORS.fields]


@dataclass(frozen=True)
class TableSpec:
    """A loadable table: its name, schema and which delivered files feed it.

    ``file_name`` selects one file by its whole name, ``file_prefix`` files by how
    their names begin; without either, ``observation_files=True`` takes every observation file.
    """

    name: str
    schema: StructType
    file_prefix: str = ""
    file_name: str = ""
    observation_files: bool = True
    required: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required_columns(self) -> list[str]:
        if self.required:
            return list(self.required)
        return [f.name for f in self.schema.fields if not f.nullable]


SECTOR_TABLE = TableSpec("supersectors", SECTORS, file_name="ce.supersector.txt", observation_files=False)
GOVERNMENT_TABLE = TableSpec("gov_observations", OBSERVATIONS, file_prefix="ce.data.90a.")
ALL_SERIES_TABLE = TableSpec("ces_observations", OBSERVATIONS)

# The ordered manifest: the dimension first, then the government table, then all series.
MANIFEST = (SECTOR_TABLE, GOVERNMENT_TABLE, ALL_SERIES_TABLE)

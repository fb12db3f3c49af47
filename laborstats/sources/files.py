"""Parsing delivered text files into typed, validated rows.

Input is a *line table*: one row per line of a delivered file, with
``file_name``, the 1-based ``line_no``, the raw ``line`` and the file's
arrival time ``received_at`` (see :data:`laborstats.schemas.FILE_LINES`).
:func:`read_text_files` builds one from a folder of text files.

Line 1 of every file is its header.  Its tab-separated names, trimmed and
lower-cased, bind the fields of each data line to columns by position, so
files listing their columns in another order load the same way.  Later
lines equal to line 1 are repeated headers and are skipped.

The parse is one pass of column expressions over the lines joined to their
file's header (a small relation, one row per file).  Every data line comes
out once, with the typed columns and a ``reason`` that is NULL for an
accepted line and names the first broken rule otherwise:
``too_many_fields``, ``null_<column>`` for a required column, then
``bad_<column>`` for text that does not convert to the column's type.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType

from laborstats.functions.cleaning import (
    TAB_SEPARATOR,
    tidy_split_field,
    unquote_field,
    header_names,
    is_decimal_text,
    is_integer_text,
    split_fields,
    strip_edges,
)
from laborstats.operators.spread import spread
from laborstats.schemas import ALL_SERIES_TABLE, FILE_LINES, SECTOR_TABLE, TableSpec
from laborstats.session import keep_methods_compilable, written

LINE_COLUMNS = ["file_name", "line_no", "line", "received_at"]


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header line and the names it declares."""
    # The header depends on the line number, so that no check of its names is ever made on other lines.
    header = F.when(F.col("line_no") == 1, F.col("line"))
    return lines.where(F.col("line_no") == 1).select(
        "file_name", header.alias("header_line"), header_names(header).alias("names"))


def is_observation_header(header_line: Column) -> Column:
    """True when the first tab-separated field of the header is ``series_id``."""
    first = F.get(F.split(header_line, TAB_SEPARATOR, -1), 0)
    return strip_edges(first) == "series_id"


def spec_files(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Headers of the files that feed ``spec``, validated against its columns.

    A header naming a column the table does not have fails the job.
    """
    headers = file_headers(lines)
    if spec.observation_files:
        headers = headers.where(is_observation_header(F.col("header_line")))
    if spec.file_prefix:
        headers = headers.where(F.col("file_name").startswith(spec.file_prefix))
    if spec.file_name:
        headers = headers.where(F.col("file_name") == spec.file_name)
    allowed = F.array(*[F.lit(c) for c in spec.columns])
    unknown = F.filter("names", lambda n: ~F.array_contains(allowed, n))
    check = F.when(
        F.size(unknown) > 0,
        F.raise_error(
            F.concat(
                F.lit("unknown column in the header of "),
                F.col("file_name"),
                F.lit(": "),
                F.array_join(unknown, ","),
            )
        ),
    )
    # The check sits in a filter so that it is evaluated for every header.
    headers = headers.where(check.isNull())
    positions = [
        F.array_position("names", c).cast("int").alias(f"_pos_{c}") for c in spec.columns
    ]
    return headers.select(
        "file_name", "header_line", F.size("names").alias("_width"), *positions
    )


def _typed(field: Column, data_type) -> tuple[Column, Column | None]:
    """The field converted to ``data_type``, and a test that the text is valid."""
    if isinstance(data_type, StringType):
        return field, None
    if isinstance(data_type, (IntegerType, LongType)):
        ok = is_integer_text(field)
        return F.when(ok, field.try_cast(data_type)), ok
    if isinstance(data_type, DecimalType):
        ok = is_decimal_text(field)
        return F.when(ok, field.try_cast(data_type)), ok
    return field.try_cast(data_type), field.try_cast(data_type).isNotNull()


def bind_headers(lines: DataFrame, spec: TableSpec = ALL_SERIES_TABLE) -> DataFrame:
    """The data lines of the files feeding ``spec``, each with its file's
    header width and the position of every table column in the header.

    The headers, one short row a file, go to the lines, which thus stay where they were read.
    """
    keep_methods_compilable(lines.sparkSession)
    headers = F.broadcast(spec_files(lines, spec))
    joined = spread(lines.select(*LINE_COLUMNS)).join(headers, "file_name")
    data = joined.where((F.col("line_no") != 1) & (F.col("line") != F.col("header_line")))
    return data.select(*LINE_COLUMNS, *binding_columns(spec))


def binding_columns(spec: TableSpec) -> list[str]:
    return ["_width", *[f"_pos_{c}" for c in spec.columns]]


def parse_bound(data: DataFrame, spec: TableSpec, dialect: str, keep: list[str] | None = None,
                mend: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Parse lines already bound to their header (see :func:`bind_headers`).

    Adds the table's columns (NULL where rejected) and ``reason`` and keeps
    the line columns plus ``keep``.  ``mend`` may change the cleaned text of a
    column before it is checked.
    """
    carry = [*LINE_COLUMNS, *(keep or [])]
    tokens = split_fields(F.col("line"), dialect)
    data = data.select(*dict.fromkeys([*carry, *binding_columns(spec)]), tokens.alias("_tokens"))

    # Each step is its own projection so that no regular expression is
    # evaluated twice for the same field.
    data = data.select(
        *carry,
        (F.size("_tokens") > F.col("_width")).alias("_too_wide"),
        *[F.when(F.col(f"_pos_{c}") > 0, tidy_split_field(F.get(F.col("_tokens"), F.col(f"_pos_{c}") - 1), dialect))
          .alias(f"_txt_{c}") for c in spec.columns],
    )
    data = data.select(
        *carry, "_too_wide",
        *[unquote_field(F.col(f"_txt_{c}")).alias(f"_raw_{c}") for c in spec.columns],
    )
    if mend:
        data = data.withColumns({f"_raw_{c}": change(F.col(f"_raw_{c}")) for c, change in mend.items()})

    typed, rules = {}, [(F.col("_too_wide"), "too_many_fields")]
    for c in spec.required_columns:
        rules.append((F.col(f"_raw_{c}").isNull(), f"null_{c}"))
    for f in spec.schema.fields:
        value, ok = _typed(F.col(f"_raw_{f.name}"), f.dataType)
        typed[f.name] = value
        if ok is not None:
            rules.append((F.col(f"_raw_{f.name}").isNotNull() & ~ok, f"bad_{f.name}"))
    reason = None
    for test, name in reversed(rules):
        reason = F.when(test, F.lit(name)) if reason is None else F.when(test, F.lit(name)).otherwise(reason)
    data = data.select(
        *carry,
        *[typed[f.name].alias(f"_val_{f.name}") for f in spec.schema.fields],
        reason.alias("reason"),
    )
    return data.select(
        *carry,
        *[F.when(F.col("reason").isNull(), F.col(f"_val_{f.name}")).cast(f.dataType).alias(f.name)
          for f in spec.schema.fields],
        "reason",
    )


def parse_lines(lines: DataFrame, spec: TableSpec = ALL_SERIES_TABLE,
                dialect: str = "aligned") -> DataFrame:
    """Parse the data lines of the files that feed ``spec``.

    Returns one row per data line (headers and repeated headers excluded):
    ``file_name, line_no, line, received_at``, the table's columns (NULL
    where the line is rejected) and ``reason`` (NULL when accepted).
    """
    return parse_bound(bind_headers(lines, spec), spec, dialect)


def for_staging(parsed: DataFrame) -> DataFrame:
    """A parse result to write once and read twice (table rows, quarantine).

    The raw line is kept only where the line was rejected, since only the
    quarantine needs it; accepted lines are already in the typed columns.
    """
    return parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def keep_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, with ``columns``.

    The rows are emitted by a generator instead of a filter.  A filter on a
    parse outcome would be pushed below the parse by the optimizer, which
    then copies every cleaning expression into the scan's predicate and
    evaluates each one several times per line.
    """
    rows = F.when(condition, F.array(F.struct(*columns))).otherwise(F.array())
    return df.select(F.inline(rows))


def accepted_rows(parsed: DataFrame, spec: TableSpec = ALL_SERIES_TABLE,
                  keep_source: bool = True) -> DataFrame:
    """The accepted lines of a parse, with the table's columns."""
    cols = (["file_name", "line_no"] if keep_source else []) + spec.columns
    return keep_where(parsed, F.col("reason").isNull(), cols)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The rejected lines of a parse: file, line number, raw line and reason."""
    return keep_where(parsed, F.col("reason").isNotNull(), ["file_name", "line_no", "line", "reason"])


def parse_observation_lines(lines: DataFrame, dialect: str = "aligned") -> DataFrame:
    """Accepted observation rows with their file name and line number."""
    return accepted_rows(parse_lines(lines, ALL_SERIES_TABLE, dialect), ALL_SERIES_TABLE)


def parse_sector_lines(lines: DataFrame) -> DataFrame:
    """Parse the sector name file in the batch dialect."""
    return parse_lines(lines, SECTOR_TABLE, "aligned")


def observation_file_names(lines: DataFrame) -> DataFrame:
    """Files whose header starts with ``series_id``, with their arrival time."""
    return (
        lines.where(F.col("line_no") == 1)
        .where(is_observation_header(F.col("line")))
        .select("file_name", "received_at")
    )


def landing_name(file_name: str) -> str:
    """A name under which Spark reads a file whatever it is called; :func:`text_lines` gives its own name back."""
    return f"named-{quote(file_name, safe='')}-"


def text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """The lines of text files, each with its file and the split it was read in."""
    found = F.col("_metadata")  # its names are encoded as in a URL
    name = F.url_decode(F.replace(found["file_name"], F.lit("+"), F.lit("%2B")))
    return reader.option("lineSep", "\n").text(path).select(
        F.regexp_replace("value", r"\r$", "").alias("line"), found["file_path"].alias("path"),
        F.when(name.rlike("^named-.*-$"), F.url_decode(F.substring(name, F.lit(7), F.length(name) - 7))).otherwise(name).alias("file_name"),
        found["file_block_start"].alias("split"), found["file_modification_time"].alias("received_at"))


def number_lines(lines: DataFrame) -> DataFrame:
    """A line table from :func:`text_lines`, each file's lines numbered from 1.

    A file is read in splits, by many tasks.  A line's number is its place in
    its split plus the lines in the splits before, so only one row a split is
    sorted.  The lines are written down first: another read could split the
    files in another way.
    """
    held = written(lines.withColumn("at", F.monotonically_increasing_id()))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = held.groupBy("path", "split").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    offsets = splits.select("path", "split", (
        F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1 - F.col("first")).alias("offset"))
    return held.join(F.broadcast(offsets), ["path", "split"]).select(
        "file_name", (F.col("at") + F.col("offset")).alias("line_no"), "line", "received_at")


def read_text_files(spark: SparkSession, path: str, received_at: Column | None = None) -> DataFrame:
    """Read delivered text files, however large, into a line table.

    ``received_at`` defaults to the file's modification time.  A final line
    end does not start an extra empty line; a carriage return before a line
    end is dropped.
    """
    lines = number_lines(text_lines(spark.read, path))
    return lines if received_at is None else lines.withColumn("received_at", received_at.cast("timestamp"))


def empty_line_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FILE_LINES)

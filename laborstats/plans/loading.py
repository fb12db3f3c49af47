"""Loading delivered files into the warehouse tables.

The batch loader parses each file in the ``aligned`` dialect (the stream
loader uses ``tab``), binds columns by the file's header, validates types
and required columns, appends accepted rows as one load partition (clustered
by series) and sends rejected lines to a quarantine table with their reason.

The parse is written once to a staging folder and both the table append and
the quarantine read it, so the raw lines are parsed a single time and a
failure while parsing (an unknown header column) stops the load before the
table is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstats.schemas import (
    ALL_SERIES_TABLE,
    GOVERNMENT_TABLE,
    MANIFEST,
    SECTOR_TABLE,
    TableSpec,
)
from laborstats.session import new_work_dir, written
from laborstats.sources import tables
from laborstats.sources.files import for_staging, parse_lines, read_text_files, spec_files
from laborstats.sources.tables import Warehouse, cluster_by_series

QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = ["target_table", "file_name", "line_no", "line", "reason"]


def _quarantine_schema():
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    return StructType([
        StructField("target_table", StringType(), False),
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
        StructField("reason", StringType(), False),
    ])


def ensure_quarantine(warehouse: Warehouse) -> None:
    if not warehouse.has(QUARANTINE):
        warehouse.create(QUARANTINE, _quarantine_schema())


def quarantine(warehouse: Warehouse, parsed: DataFrame, target: str, load_id: str) -> None:
    """Keep the rejected lines of a parse, with their reason; a rerun of the same load replaces them."""
    ensure_quarantine(warehouse)
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        F.lit(target).alias("target_table"), "file_name", "line_no", "line", "reason")
    warehouse.append(QUARANTINE, rejects, load_id=load_id)


def stage_parse(warehouse: Warehouse, lines: DataFrame, spec: TableSpec, dialect: str, load_id: str) -> DataFrame:
    """The files feeding ``spec``, parsed and written down once."""
    stage = f"{warehouse.root}/_stage/{load_id}"
    for_staging(parse_lines(lines, spec, dialect)).write.mode("overwrite").parquet(stage)
    return warehouse.spark.read.parquet(stage)


def load_files(warehouse: Warehouse, lines: DataFrame, spec: TableSpec, dialect: str = "aligned",
               load_id: str | None = None, staged: DataFrame | None = None) -> DataFrame:
    """Parse the files feeding ``spec`` and append them to its table.

    Returns one row per file: ``target_table, file_name, data_lines,
    rows_loaded, rows_rejected``.  Re-running with the same ``load_id``
    replaces that load instead of adding it twice.  ``staged`` holds the files'
    lines if they are parsed already.
    """
    load_id = load_id or f"{spec.name}-{uuid.uuid4().hex[:12]}"
    if staged is None:
        staged = stage_parse(warehouse, lines, spec, dialect, load_id)

    accepted = staged.where(F.col("reason").isNull()).select(*spec.columns)
    quarantine(warehouse, staged, spec.name, load_id)
    # the table comes last: a failure before leaves it as it was
    warehouse.append(spec.name, accepted, load_id=load_id,
                     clustered="series_id" in spec.columns)

    per_file = staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("rows_loaded"),
    )
    # Header-only files have no data lines but still count as delivered.
    fed = spec_files(lines, spec).select("file_name")
    counts = fed.join(per_file, "file_name", "left")
    return counts.select(
        F.lit(spec.name).alias("target_table"), "file_name",
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        (F.coalesce("data_lines", F.lit(0)) - F.coalesce("rows_loaded", F.lit(0))).cast("long").alias("rows_rejected"),
    )


def reset_tables(warehouse: Warehouse, specs=MANIFEST) -> None:
    """Drop and recreate the manifest's tables, empty and typed."""
    for spec in specs:
        warehouse.create(spec.name, spec.schema)
    warehouse.create(QUARANTINE, _quarantine_schema())


def reload_from_text(warehouse: Warehouse, path: str, spec: TableSpec = ALL_SERIES_TABLE,
                     dialect: str = "aligned") -> DataFrame:
    """Replace a table by the accepted lines of one delivered text file, however large.

    The file is read in splits by many tasks.  The table is switched to the new
    rows once they are all written, so a load that fails leaves it as it was.
    Returns the rows with their ``line_no`` in the whole file.
    """
    parsed = written(for_staging(parse_lines(read_text_files(warehouse.spark, path), spec, dialect)))
    quarantine(warehouse, parsed, spec.name, load_id=f"{spec.name}-text")
    return warehouse.replace(spec.name, parsed.where(F.col("reason").isNull()).select("line_no", *spec.columns),
                             clustered="series_id" in spec.columns)


def load_sectors(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Empty the sector table, then load the sector name file into it."""
    warehouse.create(SECTOR_TABLE.name, SECTOR_TABLE.schema)
    load_files(warehouse, lines, SECTOR_TABLE)
    return warehouse.read(SECTOR_TABLE.name)


def load_manifest(warehouse: Warehouse, lines: DataFrame, specs=MANIFEST) -> DataFrame:
    """Load the manifest in order: sectors, then government, then all series.

    Observation files are parsed once, whichever tables they feed.  Returns what
    each file contributed to each target table; the per-table counts are written
    next to the tables, so the report costs no re-parse.
    """
    reports, observations = [], None
    for spec in specs:
        if not warehouse.has(spec.name):
            warehouse.create(spec.name, spec.schema)
        staged = None
        if spec.observation_files:
            if observations is None:
                observations = stage_parse(warehouse, lines, ALL_SERIES_TABLE, "aligned", f"manifest-{uuid.uuid4().hex[:12]}")
            staged = observations.where(F.col("file_name").startswith(spec.file_prefix))
        counts = load_files(warehouse, lines, spec, staged=staged)
        path = f"{warehouse.root}/_reports/{spec.name}-{uuid.uuid4().hex[:8]}"
        counts.write.parquet(path)
        reports.append(warehouse.spark.read.parquet(path))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def append_observations(warehouse: Warehouse, lines: DataFrame, spec: TableSpec = ALL_SERIES_TABLE) -> DataFrame:
    """Append every accepted observation line to ``spec``'s table; returns the table."""
    load_files(warehouse, lines, spec)
    return warehouse.read(spec.name)


def rewrite_clustered(warehouse: Warehouse, name: str) -> DataFrame:
    """Rewrite a table laid out by series (range-distributed, sorted) and swap it in."""
    current = warehouse.read(name)
    warehouse.replace(name, current, clustered=True)
    return warehouse.read(name)


def series_lookup(obs: DataFrame, series_id: str) -> DataFrame:
    """All rows of one series, ordered by year then period; a pushed-down
    equality filter lets the scan skip files whose series range misses it."""
    return obs.where(F.col("series_id") == series_id).orderBy("year", "period")


def government_subset(obs: DataFrame) -> DataFrame:
    """Public-administration rows (sector ``90``) of the all-series table."""
    return obs.where(F.substring("series_id", 4, 2) == "90")


# --------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------
LOOKUP_SERIES_ID = "CES9000000010"


def load_sectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    return load_sectors(warehouse, tables.file_lines(spark, data_dir))


def load_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    reset_tables(warehouse)
    return load_manifest(warehouse, tables.file_lines(spark, data_dir))


def series_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_lookup(tables.observations(spark, data_dir), LOOKUP_SERIES_ID)


def cluster_by_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the all-series table clustered by series into a new version."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    warehouse.replace("ces_observations", tables.observations(spark, data_dir), clustered=True)
    return warehouse.read("ces_observations")


def extract_government_subset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sector-90 rows as their own table, laid out by series."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    subset = government_subset(tables.observations(spark, data_dir))
    warehouse.replace(GOVERNMENT_TABLE.name, subset, clustered=True)
    return warehouse.read(GOVERNMENT_TABLE.name)


def dedupe_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the all-series table by its distinct rows (new version, swapped in)."""
    from laborstats.plans.quality import dedupe_observations

    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    deduped = dedupe_observations(tables.observations(spark, data_dir))
    warehouse.replace("ces_observations", deduped, clustered=True)
    return warehouse.read("ces_observations")


__all__ = [
    "QUARANTINE",
    "cluster_by_series",
    "load_files",
    "load_manifest",
    "load_sectors",
    "reset_tables",
]


def quarantine_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the manifest load into fresh tables and return what it quarantined:
    one row per rejected line with its target table, file, line number, raw
    line and reason."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    reset_tables(warehouse)
    load_manifest(warehouse, tables.file_lines(spark, data_dir))
    return warehouse.read(QUARANTINE)

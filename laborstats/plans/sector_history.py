"""Sector names over time, from full deliveries of the sector file.

Each delivery lists all sectors anew, so a code that it leaves out has no name
from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborstats.plans.loading import quarantine
from laborstats.schemas import SECTOR_TABLE, TableSpec
from laborstats.session import checkpointed, new_work_dir
from laborstats.sources import tables
from laborstats.sources.files import parse_lines
from laborstats.sources.tables import Warehouse

#: The sector file, by how its name begins: its deliveries are told apart by what follows.
_DELIVERY = TableSpec(SECTOR_TABLE.name, SECTOR_TABLE.schema, file_prefix=SECTOR_TABLE.file_name, observation_files=False)


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """The sector file's lines parsed delivery by delivery (``received_at``), each by its own header."""
    own = lines.where(F.col("file_name") == SECTOR_TABLE.file_name)
    named = own.withColumn("file_name", F.concat_ws("@", "file_name", F.unix_micros("received_at")))
    return parse_lines(named, _DELIVERY).withColumn("file_name", F.lit(SECTOR_TABLE.file_name))


def name_history(parsed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Which name each code had when: ``supersector_code, supersector_name, valid_from, valid_to``.

    ``deliveries`` has the ``received_at`` of all deliveries, those without
    accepted lines included.  Of several names that one gives a code, the greatest
    counts.  A name that returns after another one, or after an absence, starts a
    new row; ``valid_to`` is NULL for the current names.
    """
    order = Window.orderBy("received_at")  # a row for each delivery of one small file
    numbered = deliveries.select("received_at").distinct().select(
        "received_at", F.row_number().over(order).alias("_no"), F.lead("received_at").over(order).alias("_next"))
    names = (parsed.where("reason IS NULL").groupBy("supersector_code", "received_at")
             .agg(F.max("supersector_name").alias("supersector_name")).join(numbered, "received_at"))
    # unbroken deliveries of one name lie equally far ahead of their count
    count = F.row_number().over(Window.partitionBy("supersector_code", "supersector_name").orderBy("_no"))
    return names.withColumn("_run", F.col("_no") - count).groupBy("supersector_code", "supersector_name", "_run").agg(
        F.min("received_at").alias("valid_from"), F.max_by("_next", "_no").alias("valid_to")).drop("_run")


def reload_sector_names(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Replace the sector table by the names that are current after all deliveries in ``lines``.

    Rejected lines go to the quarantine.  Returns the history of names.
    """
    parsed = checkpointed(parse_deliveries(lines))
    quarantine(warehouse, parsed, SECTOR_TABLE.name, load_id="sector-names")
    history = checkpointed(name_history(parsed, lines.where(F.col("file_name") == SECTOR_TABLE.file_name)))
    warehouse.replace(SECTOR_TABLE.name, history.where("valid_to IS NULL").select(*SECTOR_TABLE.columns))
    return history


def sector_name_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of sector names over the first delivery and all later ones."""
    later = tables.read_table(spark, data_dir, "sector_file_lines")
    lines = tables.file_lines(spark, data_dir).unionByName(later)
    return reload_sector_names(Warehouse(spark, new_work_dir(spark, "warehouse")), lines)

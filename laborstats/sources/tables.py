"""Reading and writing the employment tables.

Tables are folders of Parquet files.  A *data folder* holds one Parquet
dataset per table (``<name>.parquet``), as delivered snapshots are laid out.
A :class:`Warehouse` holds writable tables, partitioned by ``load``, one
partition per load (a batch load or one stream micro-batch).  Appends
therefore never touch existing files, a re-run of the same load replaces
only its own partition, and a failed load leaves the table unchanged.
Rewrites (clustering, deduplication, merges) write a new copy and then
switch the table to it in the catalogue.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laborstats.schemas import FILE_LINES, OBSERVATIONS, SECTORS
from laborstats.session import configure

TABLE_SCHEMAS: dict[str, StructType] = {
    "ces_observations": OBSERVATIONS,
    "gov_observations": OBSERVATIONS,
    "supersectors": SECTORS,
    "file_lines": FILE_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a data folder, with its declared column order."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ces_observations")


def government(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gov_observations")


def sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "supersectors")


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_lines")


def cluster_by_series(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Range-partition rows by ``series_id`` (then ``year``) and sort each
    partition by ``series_id, year, period``, so a series lands in few files
    whose min/max statistics let a lookup skip the others.

    The year in the range key lets a series far larger than the others be
    split over several files by year instead of filling one task.
    """
    keys = ("series_id", "year")
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions("series_id", "year", "period")


class Warehouse:
    """Writable tables under one root folder, kept as tables of Spark's catalogue.

    The tables of a root have a schema (database) of their own, and each table
    name is also a temporary view, so that SQL and the published views find them
    by name.  Where the catalogue outlives the session, so do the tables; without
    such a catalogue, a later process that opens the same root finds them again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.schema = f"laborstats_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema}")
        for name, folder in self._copies().items():
            if not self.has(name):
                columns = spark.read.parquet(folder).drop("load").schema
                self._point(name, folder, columns)
            self._show(name)

    def _copies(self) -> dict[str, str]:
        """The copy of each table under the root to which Spark last committed a write."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/[^_]*/*/_SUCCESS")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = sorted(files.globStatus(path) or (), key=lambda f: f.getModificationTime())
        return {f.getPath().getParent().getParent().getName(): f.getPath().getParent().toString() for f in found}

    # -- names ----------------------------------------------------------------
    def table(self, name: str) -> str:
        """The table's full name in the catalogue."""
        return f"{self.schema}.`{name}`"

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(name))

    def columns(self, name: str) -> StructType:
        return StructType([f for f in self.spark.table(self.table(name)).schema if f.name != "load"])

    def _show(self, name: str) -> None:
        names = ", ".join(f"`{f.name}`" for f in self.columns(name))
        self.spark.sql(f"CREATE OR REPLACE TEMP VIEW `{name}` AS SELECT {names} FROM {self.table(name)}")

    def _point(self, name: str, folder: str, schema: StructType) -> None:
        """Let the table be the files in ``folder``: one change in the catalogue, so readers
        see the old copy or the new one."""
        if self.has(name):
            self.spark.sql(f"ALTER TABLE {self.table(name)} SET LOCATION '{folder}'")
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        # The loads are found in the table's folder, and so move with it; the catalogue lists none.
        listed = self.spark.conf.get("spark.sql.hive.manageFilesourcePartitions")
        self.spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        try:
            self.spark.sql(f"CREATE TABLE {self.table(name)} ({columns}, load STRING) USING parquet "
                           f"PARTITIONED BY (load) LOCATION '{folder}'")
        finally:
            self.spark.conf.set("spark.sql.hive.manageFilesourcePartitions", listed)

    # -- table life cycle -----------------------------------------------------
    def create(self, name: str, schema: StructType) -> None:
        """Create table ``name``, or empty it."""
        self._write_copy(name, self.spark.createDataFrame([], schema), schema, F.lit("none"))

    def _write_copy(self, name: str, rows: DataFrame, schema: StructType, load: Column) -> str:
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        # an empty file carries the columns, so that the table can be read before any load
        rows.limit(0).coalesce(1).write.parquet(f"{folder}/load=none")
        rows.withColumn("load", load).write.mode("append").partitionBy("load").parquet(folder)
        self._point(name, folder, schema)
        self._show(name)
        return folder

    def _has_load(self, name: str, load_id: str) -> bool:
        """Whether the table has a folder for the load; the folders of other loads are not listed."""
        about = self.spark.sql(f"DESCRIBE FORMATTED {self.table(name)}").collect()
        folder = [row["data_type"] for row in about if row["col_name"] == "Location"][-1]
        jvm = self.spark.sparkContext._jvm
        load = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString("load", load_id)
        path = jvm.org.apache.hadoop.fs.Path(folder, load)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def append(self, name: str, rows: DataFrame, load_id: str | None = None,
               clustered: bool = False) -> str:
        """Append ``rows`` as one load; re-running the same ``load_id`` replaces it.

        Spark swaps the load's files once all are written, so a run that fails
        leaves those of an earlier run in place.
        """
        load_id = load_id or f"batch-{uuid.uuid4().hex[:12]}"
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.columns(name)])
        if self._has_load(name, load_id) and out.isEmpty():  # Spark replaces only loads that have rows
            self.spark.sql(f"INSERT OVERWRITE {self.table(name)} PARTITION (load = '{load_id}') SELECT * FROM {{rows}}",
                           rows=out.limit(0))
            return load_id
        if clustered:
            out = cluster_by_series(out)
        out.withColumn("load", F.lit(load_id)).write.mode("overwrite").insertInto(self.table(name))
        return load_id

    def replace(self, name: str, rows: DataFrame, clustered: bool = False, load: Column | None = None) -> DataFrame:
        """Write ``rows`` as a new copy of the table and switch to it; ``load`` may divide them into several loads.

        Returns what was written, with columns of ``rows`` that the table does not have.
        """
        schema = self.columns(name) if self.has(name) else TABLE_SCHEMAS.get(name, rows.schema)
        kinds = {f.name: f.dataType for f in schema}
        out = rows.select(*[F.col(c).cast(kinds.get(c, kind)).alias(c) for c, kind in ((f.name, f.dataType) for f in rows.schema)])
        folder = self._write_copy(name, cluster_by_series(out) if clustered else out, schema,
                                  F.lit("rewrite") if load is None else load)
        return self.spark.read.parquet(folder).select(*out.columns)

    def read(self, name: str, with_load: bool = False) -> DataFrame:
        """The table as it is now, loads of other sessions included; ``with_load`` adds each row's ``load``."""
        self.spark.catalog.refreshTable(self.table(name))
        rows = self.spark.table(self.table(name))
        return rows if with_load else rows.drop("load")

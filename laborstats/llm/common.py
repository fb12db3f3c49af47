"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstats.session import checkpoint_root

#: Whitespace between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"

#: Tables up to this many bytes are sent to every executor; larger ones are joined by shuffle.
BROADCAST_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and cut from its lineage,
    so a lost executor does not repeat the work behind it."""
    sc = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """``df`` with a broadcast hint if the sum of ``row_bytes`` over its rows is
    within :data:`BROADCAST_BYTES`, else ``df`` itself.  ``df`` should be
    checkpointed, as its rows are read to add up their size."""
    total = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_BYTES else df


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    return F.coalesce(F.array_remove(F.split(text, SPACE), ""), F.array().cast("array<string>"))


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, each computed once a row.

    Filters and later expressions refer to the values: as rows of a generator
    they are never replaced by their definitions, which would run them again,
    within a lambda even once for each array element.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller made in the same run, wherever Spark keeps it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

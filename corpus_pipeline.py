"""From raw documents to a training mixture, in five stages.

Each stage is a function of ``(spark, docs, data_dir)`` and returns the
documents it keeps with the columns they came with.  ``run`` writes what a
stage returns as Parquet and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstats.llm.common import broadcast_if_small, checkpointed, read_table, remove_folder
from laborstats.llm.contamination import find_benchmark_text
from laborstats.llm.lines import drop_common_lines
from laborstats.llm.mixture import mix_sources
from laborstats.llm.quality import judge_quality
from laborstats.llm.simhash import near_duplicates
from laborstats.session import new_work_dir


def _aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator uses, and the whole row in one column, so that no name clashes."""
    return docs.select(F.struct("*").alias("_row"), *used)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    judged = judge_quality(_aside(docs, "doc_id", "text"), read_table(spark, data_dir, "labels"))
    return judged.where("kept").select("_row.*")


def drop_site_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that are common in their source."""
    cleaned = drop_common_lines(_aside(docs, "source", "text"), "source")
    return cleaned.select(F.col("_row").withField("text", F.col("text")).alias("_row")).select("_row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one of smallest id.
    Documents without an id stay, and rows that share an id stay or go together."""
    found = near_duplicates(docs.select("doc_id", "text"))
    others = checkpointed(found.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy")).distinct())
    others = broadcast_if_small(others, F.lit(16))
    return docs.join(others, docs["doc_id"] == others["_copy"], "left_anti")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not contaminated with benchmark passages."""
    found = find_benchmark_text(_aside(docs, "text"), read_table(spark, data_dir, "benchmark"))
    return found.where("NOT contaminated").select("_row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mixture: each document as often as its source's weight asks for."""
    mixed = mix_sources(_aside(docs, "doc_id", "source", "text")).where("copies > 0")
    return mixed.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_site_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixture", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of a data folder's ``documents``.  Only the input of the last stage stays
    in the shared work folder, as the returned DataFrame reads it."""
    docs, before = read_table(spark, data_dir, "documents"), None
    for _, stage in STAGES[:-1]:
        folder = new_work_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.mode("overwrite").parquet(folder)
        docs = spark.read.parquet(folder)
        if before:
            remove_folder(spark, before)
        before = folder
    return STAGES[-1][1](spark, docs, data_dir)

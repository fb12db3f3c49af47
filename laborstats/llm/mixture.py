"""Mixing sources to target weights by repeating and sampling documents.

Each source gets a share of the mixture's words by its weight.  Its documents
are repeated floor(rate) times, with rate = target / size, and one more copy
is drawn with the probability that is left over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from laborstats.llm.common import broadcast_if_small, checkpointed, once, read_table, words

#: Weights of the sources, in the order of their names; they repeat.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mixture against all words, and of a source's part against the source, at most.
TOTAL, MOST = 1.5, 2.0
#: Steps in which the draws of a source are counted.
STEPS = 4096


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL,
                   most: float = MOST) -> DataFrame:
    """``sources`` (``source``, ``source_size``, a row each) with ``target``, the words to take.

    The sources, by name with NULL last, get the ``weights`` in turn and share
    ``total`` times all words by weight.  No target exceeds ``most`` times its
    source; what is over goes to the others by weight.  The windows run over
    one row a source, not over documents.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    fills = W.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    # Filled at an even level a weight, sources run full in the order of full_at.  The level
    # that uses up the total is the first that lies below the next source's full_at.
    filled = (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place))
        .withColumn("full_at", most * F.col("source_size") / F.col("weight"))
        .withColumn("before", F.coalesce(
            F.sum("source_size").over(fills.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("level", (total * F.sum("source_size").over(everything) - most * F.col("before"))
                    / F.sum("weight").over(fills.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level")))
                    .over(everything)["level"])
    )
    cap = most * F.col("source_size")
    return filled.select("source", "source_size", F.coalesce(
        F.least(F.col("weight") * F.col("level"), cap), cap).cast("double").alias("target"))


def _draw(seed: int) -> Column:
    """A number from 0 to 1 that depends on the document alone."""
    own = F.coalesce(F.col("doc_id").cast("string"), F.col("text"), F.lit(""))
    return F.shiftrightunsigned(F.xxhash64(own, F.lit(seed)), 11) / F.lit(2.0 ** 53)


def mix_sources(docs: DataFrame, seed: int = 7, weights: tuple[float, ...] = WEIGHTS,
                total: float = TOTAL, most: float = MOST) -> DataFrame:
    """``docs`` (with ``doc_id``, ``source`` and ``text``) and the columns ``size`` (words),
    ``source_size``, ``target`` and ``copies``, how often the mixture takes the document;
    they replace columns of these names.

    The extra copy goes to documents whose hash draw lies under the source's
    cut.  The cut is the left-over fraction, moved to the nearest step at which
    the drawn documents hold that fraction of the source's words, so that a
    few very long documents do not carry a source away from its target.
    Reruns agree.  A NULL text has size 0; a NULL source is a source.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    sized = once(docs, size=F.size(words(F.col("text"))).cast("bigint"), _draw=_draw(seed))
    step = F.floor(F.col("_draw") * STEPS)
    steps = checkpointed(sized.groupBy("source", step.alias("step")).agg(F.sum("size").alias("size")))
    targets = source_targets(steps.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, total, most).withColumnRenamed("source", "_source")
    running = F.sum("size").over(W.partitionBy("_source").orderBy("step"))
    wanted = F.col("target") - F.floor(F.col("rate")) * F.col("source_size")
    cuts = (
        steps.join(targets, steps["source"].eqNullSafe(targets["_source"]))
        .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        .select("_source", "source_size", "target", "rate", "step", F.abs(running - wanted).alias("off"),
                wanted.alias("wanted"))
        .groupBy("_source", "source_size", "target", "rate")
        .agg(F.min(F.struct("off", "step")).alias("nearest"), F.min("wanted").alias("wanted"))
        .select("_source", "source_size", "target", F.floor("rate").alias("_whole"),
                F.when(F.col("nearest.off") < F.col("wanted"), F.col("nearest.step") + 1)
                .otherwise(0).alias("_cut"))
    )
    small = broadcast_if_small(checkpointed(cuts), F.lit(48) + F.coalesce(F.octet_length("_source"), F.lit(0)))
    return (
        sized.join(small, sized["source"].eqNullSafe(small["_source"]))
        .withColumn("copies", (F.col("_whole") + (step < F.col("_cut")).cast("int")).cast("int"))
        .drop("_draw", "_source", "_whole", "_cut")
    )


def mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mixture takes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))

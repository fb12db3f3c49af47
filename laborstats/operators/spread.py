"""Spreading narrow inputs over the cluster before CPU-heavy work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when its scan yields
    fewer partitions than that (one small file read as a single split).

    Large inputs already arrive in many splits and pass through unchanged,
    so this adds no shuffle at scale.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD interface (Spark Connect) keep the scan's split.
        return df
    if partitions < parallelism:
        return df.repartition(parallelism)
    return df

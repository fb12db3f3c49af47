"""Spark session settings and the shared work folder.

Jobs that write (loads, rewrites, streams) put their files under a folder
shared by the whole cluster.  That folder is the one the cluster names in
``spark.checkpoint.dir``; it is read from the session and never invented on
a cluster.  Only a local session without the setting gets a fresh folder of
its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "laborstats",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs rely on (ANSI mode, UTC, AQE)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(SESSION_DEFAULTS)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs rely on to an existing session."""
    for key in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone",
                "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, SESSION_DEFAULTS[key])
    return spark


def keep_methods_compilable(spark: SparkSession) -> None:
    """Let Spark generate a method a step where one for all steps would be too long.

    Java leaves methods beyond 8000 bytes of code uncompiled, and long column
    expressions such as those of the file parser then run several times slower.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local session (as in tests), a fresh
    folder is created and set; on a cluster its absence is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="laborstats-")
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and cut from its lineage,
    so a lost executor does not repeat the work behind it."""
    sc = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read back: its rows are worked out once,
    where :func:`checkpointed` runs the last stage behind them twice."""
    folder = new_work_dir(df.sparkSession, "written")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The name of a fresh folder under the shared checkpoint folder; Spark makes it when it writes."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/laborstats/{purpose}-{uuid.uuid4().hex[:12]}"

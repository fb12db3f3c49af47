"""Bulk export of a table to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names are quoted: ``year`` and ``value`` are reserved words in some databases.
ALL_CES_DDL = (
    'CREATE TABLE {table} ("series_id" VARCHAR(64) NOT NULL, "year" INTEGER NOT NULL, '
    '"period" VARCHAR(8) NOT NULL, "value" DECIMAL(18,4) NOT NULL, "footnote_codes" VARCHAR(64))'
)


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 2000,
               properties: dict[str, str] | None = None, create_ddl: str | None = ALL_CES_DDL) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_size`` rows per insert.

    With ``create_ddl`` the table is created first with its required
    columns (through Spark's JDBC writer, so the driver never holds rows).
    Each task commits its own batches; a failed run may leave committed
    batches behind.
    """
    props = dict(properties or {})
    if create_ddl:
        execute_ddl(df.sparkSession, url, create_ddl.format(table=table), props)
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option(
        "batchsize", batch_size)
    for k, v in props.items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def execute_ddl(spark, url: str, ddl: str, properties: dict[str, str] | None = None) -> None:
    """Run one DDL statement on the database from the Spark driver."""
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        info.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        stmt = conn.createStatement()
        stmt.execute(ddl)
        stmt.close()
    finally:
        conn.close()


def read_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])

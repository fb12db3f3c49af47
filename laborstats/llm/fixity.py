"""Fixity audit of web archives: find the records in which two replicas differ.

Each archive's records are hashed in the order of their offsets, the hashes of
a range of records are hashed again, and those of all ranges make the archive's
root.  Replicas are compared from the roots down, following only branches that
differ.  Ranges are cut by record number and not by bytes: a record that was
lost or cut short moves all later offsets, but changes no range except its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from laborstats.llm.common import checkpointed

#: Record numbers in one archive file, and in one range of it.
ARCHIVE, RANGE = 4096, 64


def warc_record(url, html, record_id):
    """A page as the text of a WARC response record.  NULL counts as empty."""
    body = F.coalesce(html, F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def archive_records(pages: DataFrame) -> DataFrame:
    """The records of ``pages`` (``page_id``, ``url``, ``html``): ``archive``, ``number``, ``offset``
    and ``length`` in bytes, ``page_id`` and the record's ``hash``.

    Pages without an id are numbered by a hash of their content.  The texts are
    hashed where they are read; only hashes are moved to work out the offsets.
    """
    record = warc_record(F.col("url"), F.col("html"), F.col("page_id"))
    before = W.partitionBy("archive").orderBy("number", "hash").rowsBetween(W.unboundedPreceding, -1)
    return (
        pages.select(
            F.coalesce(F.col("page_id").cast("bigint"), F.xxhash64("url", "html")).alias("number"),
            "page_id", F.octet_length(record).cast("bigint").alias("length"), F.sha2(record, 256).alias("hash"))
        .withColumn("archive", F.floor(F.col("number") / ARCHIVE))
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    )


def _hashed(nodes: DataFrame, *keys: str) -> DataFrame:
    """One hash for all ``nodes`` (``number``, ``hash``) with the same keys, in order."""
    parts = F.array_sort(F.collect_list(F.struct("number", "hash")))
    return nodes.groupBy(*keys).agg(F.min("number").alias("number"), F.sha2(F.array_join(F.transform(
        parts, lambda p: F.concat_ws(":", p["number"], p["hash"])), ","), 256).alias("hash"))


def _apart(ours: DataFrame, theirs: DataFrame, *keys: str) -> DataFrame:
    """The keys under which the two sides have other hashes, or only one side has any."""
    sides = ours.select(*keys, "hash", F.lit(1).alias("side")).unionByName(theirs.select(*keys, "hash", F.lit(2).alias("side")))
    return sides.groupBy(*keys).agg(F.count_distinct("side").alias("sides"), F.count_distinct("hash").alias("hashes")).where(
        "sides = 1 OR hashes > 1").select(*keys)


def differing_records(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """The records of two replicas, as from :func:`archive_records`, that differ: ``archive``,
    ``offset``, ``page_id``, ``length``, ``kind`` and both hashes.

    ``kind`` is ``changed``, ``missing`` (only ours) or ``extra`` (only theirs); offset and
    length are ours if we have the record.  Records that share a number are
    compared in the order of their hashes.  Equal replicas give no rows.
    """
    records = [checkpointed(side.withColumn("range", F.floor(F.col("number") / RANGE))) for side in (ours, theirs)]
    ranges = [checkpointed(_hashed(side, "archive", "range")) for side in records]
    archives = _apart(*(_hashed(side, "archive") for side in ranges), "archive")
    open_ranges = checkpointed(_apart(*(side.join(archives, "archive", "left_semi") for side in ranges), "archive", "range"))
    turn = F.row_number().over(W.partitionBy("archive", "number").orderBy("hash"))
    a, b = (side.join(open_ranges, ["archive", "range"], "left_semi").select(
        "archive", "number", turn.alias("turn"), F.struct("offset", "page_id", "length", "hash").alias(name))
        for side, name in zip(records, ("our", "their")))
    one = F.coalesce("our", "their")
    kind = F.when(F.col("their").isNull(), "missing").when(F.col("our").isNull(), "extra").otherwise("changed")
    return (a.join(b, ["archive", "number", "turn"], "full").where(~F.col("our.hash").eqNullSafe(F.col("their.hash")))
            .select("archive", one["offset"].alias("offset"), one["page_id"].alias("page_id"), one["length"].alias("length"),
                    kind.alias("kind"), F.col("our.hash").alias("hash"), F.col("their.hash").alias("found_hash")))

"""Line deduplication by how common a line is on its site.

A line that stands on more than a given share of a site's pages is boilerplate
there (a menu, a notice) and is removed from them; the same line stays on
sites where it is rare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstats.llm.common import broadcast_if_small, checkpointed, read_table

#: Largest share of a site's pages that may hold a line.
MAX_SHARE = 0.05
#: A line on fewer pages than this is never boilerplate, however small the site.
MIN_PAGES = 5

_SPACES = " \t\n\x0b\x0c\r"


def _line_key(line):
    return F.xxhash64(F.btrim(line, F.lit(_SPACES)))


def common_lines(docs: DataFrame, site: str, max_share: float = MAX_SHARE,
                 min_pages: int = MIN_PAGES) -> DataFrame:
    """Per ``site``, the hashes ``common`` of its boilerplate lines.

    A site has at most (mean lines a page) / ``max_share`` of them, however
    many pages it has.
    """
    written = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    pages = docs.where(F.col(site).isNotNull()).groupBy(site).agg(F.count("*").alias("pages"))
    held = (
        docs.where(F.col(site).isNotNull())
        .select(site, F.explode_outer(F.array_distinct(F.transform(written, _line_key))).alias("line"))
        .groupBy(site, "line").agg(F.count("*").alias("held"))
        .where((F.col("held") >= min_pages) & F.col("line").isNotNull())
    )
    return (held.join(broadcast_if_small(checkpointed(pages), F.lit(16) + F.octet_length(site)), site)
            .where(F.col("held") > max_share * F.col("pages"))
            .groupBy(site).agg(F.collect_set("line").alias("common")))


def drop_common_lines(docs: DataFrame, site: str, max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with the boilerplate lines of each ``site`` removed from ``text``, and the
    BIGINT columns ``n_lines`` and ``n_dropped``.

    Lines are compared without the blanks around them; blank lines stay.
    Documents without a site, and NULL texts, do not change.
    """
    common = checkpointed(common_lines(docs.select("text", site), site, max_share, min_pages)
                          .withColumnsRenamed({site: "_site", "common": "_common"}))
    small = broadcast_if_small(common, F.octet_length("_site") + 8 * F.size("_common"))
    lines = F.split("text", "\n")
    kept = F.when(F.col("_common").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains("_common", _line_key(x)) | ~x.rlike(r"[^\x20\x09-\x0D]")))
    joined = docs.join(small, docs[site] == small["_site"], "left")
    n_lines, n_kept = (F.coalesce(F.size(x), F.lit(0)).cast("bigint") for x in (lines, kept))
    return (joined.withColumns({"n_lines": n_lines, "n_dropped": n_lines - n_kept,
                                "text": F.array_join(kept, "\n")})
            .drop("_site", "_common"))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_common_lines(docs, "source")

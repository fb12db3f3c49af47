"""Main text of web pages by the template that their site repeats.

Tokens (tags and pieces of text, each with its place in the page) that occur
equally often on the same pages of a site form an equivalence class.  Classes
that cover most pages and lie within each other make up the site's template.
What is left are the template's slots; those in menus, adverts, footers and
the like are skipped, and the others hold the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstats.llm.common import broadcast_if_small, checkpointed, read_table

#: A class belongs to the template if it covers this share of a site's pages, and so many pages.
MIN_SHARE, MIN_PAGES = 0.8, 5

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<more>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+[^>]*)>"
    r"|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold no article text, wherever they stand.
_ASIDE = frozenset("head nav footer aside form button select dialog menu object audio video canvas".split())
#: Words in an element's class, id or role that say the same.  Within an article they do so
#: only where all other words of the name are :data:`_PLAIN_NAMES`.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal overlay newsletter subscribe signup login sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs pagination pager footer masthead comment comments disqus respond replies share "
    "sharing social related recommended widget complementary contentinfo search toolbar".split())
_PLAIN_NAMES = frozenset(
    "area bar block body bottom box col column container content group header inner item items left link links list main "
    "outer panel post posts right row section site text title top unit widget wrap wrapper".split())
_ARTICLE = frozenset(("article", "main"))
_ROOTS = frozenset(("html", "body", "article", "main"))


class Block(NamedTuple):
    """A run of text between block tags: a hash of the tags around it, its text, and where it stands."""

    place: int
    text: str
    aside: bool
    article: bool
    item: bool
    linked: bool


def _is_aside(tag: str, more: str, in_article: bool) -> bool:
    if tag in _ROOTS:
        return False
    if tag in _ASIDE or tag == "header" and not in_article:
        return True
    names = " ".join(value.strip("\"'") for _, value in _NAMES.findall(more)).split() if "=" in more else ()
    for name in names:
        parts = {p.lower() for p in _PARTS.findall(name)}
        if parts & _ASIDE_NAMES and not (in_article and parts - _ASIDE_NAMES - _PLAIN_NAMES):
            return True
    return False


def page_blocks(html: str) -> Iterator[Block]:
    """The blocks of text of a page, in order.  Unclosed elements end with the one around them."""
    opened: list[tuple[str, bool, int]] = []  # with the hash of the block tags up to there
    asides, articles, items, links = 0, 0, 0, 0
    pieces: list[str] = []
    plain = False  # text outside links

    def block() -> Iterator[Block]:
        nonlocal plain
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield Block(opened[-1][2] if opened else 0, text, asides > 0, articles > 0, items > 0, not plain)
        plain = False

    def close(at: int) -> None:
        nonlocal asides, articles, items, links
        for tag, aside, _ in opened[at:]:
            asides -= aside
            articles -= tag in _ARTICLE
            items -= tag == "li"
            links -= tag == "a"
        del opened[at:]

    def read(text: str) -> None:
        nonlocal plain
        pieces.append(text)
        plain = plain or not links and not text.isspace() and text != ""

    done = 0
    for m in _MARKUP.finditer(html):
        read(html[done:m.start()])
        done = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            yield from block()
        elif tag == "br":
            pieces.append(" ")
        if m["end"]:
            at = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == tag), None)
            if at is not None and not (tag in _INLINE and any(t not in _INLINE for t, *_ in opened[at:])):
                close(at)
            continue
        if tag not in _INLINE:
            # a new block ends an open paragraph, and an item ends the item before it
            while opened and (opened[-1][0] in _INLINE or opened[-1][0] == "p" or tag == opened[-1][0] in ("li", "dt", "dd", "tr", "td", "th", "option")):
                close(len(opened) - 1)
        if tag not in _VOID and not m["more"].endswith("/"):
            aside = _is_aside(tag, m["more"], articles > 0)
            place = opened[-1][2] if opened else 0
            opened.append((tag, aside, place if tag in _INLINE else xxhash.xxh64_intdigest(tag, place)))
            asides += aside
            articles += tag in _ARTICLE
            items += tag == "li"
            links += tag == "a"
    read(html[done:])
    yield from block()


def token(block: Block) -> int:
    """The hash of a block's place and text."""
    return xxhash.xxh64_intdigest(f"{block.place}\n{block.text}", 0) - (1 << 63)


def site_templates(pages: DataFrame, min_share: float = MIN_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per ``host`` of ``pages`` (``host``, ``url``, ``html``), the text tokens of its ``template``.

    A token's occurrence vector, its count on each page, is held as the XOR of
    one hash a page, so tokens are grouped into classes without gathering a
    site's pages.  A site has at most (mean tokens a page) / ``min_share`` of them.
    """

    @F.arrow_udf("array<struct<token:bigint,times:int>>")
    def tokens(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("token", pa.int64()), ("times", pa.int32())]))
        return pa.array([[{"token": t, "times": n} for t, n in Counter(
            token(b) for b in page_blocks(x.as_py() or "")).items()] for x in texts], kind)

    known = pages.where("host <> ''")
    sizes = checkpointed(known.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages))
    sizes = broadcast_if_small(sizes, F.lit(16) + F.octet_length("host"))
    vectors = (
        known.join(sizes, "host", "left_semi")
        .select("host", F.xxhash64("url", F.octet_length("html")).alias("page"), F.explode(tokens("html")).alias("t"))
        .groupBy("host", "t.token")
        .agg(F.bit_xor(F.xxhash64("page", "t.times")).alias("vector"), F.count("*").alias("support"))
        .where(F.col("support") >= min_pages)
    )
    classes = vectors.groupBy("host", "vector", "support").agg(F.collect_set("token").alias("tokens"))
    return (classes.join(sizes, "host").where(F.col("support") >= min_share * F.col("pages"))
            .groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template")))


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The blocks of a page's article that its site's template leaves open, two line feeds apart."""
    blocks = [b for b in page_blocks(html or "") if not b.aside and token(b) not in template]
    if any(b.article for b in blocks):
        blocks = [b for b in blocks if b.article]
    else:  # without a marked article, list items that are links alone are a menu
        blocks = [b for b in blocks if not (b.linked and b.item)]
    return "\n\n".join(b.text for b in blocks)


def extract_main_text(pages: DataFrame, min_share: float = MIN_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` (with ``url`` and ``html``) and ``text``, the article's text, which replaces
    a column of that name.  Pages without a host, and of small sites, have no template;
    only their markup is judged.  A NULL html gives an empty text.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    pages = pages.drop("text").withColumn("_host", host)
    found = checkpointed(site_templates(pages.select(F.col("_host").alias("host"), "url", "html"), min_share, min_pages)
                         .withColumnRenamed("host", "_site").withColumnRenamed("template", "_template"))
    small = broadcast_if_small(found, F.octet_length("_site") + 8 * F.size("_template"))

    @F.arrow_udf("string")
    def extract(texts: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py(), frozenset(t.as_py() or ())) for x, t in zip(texts, templates)], pa.string())

    return (pages.join(small, pages["_host"] == small["_site"], "left")
            .withColumn("text", extract("html", "_template")).drop("_host", "_site", "_template"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))

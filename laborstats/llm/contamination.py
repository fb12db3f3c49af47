"""Benchmark decontamination: find benchmark passages in documents.

All word windows of the benchmark's questions and answers go into one
Aho-Corasick automaton, which reads each text once.  Its letters are whole
words, so that a text of n words takes n steps.  A large benchmark is cut into
blocks: a task holds the automaton of one block at a time, and searches a stock of
texts with each before it reads on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstats.llm.common import checkpointed, once, read_table

#: Consecutive words of a window; a shorter item is one window.
WINDOW = 13
#: A document is contaminated if at least one in so many of its words is hit.
WORDS_PER_HIT = 20
#: Benchmark words in one automaton, and automata in one pass over the documents, at most.
BLOCK_WORDS, PASS_BLOCKS = 200_000, 20
#: Bytes of text that a task keeps while it searches them with one automaton after the other, about.
STOCK_BYTES = 64 << 20

#: Letters in lower case, digits, and all bytes of other scripts; the rest separates words.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                for c in range(256))

_FOUND = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([
    ("item", pa.string()), ("first", pa.int32()), ("last", pa.int32()),
    ("start", pa.int32()), ("end", pa.int32())])))])
_FOUND_SQL = "struct<n_words:bigint,hits:array<struct<item:string,first:int,last:int,start:int,end:int>>>"


def normal_words(text: bytes | None) -> list[bytes]:
    """The words of a text as they are compared."""
    return (text or b"").translate(_NORMAL).split()


def benchmark_blocks(items: DataFrame, window: int = WINDOW,
                     most: int = BLOCK_WORDS) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items (``item_id``, ``text``) as words with blanks between, in blocks of up to ``most`` words.
    Longer items are cut so that the pieces share all but one word of a window."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for item, text in rows.toLocalIterator():
        found = normal_words(bytes(text or b""))
        for at in range(0, max(1, len(found) - window + 1), most):
            piece = found[at:at + most + window - 1]
            if piece and size + len(piece) > most and block:
                yield block
                block, size = [], 0
            if piece:
                block.append((item, b" ".join(piece)))
                size += len(piece)
    if block:
        yield block


class WindowSearch:
    """An automaton over the windows of some items."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW):
        self.letters: dict[bytes, str] = {}
        windows: dict[str, list[str | None]] = {}
        for item, passage in items:
            found = passage.split()
            for w in found:
                code = len(self.letters) + 1
                self.letters.setdefault(w, chr(code if code < 0xD800 else code + 0x800))
            text = "".join(map(self.letters.__getitem__, found))
            for at in range(max(1, len(text) - window + 1)):
                owners = windows.setdefault(text[at:at + window], [])
                if item not in owners:
                    owners.append(item)
        self.automaton = ahocorasick.Automaton()
        for text, owners in windows.items():
            self.automaton.add_word(text, (len(text), owners))
        self.automaton.make_automaton()

    def find(self, text: bytes | None) -> dict:
        """The number of words, and each item's hits: first and last word, and start and end
        as characters of the text as it is.  Windows of an item that touch are one hit."""
        found = normal_words(text)
        letters = "".join([self.letters.get(w, "\0") for w in found])
        hits: dict[str | None, list[list[int]]] = {}
        for last, (size, owners) in self.automaton.iter(letters):
            for item in owners:
                own = hits.setdefault(item, [])
                if own and own[-1][1] >= last - size:
                    own[-1][:] = min(own[-1][0], last - size + 1), last
                else:
                    own.append([last - size + 1, last])
        if not hits:
            return {"n_words": len(found), "hits": []}
        starts, ends, chars = _places(text)
        return {"n_words": len(found), "hits": [
            {"item": item, "first": a, "last": b, "start": int(chars[starts[a]]), "end": int(chars[ends[b]])}
            for item, own in hits.items() for a, b in own]}


def _places(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words start and end, in bytes, and the characters before each byte."""
    inside = np.frombuffer(text.translate(_NORMAL), np.uint8) != 32
    turns = np.diff(np.r_[False, inside, False].astype(np.int8))
    chars = np.r_[0, np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)]
    return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1), chars


def _stocks(batches: Iterator[pa.Array], most: int = STOCK_BYTES) -> Iterator[list[pa.Array]]:
    """The batches in lists of about ``most`` bytes."""
    stock, size = [], 0
    for texts in batches:
        stock.append(texts)
        size += texts.nbytes
        if size >= most:
            yield stock
            stock, size = [], 0
    if stock:
        yield stock


def _search(blocks: Broadcast, window: int, text: Column) -> Column:
    """A column of what the automata of some blocks find."""

    @F.arrow_udf(_FOUND_SQL)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first, *others = blocks.value
        if not others:
            items = WindowSearch(first, window)
            for texts in batches:
                yield pa.array([items.find(t.as_py()) for t in texts], _FOUND)
            return
        for stock in _stocks(batches):
            found = [[{"n_words": 0, "hits": []} for _ in texts] for texts in stock]
            for block in blocks.value:
                items = WindowSearch(block, window)
                for texts, rows in zip(stock, found):
                    for t, row in zip(texts, rows):
                        now = items.find(t.as_py())
                        row["n_words"] = now["n_words"]
                        row["hits"] += now["hits"]
            yield from (pa.array(rows, _FOUND) for rows in found)

    return search(text.cast("binary"))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        block_words: int = BLOCK_WORDS, pass_blocks: int = PASS_BLOCKS) -> DataFrame:
    """``docs`` (with ``text``) and the columns ``n_words``, ``n_hit``, ``items``, ``spans``
    and ``contaminated``, which replace any of these names.

    A word is hit if it lies in a window of ``window`` words that also occurs
    in an item of ``benchmark`` (``item_id``, ``text``).  ``items`` are the ids found, sorted
    as text; ``spans`` are the hits' items and character offsets.  NULL texts
    have no words.  An item without an id is searched for, but not named.
    A benchmark of more than ``pass_blocks`` blocks of ``block_words`` words takes several
    passes, and the documents are written down between them.
    """
    docs = docs.drop("n_words", "n_hit", "items", "spans", "contaminated")
    sc = docs.sparkSession.sparkContext
    blocks = benchmark_blocks(benchmark, window, block_words)
    sent = sc.broadcast(list(islice(blocks, pass_blocks)) or [[]])
    found = docs.withColumn("_found", _search(sent, window, F.col("text")))
    while more := list(islice(blocks, pass_blocks)):
        found = checkpointed(found)
        sent.destroy()
        sent = sc.broadcast(more)
        found = (found.withColumn("_more", _search(sent, window, F.col("text")))
                 .withColumn("_found", F.col("_found").withField("hits", F.concat("_found.hits", "_more.hits"))).drop("_more"))
    found = once(found, n_words=F.col("_found")["n_words"], _hits=F.col("_found")["hits"]).drop("_found")
    hit_words = F.array_distinct(F.flatten(F.transform("_hits", lambda h: F.sequence(h["first"], h["last"]))))
    return (
        once(found, n_hit=F.size(hit_words).cast("bigint"),
             items=F.array_compact(F.array_sort(F.array_distinct(F.col("_hits")["item"]))),
             spans=F.transform("_hits", lambda h: F.struct(h["item"], h["start"], h["end"])))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")))
        .drop("_hits")
    )


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that come from the benchmark, and whether they are too many."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")

"""Ranked lexical search with bit-sliced Bloom signatures.

A document's signature is a row of bits, some of which each of its terms sets.
The signatures of a block of documents are kept by bit: one bitmap over the
documents for each place in the row.  Where the bitmaps of a term's places are
all set, the document may hold the term; where one is not, it does not.  Terms
are entered again once they occur two and four times, so that weighted sums of
bitmaps bound a document's score from above.  Only documents whose bound reaches
the scores already found are scored exactly.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborstats.llm.common import checkpointed, read_table

#: Documents returned for each item.
TOP = 50
#: Bytes of item texts that are searched for at once, about; more are searched for in turns.
ITEM_BYTES = 4 << 20
#: Occurrences from which on a term is entered once more in a signature.
LEVELS = (1, 2, 4)
#: Places that a term sets for each level, and places in a row for each term of the longest document.
PLACES, ROOM = 3, 6
#: Documents whose signatures are sliced together, and the same times the terms of the longest, at most.
BLOCK_DOCS, BLOCK_CELLS = 1024, 1 << 22

# Digits, letters and everything outside ASCII belong to terms; A-Z are lower-cased.
_TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text."""
    return (text or b"").translate(_TERMS).split()


def _gain(times: np.ndarray | int, length: np.ndarray | int) -> np.ndarray | int:
    """What a term adds for each unit of its weight: less for each repeat, and less in long documents."""
    return (1_000_000_000 * times) // (1000 * times + 20 * length)


class Signatures:
    """The sliced signatures of a block of documents, given their terms with how often each occurs."""

    def __init__(self, counts: list[Counter]):
        entries = [[sum(times >= low for times in c.values()) for low in LEVELS] for c in counts]
        self.width = max(64, ROOM * max(map(sum, entries), default=0))
        names: dict[bytes, int] = {}
        term = np.array([names.setdefault(t, len(names)) for c in counts for t in c], np.int64)
        times = np.array([n for c in counts for n in c.values()], np.int64)
        doc = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
        places = self.places(list(names))
        bits = np.zeros((self.width, len(counts)), bool)
        for level, low in enumerate(LEVELS):
            often = times >= low
            bits[places[level][term[often]], doc[often, None]] = True
        self.slices = np.packbits(bits, axis=1)
        self.size = len(counts)

    def places(self, names: list[bytes]) -> np.ndarray:
        """By level and term, the places that it sets."""
        hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in names], np.uint64)
        first, step = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32) | np.uint64(1)
        turns = np.arange(len(LEVELS) * PLACES, dtype=np.uint64).reshape(len(LEVELS), 1, PLACES)
        return ((first[:, None] + turns * step[:, None]) % np.uint64(self.width)).astype(np.int64)

    def may_hold(self, names: list[bytes]) -> np.ndarray:
        """By level, term and document: may the term occur so often?  Never false where it does."""
        found = np.bitwise_and.reduce(self.slices[self.places(names)], axis=2)
        return np.unpackbits(found, axis=2, count=self.size)


class Search:
    """The best documents so far for each item, over blocks of documents given one after another."""

    def __init__(self, items: list[list[int]], names: list[bytes], weights: list[int], documents: int, terms: int, top: int):
        self.items, self.names, self.weights, self.top = items, names, weights, top
        self.documents, self.terms = documents, terms
        self.of_item = np.zeros((len(items), len(names)), np.float32)
        for i, own in enumerate(items):
            self.of_item[i, own] = [weights[t] for t in own]
        self.best: list[list[tuple[int, int]]] = [[] for _ in items]  # heaps of (score, -doc_id)
        self.scored = 0

    def add(self, ids: list[int], counts: list[Counter]) -> None:
        length = np.array([50 + 50 * c.total() * self.documents // self.terms for c in counts])
        held = Signatures(counts).may_hold(self.names).astype(np.float32)
        # the most that a term can add if it occurs from this level on, less what the level before gave
        most = [_gain(high - 1, length) for high in LEVELS[1:]] + [np.full(len(ids), 1_000_000)]
        bounds = sum((self.of_item @ on) * (now - before)
                     for on, now, before in zip(held, most, [np.zeros(len(ids)), *most])) * 1.0001 + 1
        for item, (own, bound, best) in enumerate(zip(self.items, bounds, self.best)):
            for at in np.argsort(-bound, kind="stable").tolist():
                if bound[at] <= 1 or len(best) == self.top and bound[at] < best[0][0]:
                    break  # so are all that follow
                self.scored += 1
                count, long = counts[at], int(length[at])
                score = sum(self.weights[t] * _gain(n, long) for t in own if (n := count.get(self.names[t])))
                if score > 0:
                    (heapq.heappush if len(best) < self.top else heapq.heappushpop)(best, (score, -ids[at]))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[Counter]]]:
    """Documents with terms, in blocks of bounded size."""
    ids, counts, longest = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if not (found := Counter(terms(text.as_py()))):
                continue
            longest = max(longest, len(found))
            if ids and (len(ids) == BLOCK_DOCS or (len(ids) + 1) * longest > BLOCK_CELLS):
                yield ids, counts
                ids, counts, longest = [], [], len(found)
            ids.append(doc)
            counts.append(found)
    if ids:
        yield ids, counts


def _count(docs: DataFrame, names: list[bytes]) -> tuple[int, int, list[int]]:
    """How many documents have terms, how many terms these have, and how many documents hold each of ``names``."""
    numbers = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(names)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        holding, documents, length = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for text in batch.column(1):
                if found := terms(text.as_py()):
                    documents, length = documents + 1, length + len(found)
                    holding[[known[t] for t in known.keys() & set(found)]] += 1
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-2, -1, at]), pa.array(np.r_[documents, length, holding[at]])],
                                         ["term", "n"])

    found = docs.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    totals = {r["term"]: r["n"] for r in found.collect()}
    numbers.unpersist()
    return totals.get(-2, 0), totals.get(-1, 0), [totals.get(i, 0) for i in range(len(names))]


def _search(docs: DataFrame, items: list[tuple], kind: str, top: int) -> DataFrame:
    """The best documents of each task for each of ``items``, pairs of an id and its terms."""
    names = sorted({t for _, own in items for t in own})
    documents, length, holding = _count(docs, names)
    weights = [int(np.floor(1000 * np.log((2 * documents + 2) / (2 * n + 1)))) for n in holding]
    place = {t: i for i, t in enumerate(names)}
    wanted = [[place[t] for t in own if holding[place[t]]] for _, own in items]
    given = docs.sparkSession.sparkContext.broadcast(
        (pa.array([i for i, _ in items]), (wanted, names, weights, documents, max(length, 1), top)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, settings = given.value
        found = Search(*settings)
        for block in _blocks(batches):
            found.add(*block)
        rows = [(i, -doc, score) for i, best in enumerate(found.best) for score, doc in best]
        at, doc, score = (pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], [])))
        yield pa.RecordBatch.from_arrays([keys.take(at), doc, score], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(search, f"item_id {kind}, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """For each of ``items`` (``item_id``, ``text``), its ``top`` documents of ``docs`` (``doc_id``, ``text``).

    Columns: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, which is above 0.
    Of equal scores the smaller ``doc_id`` comes first.  Items are searched for in
    turns of about :data:`ITEM_BYTES`, each in two passes over the documents: one
    counts terms, the other signs, bounds and scores.

    A NULL or empty text has no terms: as a document it is not counted, as an item
    it has no rows.  Rows that share an ``item_id`` make one item with the terms of
    all.  Rows without a ``doc_id`` are left out.  Other columns are ignored.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = size // ITEM_BYTES + 1
    found = None
    for turn in range(turns):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).select("item_id", F.col("text").cast("binary"))
        own: dict[object, set[bytes]] = {}
        for item, text in rows.toLocalIterator():
            own.setdefault(item, set()).update(terms(bytes(text or b"")))
        part = _search(docs, [(i, sorted(t)) for i, t in own.items() if t], kind, top)
        part = part if turns == 1 else checkpointed(part)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that score highest for each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

"""Removal of long strings that occur more than once, byte by byte.

Every string of ``length`` bytes has an anchor, the smallest hash among its short
byte groups, and equal strings have the same one.  A stretch is a run of places
where strings with one anchor start, up to the last one's end.  Stretches whose
anchor comes once in the corpus repeat nothing and go no further.  Equal
stretches repeat as a whole, which their hashes tell.  Unlike stretches with one
anchor may still share long strings: one of each kind goes to the anchor's task,
where a run-length index finds what they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstats.llm.common import checkpointed, read_table
from laborstats.llm.runindex import RunIndex

#: Bytes of a string that may not repeat, and of the groups that anchor it.
LENGTH, GROUP = 200, 32
#: Bytes of text in one index, about.
INDEX_BYTES = 1 << 20
#: Unlike stretches that one task compares.  An anchor with more, as a phrase between ever other
#: words has, is split up: the strings around it are compared one by one, by their own hashes.
KINDS = 1 << 14
#: Bytes of text that are hashed at once, about: few enough to stay in a processor's cache.
_PIECE = 1 << 17

_CUT = "key bigint, content bigint, doc_id bigint, start int, stop int, loops boolean"
_KINDS = {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}


def _batch(columns: tuple, names: str) -> pa.RecordBatch:
    fields = [f.split() for f in names.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, _KINDS[kind]) for c, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


def _slide(values: np.ndarray, reach: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``reach`` neighbours, from more and more of them."""
    done = 1
    while done < reach:
        step = min(done, reach - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _group_hashes(data: np.ndarray, group: int) -> np.ndarray:
    """A 64-bit hash of each ``group`` neighbouring bytes, from those of shorter groups."""
    odd, done = np.uint64(0x9E3779B97F4A7C15), 1
    hashes = (data.astype(np.uint64) + np.uint64(1)) * odd
    hashes ^= hashes >> np.uint64(32)
    while done < group:
        step = min(done, group - done)
        hashes = hashes[:-step] * odd + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        done += step
    return hashes


def stretches(texts: list[bytes], length: int = LENGTH, group: int = GROUP) -> tuple[np.ndarray, ...]:
    """The stretches of some texts: anchor, text, start, stop, and whether the anchor comes
    twice in it, as in text that goes in circles."""
    joined, sizes = b"".join(texts), np.array([len(t) for t in texts])
    if len(joined) < length:
        return (*(np.empty(0, np.int64) for _ in range(4)), np.empty(0, bool))
    hashes, reach = _group_hashes(np.frombuffer(joined, np.uint8), group), length - group + 1
    low = _slide(hashes, reach, np.minimum)
    ends = np.cumsum(sizes)
    own = np.repeat(np.arange(len(texts)), sizes)[:len(low)]
    whole = np.arange(length, len(joined) + 1) <= ends[own]  # strings that do not run into the next text
    edge = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (own[1:] != own[:-1])] | ~whole)
    after = np.r_[edge[1:], len(low)][whole[edge]]
    edge = edge[whole[edge]]
    rim = np.zeros(reach - 1, np.uint64)
    anchors = hashes[hashes == _slide(np.r_[rim, low, rim], reach, np.maximum)]
    loops = np.isin(low[edge], anchors[1:][anchors[1:] == anchors[:-1]])
    base = (ends - sizes)[own[edge]]
    return low[edge].view(np.int64), own[edge], edge - base, after - base + length - 1, loops


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[bytes]]]:
    """The documents of a batch, a few at a time."""
    ids, texts, size = [], [], 0
    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        ids.append(doc)
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= _PIECE:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """All stretches of ``docs``, with a hash of their content."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _pieces(batch):
                key, own, start, stop, loops = stretches(texts, length)
                content = [xxhash.xxh3_64_intdigest(memoryview(texts[t])[a:b])
                           for t, a, b in zip(own.tolist(), start.tolist(), stop.tolist())]
                yield _batch((key, np.array(content, np.uint64).view(np.int64), np.array(ids, np.int64)[own],
                              start, stop, loops), _CUT)

    return docs.mapInArrow(cut, _CUT)


def _equal(found: DataFrame) -> DataFrame:
    """The ranges (``doc_id``, ``start``, ``stop``) whose content occurs more than once."""
    several = found.groupBy("key", "content").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return found.join(several, ["key", "content"], "left_semi").select("doc_id", "start", "stop")


def _with_ranges(docs: DataFrame, ranges: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
    """``docs`` with the ranges of each document in one array column ``_ranges``."""
    own = ranges.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct(*columns)).alias("_ranges"))
    return docs.join(own, F.col("doc_id") == F.col("_doc"), how).drop("_doc")


def _strings_one_by_one(docs: DataFrame, ranges: DataFrame, length: int) -> DataFrame:
    """The single strings of ``length`` bytes within ``ranges``, each as a stretch of its own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, own in zip(*(batch.column(i) for i in range(3))):
                view, at = memoryview(text.as_py()), np.array([
                    i for r in own.as_py() for i in range(r["start"], r["stop"] - length + 1)], np.int64)
                hashes = [np.array([of(view[i:i + length]) for i in at.tolist()], np.uint64).view(np.int64)
                          for of in (xxhash.xxh64_intdigest, xxhash.xxh3_64_intdigest)]
                yield _batch((*hashes, np.full(len(at), doc.as_py()), at, at + length, np.zeros(len(at), bool)), _CUT)

    return _with_ranges(docs, ranges, "start", "stop").select("doc_id", "text", "_ranges").mapInArrow(cut, _CUT)


def _shared_in(rows: list[tuple], length: int) -> tuple[list[int], list[int], list[int]]:
    """The ranges of some stretches (document, start, content) that occur in another place, too."""
    sizes = np.array([len(r[2]) + 1 for r in rows])
    text = np.frombuffer(b"\0".join(r[2] for r in rows) + b"\0", np.uint8).astype(np.int16) + 1
    text[np.cumsum(sizes) - 1] = 0
    long = np.flatnonzero(RunIndex(text).matches() >= length)
    edge = np.r_[True, long[1:] != long[:-1] + 1]
    first, last = long[edge[:len(long)]], long[np.r_[edge[1:], True][:len(long)]]
    own = np.searchsorted(np.cumsum(sizes), first, side="right")
    base = np.array([r[1] for r in rows])[own] - (np.cumsum(sizes) - sizes)[own]
    return [rows[i][0] for i in own], first + base, last + base + length


def _compared(docs: DataFrame, ranges: DataFrame, length: int) -> DataFrame:
    """What the stretches in ``ranges`` (with their ``key``) share with others of the same key."""
    text = "key bigint, doc_id bigint, start int, content binary"
    found = "doc_id bigint, start int, stop int"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, whole, own in zip(*(batch.column(i) for i in range(3))):
                whole, own = whole.as_py(), own.as_py()
                yield _batch(([r["key"] for r in own], [doc.as_py()] * len(own), [r["start"] for r in own],
                              [whole[r["start"]:r["stop"]] for r in own]), text)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        for batch in batches:
            for key, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= INDEX_BYTES and key != last:
                    yield _batch(_shared_in(rows, length), found)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
                last = key
        if rows:
            yield _batch(_shared_in(rows, length), found)

    cuts = _with_ranges(docs, ranges, "key", "start", "stop").select("doc_id", "text", "_ranges").mapInArrow(cut, text)
    return cuts.repartition("key").sortWithinPartitions("key").mapInArrow(search, found)


def repeated_ranges(docs: DataFrame, length: int = LENGTH, kinds: int = KINDS) -> DataFrame:
    """The byte ranges (``doc_id``, ``start``, ``stop``) of ``docs`` (BIGINT ``doc_id``, BINARY ``text``)
    covered by strings of ``length`` bytes that occur more than once.  They may overlap."""
    cuts = _cut(docs, length)
    again = cuts.groupBy("key").agg(F.count("*").alias("n"), F.max("loops").alias("loops")).where("n > 1 OR loops")
    found = checkpointed(cuts.join(again.select("key"), "key", "left_semi"))
    contents = found.groupBy("key", "content").agg(
        F.min(F.struct("doc_id", "start", "stop")).alias("place"), F.max("loops").alias("loops"))
    unlike = contents.groupBy("key").agg(F.count("*").alias("kinds"))
    open_ = checkpointed(contents.join(unlike, "key").where("kinds > 1 OR loops").select("key", "kinds", "place.*"))
    ranges = _equal(found).unionByName(_compared(docs, open_.where(F.col("kinds") <= kinds), length))
    common = open_.where(F.col("kinds") > kinds)
    if common.isEmpty():
        return ranges
    return ranges.unionByName(_equal(checkpointed(_strings_one_by_one(docs, common, length))))


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH, kinds: int = KINDS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with what is left of each text without repeated strings.

    Every byte goes that is covered by a string of ``length`` bytes that starts in
    another place, too: in another document or the same one, overlaps included.
    Added columns: ``kept`` (BINARY, as a cut may fall within a character), and the
    BIGINT ``n_bytes`` of the text, ``n_removed`` and ``n_spans``, the unbroken runs removed.

    A NULL text counts as empty.  Of repeated rows all are emptied if long enough.
    Other rows should not share an id.  Rows without an id keep all bytes and are compared with none.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))

    @F.arrow_udf("struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    def keep(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, ranges):
            text, parts, at, spans = text.as_py() or b"", [], 0, 0
            gone = -1
            for start, stop in sorted((r["start"], r["stop"]) for r in own.as_py() or ()):
                if start > gone:
                    parts.append(text[at:start])
                    spans += 1
                at = gone = max(gone, stop)
            parts.append(text[at:])
            kept = b"".join(parts)
            rows.append((kept, len(text), len(text) - len(kept), spans))
        columns = zip(*rows) if rows else [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.binary()] + [pa.int64()] * 3)],
                                          ["kept", "n_bytes", "n_removed", "n_spans"])

    added = ("kept", "n_bytes", "n_removed", "n_spans")
    return (_with_ranges(docs.drop(*added), repeated_ranges(texts, length, kinds), "start", "stop", how="left")
            .withColumn("_kept", keep(F.col("text").cast("binary"), "_ranges"))
            .withColumns({c: F.col("_kept")[c] for c in added}).drop("_kept", "_ranges"))


def repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes, how many repeat in how many runs, and the hash of the rest."""
    kept = drop_repeated_strings(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

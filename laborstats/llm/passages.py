"""Removal of passages that repeat within or across documents.

A window of so many words that also starts earlier in the corpus is removed.
Equal windows have the same anchor, the smallest hash among their short word
groups.  Only stretches whose anchor occurs again are moved, each to its anchor's
shard, and every shard finds repeats with a compressed full-text index.  An anchor
with more text than a shard should hold, as a common phrase between ever other words
has, is split up: its windows go out one by one, each to the shard of its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstats.llm.common import read_table
from laborstats.llm.fmindex import WordIndex
from laborstats.llm.simhash import word_runs

#: Words of a window, and of the groups that anchor it.
WINDOW, GROUP = 20, 5
#: Bits of the table that tells which anchors may occur again; its size does not grow with the
#: corpus.  A fuller table lets more stretches through to the shards, which decide.
TABLE_BITS = 28
#: Words in one index, about; anchors with more are split up.
SHARD_WORDS = 1 << 20

_SPAN = 32768  # bits of one value of Spark's bitmap functions


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit number for each word of a text."""
    runs = [np.fromiter(map(xxhash.xxh64_intdigest, run), np.uint64, len(run)) for run in word_runs(text or b"", 0)]
    return np.concatenate(runs) if runs else np.empty(0, np.uint64)


def _slide(values: np.ndarray, reach: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``reach`` neighbours, from more and more of them."""
    done = 1
    while done < reach:
        step = min(done, reach - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def stretches(words: np.ndarray, window: int = WINDOW, group: int = GROUP) -> tuple[np.ndarray, ...]:
    """The runs of windows with one anchor: the anchor, the first window, the window after
    the last, and whether the anchor comes twice in the run, as in text that goes in circles."""
    if len(words) < window:
        return (*(np.empty(0, np.int64) for _ in range(3)), np.empty(0, bool))
    size, reach = len(words) - group + 1, window - group + 1
    mixed = np.zeros(size, np.uint64)
    for i in range(group):
        mixed = (mixed ^ words[i:i + size]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    low = _slide(mixed, reach, np.minimum)
    first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    edge = np.zeros(reach - 1, np.uint64)
    anchors = mixed[mixed == _slide(np.r_[edge, low, edge], reach, np.maximum)]
    twice = np.isin(low[first], anchors[1:][anchors[1:] == anchors[:-1]])
    return low[first].view(np.int64), first, np.r_[first[1:], len(low)], twice


def _anchors_seen_again(docs: DataFrame, window: int, bits: int, shard_words: int) -> tuple[np.ndarray, np.ndarray]:
    """A table of one bit a hash value: set if two stretches, or one that can repeat itself, have it;
    and the hash values whose stretches have more than ``shard_words`` words."""
    longest = 2 * window - GROUP  # words of a stretch whose anchor comes once

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, times = [], []
            for text in batch.column(0):
                anchors, starts, ends, twice = stretches(word_hashes(text.as_py()), window)
                places.append(anchors & (1 << bits) - 1)
                times.append(np.maximum(1 + twice, (ends - starts + window - 1) // longest))
            place, at = np.unique(np.concatenate(places or [np.empty(0, np.int64)]), return_inverse=True)
            total = np.bincount(at, np.concatenate(times), len(place)) if len(place) else np.empty(0)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.astype(np.int64))],
                                             ["place", "times"])

    again = (docs.select(F.col("text").cast("binary")).mapInArrow(count, "place bigint, times bigint")
             .groupBy("place").agg(F.sum("times").alias("times")).where("times > 1")
             .groupBy(F.floor(F.col("place") / _SPAN).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("place") % _SPAN).alias("bits"),
                  F.collect_list(F.when(F.col("times") * longest > shard_words, F.col("place"))).alias("large")))
    table, large = np.zeros(1 << bits - 3, np.uint8), []
    for part, found, places in again.toLocalIterator():
        table[part * _SPAN // 8:][:len(found)] = np.frombuffer(bytes(found), np.uint8)
        large.extend(places)
    return table, np.array(sorted(large), np.int64)


_STRETCH = "key bigint, doc_id bigint, start int, stop int, words binary, twice boolean"
_RANGE = "doc_id bigint, start int, stop int"


def _rows(rows: list[tuple], names: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [f.split() for f in names.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)],
                                      [n for n, _ in fields])


def _repeats_in_shard(rows: list[tuple], window: int) -> list[tuple]:
    """The word ranges to remove, from stretches sorted by anchor, document and start."""
    found, seen, kept = [], set(), []
    for key, doc, start, stop, words, twice in rows:
        if words in seen:
            found.append((doc, start, stop))
        else:
            seen.add(words)
            kept.append((key, doc, start, words, twice))
    keys = np.array([k[0] for k in kept])
    alone = np.r_[True, keys[1:] != keys[:-1]] & np.r_[keys[1:] != keys[:-1], True]
    kept = [k for k, a in zip(kept, alone) if k[4] or not a]
    if not kept:
        return found
    lengths = np.array([len(k[3]) // 4 for k in kept])
    text = np.frombuffer(b"".join(k[3] for k in kept), np.uint32).astype(np.int64)
    text = np.insert(text, np.cumsum(lengths), -1)  # no window goes on from one stretch to the next
    windows = lengths - window + 1
    own = np.repeat(np.arange(len(kept)), windows)
    offset = np.arange(len(own)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = (np.cumsum(lengths) - lengths + np.arange(len(kept)))[own] + offset
    again = WordIndex(text, window).earlier(starts, window)
    # side by side, removed windows make one range
    own, offset = own[again], offset[again]
    edge = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]) | (offset[1:] != offset[:-1] + 1)]) if len(own) else []
    for a, b in zip(edge, [*edge[1:], len(own)]):
        _, doc, start, *_ = kept[own[a]]
        found.append((doc, int(start + offset[a]), int(start + offset[b - 1] + window)))
    return found


def keyed_stretches(docs: DataFrame, window: int = WINDOW, bits: int = TABLE_BITS,
                    shard_words: int = SHARD_WORDS) -> DataFrame:
    """The stretches of ``docs`` that may repeat, under the ``key`` by which equal windows meet,
    and without ``words`` the ranges already known to repeat."""
    table = docs.sparkSession.sparkContext.broadcast(_anchors_seen_again(docs, window, bits, shard_words))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again, large = table.value
        for batch in batches:
            first: dict[bytes, tuple] = {}
            known: list[tuple] = []

            def repeat(doc: int, start: int, stop: int) -> None:
                if known and known[-1][1] == doc and known[-1][2] <= start <= known[-1][3]:
                    _, _, start, end, *_ = known.pop()
                    stop = max(stop, end)
                known.append((doc, doc, start, stop, None, None))

            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = word_hashes(text.as_py())
                anchors, starts, ends, twice = stretches(words, window)
                place = anchors & (1 << bits) - 1
                hit = again[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
                short = (words >> np.uint64(32)).astype(np.uint32)
                split = np.isin(place[hit], large)
                for key, a, b, two, apart in zip(anchors[hit].tolist(), starts[hit].tolist(), (ends[hit] + window - 1).tolist(),
                                                 twice[hit].tolist(), split.tolist()):
                    for start in range(a, b - window + 1) if apart else (a,):
                        content = short[start:start + window if apart else b].tobytes()
                        mine = (doc, start, start + window, xxhash.xxh64_intdigest(content) - (1 << 63), False) if apart else (doc, a, b, key, two)
                        other = first.get(content)
                        if other is None or mine < other:
                            first[content] = mine
                            mine = other
                        if mine:
                            repeat(*mine[:3])
            yield _rows(known + [(key, doc, a, b, content, two) for content, (doc, a, b, key, two) in first.items()], _STRETCH)

    cuts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return cuts.mapInArrow(cut, _STRETCH)


def repeated_ranges(docs: DataFrame, window: int = WINDOW, bits: int = TABLE_BITS,
                    shard_words: int = SHARD_WORDS) -> DataFrame:
    """The word ranges (``doc_id``, ``start``, ``stop``) of ``docs`` covered by windows that also
    start earlier: in a document of smaller id, or further up in the same one."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size, last = [], 0, None
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[4] is None:
                    out.append(row[1:4])
                    continue
                if size >= shard_words and row[0] != last:
                    out.extend(_repeats_in_shard(shard, window))
                    shard, size = [], 0
                shard.append(row)
                size += len(row[4]) // 4
                last = row[0]
            yield _rows(out, _RANGE)
        if shard:
            yield _rows(_repeats_in_shard(shard, window), _RANGE)

    return (keyed_stretches(docs, window, bits, shard_words).repartition("key")
            .sortWithinPartitions("key", "doc_id", "start").mapInArrow(search, _RANGE))


def _keep(text: bytes | None, ranges: list[dict] | None) -> tuple[bytes, int, int]:
    """The words outside ``ranges``, joined by a blank; the words in all, and those removed."""
    words = (text or b"").split()
    kept, at = [], 0
    for start, stop in sorted((r["start"], r["stop"]) for r in ranges or ()):
        kept.extend(words[at:start])
        at = max(at, stop)
    kept.extend(words[at:])
    return b" ".join(kept), len(words), len(words) - len(kept)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with repeated passages removed from ``text``, whose words are
    then joined by one blank, and the BIGINT columns ``n_words`` and ``n_removed``.

    Ids should be unique: rows that share one are taken for the same place.
    Rows without an id keep their words.  A NULL text becomes empty.
    """
    ranges = (repeated_ranges(docs, window).groupBy(F.col("doc_id").alias("_doc"))
              .agg(F.collect_list(F.struct("start", "stop")).alias("_ranges")))

    @F.arrow_udf("struct<text:binary,n_words:bigint,n_removed:bigint>")
    def keep(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = [_keep(t.as_py(), r.as_py()) for t, r in zip(texts, ranges)]
        kinds = (pa.binary(), pa.int64(), pa.int64())
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                          ["text", "n_words", "n_removed"])

    kept = F.col("_kept")
    return (docs.drop("n_words", "n_removed").join(ranges, F.col("doc_id") == F.col("_doc"), "left")
            .withColumn("_kept", keep(F.col("text").cast("binary"), "_ranges"))
            .withColumns({"text": kept["text"].cast("string"), "n_words": kept["n_words"],
                          "n_removed": kept["n_removed"]})
            .drop("_doc", "_ranges", "_kept"))


def passage_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, how many repeat an earlier passage, and the hash of the rest."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
